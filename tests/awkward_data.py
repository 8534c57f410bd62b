"""Generate small edge-case datasets that still conform to the table schemas.

All data is synthetic, including the deliberately malformed lines and markup.
Values are sampled from short lists, so nulls, ties, duplicate rows and duplicate keys are common.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAMES = [
    None,
    "",
    " ",
    "Ann",
    "ann",
    "Ann ",
    "Bo",
    "Zoë",
    "Ａ",
    "\U0001f34b",
    'a,"b"\\',
]
MONEY = [None, *map(Decimal, ["0.00", "0.99", "1.98", "1.98", "-4.50", "100000.01"])]
DAYS = [
    None,
    *[date(2020, 12, 28) + timedelta(days) for days in (0, 6, 7, 8, 13, 14, 34, 35)],
]
TIMESTAMPS = [
    None,
    datetime(2021, 12, 31, 23, 59, 59, 999999),
    datetime(2021, 12, 31, 8),
    datetime(2022, 1, 1),
    datetime(2023, 3, 26, 2, 30),
    datetime(2024, 1, 1),
]
COUNT_TEXTS = [
    None,
    "",
    "n/a",
    "0",
    "7",
    " 12 ",
    "+3",
    "-5",
    "12.0",
    "1,200",
    "4\n",
    "3000000000",
]
MEASURES = [None, 0.0, 0.4, 0.5, 2.5, -2.5, 1234567.0, 10.0]
ADDRESSES = [
    *[None] * 4,
    *["", ",", "NO COMMA", "1 OAK ST, TOWN", "1 OAK ST,  town ", "2 ELM, straße, TN"],
    *[
        "1 ST. JOHN RD, TOWN, TN",
        "a,b,c,d,e",
        "a,,c",
        "a.b.c.d.",
        ' "x"\\ ',
        "two\nlines, y",
    ],
]
TEAMS = [None, "Ants", "ants", "Bees", "Cats", "Dogs", "Elks", "Fox "]
MATCH_DATES = [
    None,
    "2019-05-01",
    "2019-12-31",
    "2020-01-01",
    "2019-02-30",
    "2020-1-1",
    "7/4/2016",
]
RESULTS = [None, "runs", "runs", "wickets", "wickets", "tie", "Runs"]
FILE_NAMES = ["old.DETAIL", "new.DETAIL", "matches.csv", "OLD.DETAIL"]
SHOPS_AND_BARCODES = [("1", ""), ("10", "5"), ("1_2", "3"), ("1", "2_3"), ("", "")]
EDGE_CASE_PRICES = [None, 1.005, -2.675, math.nan, 1e17, 0.1 + 0.2]
TRACK_IDS = [f"T{number}" for number in range(30)]


def write_edge_case_tables(
    output_dir: Path, reference_dir: Path, seed: int = 0
) -> None:
    """Write edge-case Parquet tables using the schemas of the tables in `reference_dir`."""
    for name, rows in _generate_tables(random.Random(seed)).items():
        schema = pq.read_schema(reference_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def write_empty_tables(output_dir: Path, reference_dir: Path) -> None:
    for path in reference_dir.glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)


def _generate_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_rows(
        count: int, id_column: str | None = None, **choices: list | Callable
    ) -> list[dict]:
        ids = rng.sample(range(-count, 4 * count), count)
        return [
            ({id_column: key} if id_column else {}) | _generate_row(rng, choices)
            for key in ids
        ]

    def generate_reports(**choices: list) -> list[dict]:
        report_times = [
            datetime(2022, 3, 5) + timedelta(hours=hours) for hours in (0, 1, 168, 169)
        ]
        key = {
            "location_name": NAMES[1:7],
            "report_date": DAYS[1:],
            "reported_at": report_times,
        }
        rows_by_key = {
            tuple(row[name] for name in key): row
            for row in generate_rows(90, **key, **choices)
        }
        return rng.choices(list(rows_by_key.values()), k=120)

    def generate_nullable_struct(choices: Mapping[str, list]) -> dict | None:
        return _generate_row(rng, choices) if rng.random() < 0.9 else None

    sold_track_ids = [None, "gone", *TRACK_IDS]
    line_choices = {
        "track_id": sold_track_ids,
        "unit_price": MONEY,
        "quantity": [None, 0, 1, 2],
    }
    rep_choices = {
        "title": NAMES,
        "last_name": NAMES,
        "first_name": NAMES,
        "levels": [None, "L8", "L10"],
    }
    nullable_ids = [None, *range(6)]
    tracks = generate_rows(
        len(TRACK_IDS),
        track_name=NAMES,
        length_ms=[None, 0, 5, 1005, 1015, 200000],
        artist_id=[None, *range(14)],
        artist_name=NAMES[:4],
        genre_id=nullable_ids,
        genre_name=[None, "Rock", "Rock", "Rock", "rock", "Rock ", "Jazz"],
    )
    matches = generate_rows(
        60,
        city=NAMES,
        match_date=MATCH_DATES,
        player_of_match=NAMES,
        venue=NAMES,
        toss_decision=[None, "bat", "FIELD ", " bat"],
        result_type=RESULTS,
        result_margin=[None, 0.1, 1.0, 3.0, 7.3, float("nan"), float("inf")],
        **dict.fromkeys(["team1", "team2", "toss_winner", "winner"], TEAMS),
    )
    deliveries = generate_rows(
        300,
        match_id=list(range(30, 64)),
        inning=[1, 2, 2, 3],
        over_no=[0, 9, 10],
        ball_no=[1],
        batsman_runs=[None, 0, 1, 4, 6],
        extra_runs=[None, 0, 1],
        dismissal_kind=[None, None, "", "bowled", "No Dismissal"],
        extras_type=[None, "wides", "Wides", "noballs", "byes"],
        **dict.fromkeys(["batsman", "bowler", "player_dismissed", "fielder"], NAMES),
        **dict.fromkeys(["batting_team", "bowling_team"], TEAMS),
    )
    file_lines = generate_rows(500, "line_no", file_name=FILE_NAMES)
    return {
        "diner_orders": generate_rows(
            200, customer_id=NAMES, order_date=DAYS, product_id=[*nullable_ids, 99]
        )
        + generate_rows(3, customer_id=["undated"], product_id=[1, 2, 7])
        + generate_rows(
            2, customer_id=["nameless dish"], order_date=DAYS, product_id=[7]
        )
        + generate_rows(
            2, customer_id=["off the menu"], order_date=DAYS, product_id=[99]
        ),
        "diner_menu": generate_rows(
            10,
            product_id=nullable_ids,
            product_name=[None, "sushi", "sushi", "Sushi", "sushi ", "tea"],
            price=[None, 0, 3, 12, 2_000_000_000],
        )
        + [{"product_id": 7}],
        "diner_members": generate_rows(
            16, customer_id=[*NAMES[:7], "nameless dish"], join_date=DAYS
        ),
        "store_invoices": generate_rows(
            120,
            "invoice_id",
            invoice_date=TIMESTAMPS,
            customer_id=nullable_ids,
            total=MONEY,
            support_rep=lambda: generate_nullable_struct(rep_choices),
            invoice_lines=lambda: rng.choice(
                [
                    None,
                    [],
                    *[[generate_nullable_struct(line_choices) for _ in range(3)]] * 4,
                ]
            ),
            **dict.fromkeys(["first_name", "last_name"], [None, "Ann"]),
            **dict.fromkeys(
                ["email", "country", "billing_city", "billing_country"], NAMES
            ),
        ),
        "store_tracks": [
            row | {"track_id": key} for key, row in zip(TRACK_IDS, tracks)
        ],
        "epi_deaths": generate_reports(
            continent=[None, "North", "South", "Ann"],
            new_deaths=COUNT_TEXTS,
            **dict.fromkeys(
                ["population", "total_cases", "new_cases", "total_deaths"], MEASURES
            ),
        ),
        "epi_vaccinations": generate_reports(new_vaccinations=[*COUNT_TEXTS, "9" * 19]),
        "housing": generate_rows(
            400,
            "unique_id",
            parcel_id=[*NAMES * 8, *map(str, range(40))],
            property_address=ADDRESSES,
            sale_date=TIMESTAMPS[:4],
            sale_price=MONEY,
            legal_reference=[None, "D1901-00008292"],
            sold_as_vacant=[
                None,
                "Yes",
                "YES  ",
                " Yes",
                "no",
                "Y",
                "y",
                "Y ",
                "Maybe",
                "Yes\n",
            ],
            owner_address=ADDRESSES,
            tax_district=NAMES,
            land_use=NAMES[:4],
            acreage=[None, 0.0, -0.0, 0.25, -1.0, float("nan"), float("inf")],
            year_built=[None, 0, 1950, 2_000_000_000],
            bedrooms=[None, -1, 3],
        ),
        "cricket_matches": [row | {"match_id": key} for key, row in enumerate(matches)],
        "cricket_deliveries": rng.choices(deliveries, k=400),
        "file_lines": [
            row
            | {
                "line_text": (
                    _generate_csv_line(rng)
                    if "csv" in row["file_name"]
                    else _generate_extract_line(rng)
                )
            }
            for row in file_lines
        ],
        "chart_pages": generate_rows(
            60,
            "page_id",
            url=["a", "A", "b"],
            fetched_at=TIMESTAMPS[1:],
            http_status=[None, 200, 200, 200, 399, 400],
            html=lambda: _generate_chart_page(rng),
        ),
        "pages": generate_rows(
            12,
            "page_id",
            html=[
                None,
                "",
                "<nav></nav>",
                '<NAV><li><a href="/?a&amp;b"> x <b>y</b></a></li><LI>none</LI></NAV>',
                "<!-- <nav><li>old</li></nav> --><nav><li><a></a></li></nav><nav><li>2</li></nav>",
            ],
        ),
        "lineitem": generate_rows(
            150,
            l_orderkey=list(range(1, 14)),
            l_partkey=[*nullable_ids, 99, 100],
            l_linenumber=[1, 2, 10, None],
            l_quantity=[2.9, -2.9, 10.0, 3e9, math.nan, None],
        ),
        "orders": [
            {
                "o_orderkey": key,
                "o_custkey": rng.choice([*nullable_ids, 99]),
                "o_totalprice": EDGE_CASE_PRICES[key % 6],
            }
            for key in range(12)
        ],
        "customer": [
            {"c_custkey": key, "c_nationkey": nation_key}
            for key, nation_key in enumerate([0, 0, 1, 2, None])
        ],
        "nation": [
            {"n_nationkey": key, "n_name": "N", "n_regionkey": key} for key in range(3)
        ],
        "region": [{"r_regionkey": key, "r_name": "R"} for key in range(2)],
        "part": [
            {"p_partkey": key, "p_type": NAMES[key % 5], "p_retailprice": price}
            for key, price in enumerate(EDGE_CASE_PRICES)
        ],
    }


def _generate_row(rng: random.Random, choices: Mapping[str, list | Callable]) -> dict:
    return {
        name: source() if callable(source) else rng.choice(source)
        for name, source in choices.items()
    }


def _generate_extract_line(rng: random.Random) -> str:
    fields = [
        rng.choice(["x"] * 20 + ["", "NA", '"', "\\", " a,b "]) for _ in range(34)
    ]
    fields[2], fields[29] = rng.choice(SHOPS_AND_BARCODES)
    fields[5], fields[8] = rng.choice(NAMES[1:]), rng.choice(["", "dairy"])
    fields[14] = rng.choice(["1", "1", "1.0", "-2", "", "1e3", "1" * 13, "1\r"])
    fields[15] = rng.choice(["0.50", "0.50", "0.12345", ".5"])
    return "\t".join(fields[: rng.choice([0, 1, 3, 15, 30, 34, *[31] * 12])])


def _generate_csv_line(rng: random.Random) -> str:
    header = (
        "id,city,date,player_of_match,venue,team1,team2,"
        "toss_winner,toss_decision,winner,result,result_margin"
    )
    texts = [
        "",
        "NA",
        '"N/A"',
        '""',
        "null",
        "NULL",
        " NA",
        "Ann",
        '"a, ""b"""',
        '""""',
        "\\",
        "#",
    ]
    fields = [rng.choice(texts) for _ in range(13)]
    fields[0] = rng.choice(
        ["1", "01", "2", '"3"', "70", "71", "71", "", "-4", "x", "9" * 19]
    )
    fields[2] = rng.choice([day or "NaN" for day in MATCH_DATES])
    fields[10] = rng.choice([result or "" for result in RESULTS])
    fields[11] = rng.choice(["", "4", "4", "2.5", "-1", "3."])
    record = ",".join(fields[: rng.choice([11, 13, *[12] * 10])])
    return rng.choice(["", header, record + ',"open', *[record] * 12]) + rng.choice(
        ["", "\r"]
    )


def _generate_chart_page(rng: random.Random) -> str | None:
    def generate_html_row() -> str:
        rank = rng.choice(["1.", " 2. ", "03.", "4.", "", "1234567890."])
        name = rng.choice(
            ["", "<a>Dr. A</a>", "<a> B &amp; <i>C</i></a>", "<a>D</a>", "<a></a>"]
        )
        year = rng.choice(
            ["", *["<span>(1990)</span>"] * 4, "<span>(II) (2001)</span>"]
        )
        rating = rng.choice(["", *["<strong>8.5</strong>"] * 5])
        return (
            f'<tr><td class="wide titleColumn">{rank}{name}{year}</td>'
            f'<td class="ratingColumn imdbRating">{rating}</td></tr>'
        )

    rows = "".join(generate_html_row() for _ in range(rng.randrange(7)))
    unclosed_table = f'<table><tbody class="lister-list">{rows}'
    return rng.choice(
        [
            None,
            f"<!-- {unclosed_table} -->",
            unclosed_table,
            *[unclosed_table + "</tbody></table>"] * 6,
        ]
    )
