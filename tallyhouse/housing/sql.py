"""Reference DuckDB queries that the tests use to validate the property sales Spark jobs."""

_COLUMN_TYPES = {
    "unique_id": "bigint",
    "parcel_id": "string",
    "property_address": "string",
    "sale_date": "timestamp_ntz",
    "sale_price": "decimal(18,2)",
    "legal_reference": "string",
    "sold_as_vacant": "string",
    "owner_address": "string",
    "tax_district": "string",
    "land_use": "string",
    "acreage": "double",
    "year_built": "int",
    "bedrooms": "int",
}

_SALE_KEY = (
    "parcel_id, property_address, sale_price, sale_date_converted, legal_reference"
)

FILLED_ADDRESS = """
coalesce(property_address, CASE WHEN parcel_id IS NOT NULL
                           THEN min(property_address) OVER (PARTITION BY parcel_id) END)
"""

_VACANCY_CODE = """
CASE lower(rtrim(sold_as_vacant, ' ')) WHEN 'yes' THEN 'Y' WHEN 'no' THEN 'N'
ELSE sold_as_vacant END
"""

_CITY = """
CASE WHEN contains(property_address, ',')
THEN substr(property_address, instr(property_address, ',') + 1) END
"""

_PROPERTY_PARTS = f"""
split_part(property_address, ',', 1) AS property_street, {_CITY} AS property_city
"""

_OWNER_PARTS = ", ".join(
    f"""CASE WHEN len(regexp_split_to_array(owner_address, '[,.]')) <= 4
        THEN nullif(regexp_split_to_array(owner_address, '[,.]')[{index}], '') END AS {name}"""
    for name, index in {"owner_street": -3, "owner_city": -2, "owner_state": -1}.items()
)

_KEYED_SALES = f"""
SELECT * REPLACE ({FILLED_ADDRESS} AS property_address), sale_date::DATE AS sale_date_converted
FROM housing
"""

_RANKED_SALES = f"""
SELECT *, min(unique_id) OVER sale AS kept_id, row_number() OVER sale AS rn
FROM ({_KEYED_SALES}) WINDOW sale AS (PARTITION BY {_SALE_KEY} ORDER BY unique_id)
"""

CLEAN_TABLE = f"""
SELECT unique_id, parcel_id, sale_date_converted, sale_price, legal_reference,
       {_VACANCY_CODE} AS sold_as_vacant, {_PROPERTY_PARTS}, {_OWNER_PARTS},
       land_use, acreage, year_built, bedrooms
FROM ({_RANKED_SALES}) WHERE rn = 1
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT {position} AS column_no, '{name}' AS column_name, '{data_type}' AS data_type,
           count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count
    FROM (SELECT * REPLACE (nullif(acreage, 'NaN'::DOUBLE) AS acreage) FROM housing)
    """ for position, (name, data_type) in enumerate(_COLUMN_TYPES.items(), start=1))

CONVERTED_SALE_DATES = """
SELECT * RENAME (sale_date AS sale_date_converted)
FROM (SELECT * REPLACE (sale_date::DATE AS sale_date) FROM housing)
"""

PROPERTY_ADDRESS_PARTS = (
    f"SELECT unique_id, property_address, {_PROPERTY_PARTS} FROM housing"
)

OWNER_ADDRESS_PARTS = f"SELECT unique_id, owner_address, {_OWNER_PARTS} FROM housing"

VACANCY_FLAGS = f"SELECT unique_id, {_VACANCY_CODE} AS sold_as_vacant FROM housing"

ADDRESS_CANDIDATES = """
SELECT gap.unique_id, peer.unique_id AS peer_id, parcel_id,
       peer.property_address AS proposed_address
FROM housing gap JOIN housing peer USING (parcel_id)
WHERE gap.property_address IS NULL AND gap.unique_id <> peer.unique_id
"""

ADDRESS_PROPOSALS = f"""
SELECT unique_id, parcel_id, proposed_address, count(*) AS peers FROM ({ADDRESS_CANDIDATES})
WHERE proposed_address IS NOT NULL GROUP BY ALL
"""

UPDATED_ROWS = f"""
SELECT unique_id, parcel_id, address AS property_address, flag AS sold_as_vacant,
       address IS DISTINCT FROM sales.property_address AS address_filled,
       flag IS DISTINCT FROM sales.sold_as_vacant AS flag_recoded
FROM (SELECT *, {FILLED_ADDRESS} AS address, {_VACANCY_CODE} AS flag FROM housing) sales
"""

DUPLICATE_ROWS = (
    f"SELECT unique_id, kept_id, rn, {_SALE_KEY} FROM ({_RANKED_SALES}) WHERE rn > 1"
)

DISTINCT_SALES = f"""
SELECT min(unique_id) AS unique_id, {_SALE_KEY}, count(*) AS copies
FROM ({_KEYED_SALES}) GROUP BY {_SALE_KEY}
"""

CITY_PRICES = f"""
SELECT nullif(translate(trim({_CITY}, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS city,
       year(sale_date)::INTEGER AS sale_year, count(*) AS sale_count,
       count(*) FILTER ({_VACANCY_CODE} = 'Y') AS vacant_count,
       sum(sale_price)::DECIMAL(28, 2) AS total_price, median(sale_price::DOUBLE) AS median_price
FROM ({_RANKED_SALES}) WHERE rn = 1 GROUP BY 1, 2
"""

LINKED_PARCELS = """
WITH RECURSIVE located AS (
    SELECT DISTINCT parcel_id, property_address FROM housing
    WHERE parcel_id IS NOT NULL AND property_address <> ''
), reachable AS (
    SELECT parcel_id, parcel_id AS other FROM housing WHERE parcel_id IS NOT NULL
    UNION
    SELECT r.parcel_id, there.parcel_id
    FROM reachable r
    JOIN located here ON here.parcel_id = r.other
    JOIN located there ON there.property_address = here.property_address
)
SELECT parcel_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY 1
"""
