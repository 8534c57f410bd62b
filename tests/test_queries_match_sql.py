"""Check each query against its reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

import importlib
import pkgutil
from functools import partial

import pytest

from tallyhouse import inventory, publishing, recipes
from tallyhouse.cricket import queries as cricket
from tallyhouse.cricket import sql as cricket_sql
from tallyhouse.epidemic import queries as epidemic
from tallyhouse.epidemic import sql as epidemic_sql
from tallyhouse.housing import queries as housing
from tallyhouse.housing import sql as housing_sql
from tallyhouse.loyalty import queries as loyalty
from tallyhouse.loyalty import sql as loyalty_sql
from tallyhouse.pages import queries as pages
from tallyhouse.pages import sql as pages_sql
from tallyhouse.plans.inspection import summarize_plan
from tallyhouse.plans.parallelism import run_concurrently
from tallyhouse.recipes.files import loaded_vaccinations
from tallyhouse.snapshots import queries as snapshots
from tallyhouse.snapshots import sql as snapshots_sql
from tallyhouse.store import queries as store
from tallyhouse.store import sql as store_sql
from tallyhouse.streaming import queries as streaming
from tallyhouse.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

QUERY_TO_SQL = {
    snapshots.diff_report: snapshots_sql.FULL_REPORT,
    snapshots.mismatch_report: snapshots_sql.MISMATCH_REPORT,
    snapshots.diff: snapshots_sql.FULL_REPORT,
    snapshots.mismatches: snapshots_sql.MISMATCHES,
    snapshots.sorted_export: snapshots_sql.SORTED_LINES,
    snapshots.paused_diff: snapshots_sql.OUTCOMES_BY_SHOP,
    snapshots.line_audit: snapshots_sql.LINE_AUDIT,
    snapshots.column_mismatches: snapshots_sql.COLUMN_MISMATCHES,
    snapshots.unmatched_rows: snapshots_sql.UNMATCHED_ROWS,
    snapshots.shop_totals: snapshots_sql.SHOP_TOTALS,
    snapshots.merged_master: snapshots_sql.MERGED_MASTER,
    housing.clean_table: housing_sql.CLEAN_TABLE,
    housing.column_profile: housing_sql.COLUMN_PROFILE,
    housing.address_candidates: housing_sql.ADDRESS_CANDIDATES,
    housing.update_in_place: housing_sql.UPDATED_ROWS,
    housing.duplicate_rows: housing_sql.DUPLICATE_ROWS,
    housing.incremental_merge: housing_sql.DISTINCT_SALES,
    housing.city_prices: housing_sql.CITY_PRICES,
    housing.linked_parcels: housing_sql.LINKED_PARCELS,
    housing.cleaned_sales: housing_sql.CLEAN_TABLE,
    housing.sale_days: housing_sql.CONVERTED_SALE_DATES,
    housing.property_address_parts: housing_sql.PROPERTY_ADDRESS_PARTS,
    housing.owner_address_parts: housing_sql.OWNER_ADDRESS_PARTS,
    housing.vacancy_flags: housing_sql.VACANCY_FLAGS,
    pages.chart_records_export: pages_sql.CHART_RECORDS,
    pages.chart_records: pages_sql.CHART_RECORDS,
    pages.chart_page_audit: pages_sql.PAGE_AUDIT,
    pages.current_rankings: pages_sql.CURRENT_RANKINGS,
    pages.rank_moves: pages_sql.RANK_CHANGES,
    pages.navigation_links: pages_sql.NAVIGATION_LINKS,
    loyalty.load_tables: loyalty_sql.STORED_COLUMNS,
    loyalty.report: loyalty_sql.CUSTOMER_SUMMARY,
    loyalty.total_spend: loyalty_sql.TOTAL_SPEND,
    loyalty.visit_days: loyalty_sql.VISIT_DAYS,
    loyalty.points: loyalty_sql.POINTS,
    loyalty.first_items: loyalty_sql.FIRST_ITEMS,
    loyalty.purchase_sequence: loyalty_sql.PURCHASE_SEQUENCE,
    loyalty.top_item: loyalty_sql.TOP_ITEM,
    loyalty.favourite_items: loyalty_sql.FAVOURITE_ITEMS,
    loyalty.first_after_join: loyalty_sql.FIRST_AFTER_JOIN,
    loyalty.last_before_join: loyalty_sql.LAST_BEFORE_JOIN,
    loyalty.pre_join_totals: loyalty_sql.PRE_JOIN_TOTALS,
    loyalty.new_year_promotion_points: loyalty_sql.NEW_YEAR_PROMOTION_POINTS,
    loyalty.first_week_promotion_points: loyalty_sql.FIRST_WEEK_PROMOTION_POINTS,
    loyalty.member_flag: loyalty_sql.MEMBER_FLAG,
    loyalty.member_ranking: loyalty_sql.MEMBER_RANKING,
    store.report: store_sql.COUNTRY_SUMMARY,
    store.senior_employee: store_sql.SENIOR_EMPLOYEE,
    store.invoices_by_country: store_sql.INVOICES_BY_COUNTRY,
    store.invoice_totals: store_sql.INVOICE_TOTALS,
    store.best_city: store_sql.BEST_CITY,
    store.best_customer: store_sql.BEST_CUSTOMER,
    store.genre_buyers: store_sql.GENRE_BUYERS,
    store.top_artists: store_sql.TOP_ARTISTS,
    store.long_tracks: store_sql.LONG_TRACKS,
    store.spend_on_top_artist: store_sql.SPEND_ON_TOP_ARTIST,
    store.top_genre: store_sql.TOP_GENRE,
    store.top_genre_ties: store_sql.TOP_GENRE_TIES,
    store.top_customer: store_sql.TOP_CUSTOMER,
    store.top_customer_ties: store_sql.TOP_CUSTOMER_TIES,
    store.invoice_reconciliation: store_sql.UNRECONCILED_INVOICES,
    store.top_type_by_nation: store_sql.TOP_TYPE_BY_NATION,
    epidemic.report: epidemic_sql.SERIES_WITH_RATES,
    epidemic.series: epidemic_sql.SERIES,
    epidemic.death_rate: epidemic_sql.DEATH_RATE,
    epidemic.infection_rate: epidemic_sql.INFECTION_RATE,
    epidemic.peak_infection: epidemic_sql.PEAK_INFECTION,
    epidemic.peak_deaths: epidemic_sql.PEAK_DEATHS,
    epidemic.deaths_by_location: epidemic_sql.DEATHS_BY_LOCATION,
    epidemic.deaths_by_continent: epidemic_sql.DEATHS_BY_CONTINENT,
    epidemic.daily_totals: epidemic_sql.DAILY_TOTALS,
    epidemic.join_vaccinations: epidemic_sql.JOINED_REPORTS,
    epidemic.vaccination_totals: epidemic_sql.VACCINATION_TOTALS,
    epidemic.vaccination_progress: epidemic_sql.VACCINATION_PROGRESS,
    epidemic.report_upsert: epidemic_sql.CURRENT_REPORTS,
    cricket.match_report: cricket_sql.EXPORTED_MATCH_FREQUENCIES,
    cricket.match_csv_profile: cricket_sql.MATCH_CSV_PROFILE,
    cricket.match_csv_upsert: cricket_sql.UPSERTED_MATCHES,
    cricket.match_frequencies: cricket_sql.MATCH_FREQUENCIES,
    cricket.match_counts_by_year: cricket_sql.MATCH_COUNTS_BY_YEAR,
    cricket.top_players: cricket_sql.TOP_PLAYERS,
    cricket.margin_histogram: cricket_sql.MARGIN_HISTOGRAM,
    cricket.winner_counts: cricket_sql.WINNER_COUNTS,
    cricket.winner_shares: cricket_sql.WINNER_SHARES,
    cricket.toss_advantage: cricket_sql.TOSS_ADVANTAGE,
    cricket.team_strength: cricket_sql.TEAM_STRENGTH,
    cricket.clean_deliveries: cricket_sql.LABELLED_DELIVERIES,
    cricket.delivery_null_profile: cricket_sql.DELIVERY_NULL_PROFILE,
    cricket.delivery_frequencies: cricket_sql.DELIVERY_FREQUENCIES,
    cricket.delivery_counts_by_match: cricket_sql.DELIVERY_COUNTS_BY_MATCH,
    cricket.missing_bowling_team: cricket_sql.MISSING_BOWLING_TEAM,
    cricket.innings_breakdown: cricket_sql.INNINGS_BREAKDOWN,
    cricket.result_check: cricket_sql.RESULT_CHECK,
    cricket.player_totals: cricket_sql.PLAYER_TOTALS,
    streaming.loyalty_balances: streaming_sql.BALANCES,
    streaming.continent_totals: streaming_sql.CURRENT_CONTINENT_TOTALS,
    streaming.matched_reports: streaming_sql.REPORTS_WITHIN_A_WEEK,
    streaming.live_scores: streaming_sql.INNINGS_SCORES,
    streaming.genre_revenue: streaming_sql.MONTHLY_GENRE_SALES,
    streaming.film_history: streaming_sql.FILM_HISTORY,
    streaming.extract_balance: streaming_sql.SHOP_BALANCE,
    housing.address_proposals: housing_sql.ADDRESS_PROPOSALS,
    loyalty.member_cohorts: loyalty_sql.MEMBER_COHORTS,
    store.folded_wholesale: store_sql.DENORMALISED_WHOLESALE,
    epidemic.report_history: epidemic_sql.REPORT_HISTORY,
    epidemic.feed_audit: epidemic_sql.FEED_AUDIT,
    publishing.published_order: publishing.PUBLISHED_ORDER_SQL,
    inventory.study_table_shapes: inventory.TABLE_SHAPES_SQL,
    inventory.first_lines: inventory.FIRST_LINES_SQL,
}

# These must run serially because concurrent runs would load the same catalog tables.
SERIAL_QUERIES = (loyalty.load_tables, loaded_vaccinations)


def _collect_recipe_sql() -> dict:
    """Map each recipe function to the `<NAME>_SQL` constant in the same module."""
    module_infos = pkgutil.iter_modules(recipes.__path__, f"{recipes.__name__}.")
    return {
        getattr(module, name.removesuffix("_SQL").lower()): sql
        for module in (importlib.import_module(info.name) for info in module_infos)
        for name, sql in vars(module).items()
        if name.endswith("_SQL")
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            query, sql, id=f"{query.__module__.split('.')[1]}.{query.__name__}"
        )
        for query, sql in (QUERY_TO_SQL | _collect_recipe_sql()).items()
    ],
)
def test_query_matches_sql(spark, sample_dir, awkward_dir, empty_dir, query, sql):
    def check(data_dir):
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df, data_dir, sql)
        return result_df

    checks = [
        partial(check, data_dir) for data_dir in (empty_dir, awkward_dir, sample_dir)
    ]
    results = (
        [run() for run in checks]
        if query in SERIAL_QUERIES
        else run_concurrently(spark, checks)
    )
    assert summarize_plan(results[-1]).nested_loops == 0


@pytest.mark.parametrize(
    "query",
    [
        loyalty.member_ranking,
        loyalty.last_before_join,
        store.invoice_reconciliation,
        snapshots.merged_master,
        housing.address_candidates,
    ],
)
def test_query_matches_sql_without_auto_broadcast(spark, large_dir, as_if_large, query):
    assert_matches_sql(query(spark, large_dir), large_dir, QUERY_TO_SQL[query])


@pytest.mark.parametrize(
    "other",
    [
        "SELECT * FROM diner_menu LIMIT 5",
        "SELECT * REPLACE (price + 1 AS price) FROM diner_menu",
        "SELECT * REPLACE (price::BIGINT AS price) FROM diner_menu",
        "SELECT * RENAME (price AS cost) FROM diner_menu",
    ],
)
def test_assert_matches_sql_detects_row_and_schema_mismatches(spark, sample_dir, other):
    menu_df = spark.read.parquet(f"{sample_dir}/diner_menu.parquet")
    with pytest.raises(AssertionError):
        assert_matches_sql(menu_df, sample_dir, other)
