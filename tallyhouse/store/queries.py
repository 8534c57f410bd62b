"""Store analysis queries over a data directory. Any output is written to shared scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.scratch import scratch_folder
from tallyhouse.sources.tables import load_table
from tallyhouse.store import analysis, folding, jobs, recommend, star
from tallyhouse.store.tables import INVOICES, TRACKS, load_all


def report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all results and return the invoice count and top customer per billing country."""
    return jobs.run_analysis(
        *load_all(spark, data_dir), scratch_folder(spark, "store-report")
    )


def senior_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most senior employee by job level."""
    return analysis.senior_employee(load_table(spark, data_dir, INVOICES))


def invoices_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices per billing country."""
    return analysis.invoices_by_country(load_table(spark, data_dir, INVOICES))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invoice totals, numbered in descending order."""
    return analysis.invoice_totals(load_table(spark, data_dir, INVOICES))


def best_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city with the highest revenue."""
    return analysis.best_city(load_table(spark, data_dir, INVOICES))


def best_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer with the highest total spend."""
    return analysis.best_customer(load_table(spark, data_dir, INVOICES))


def genre_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mailing list of customers who bought a Rock track."""
    return analysis.genre_buyers(*load_all(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten artists with the most Rock tracks."""
    return analysis.top_artists(load_table(spark, data_dir, TRACKS))


def long_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks that are longer than average."""
    return analysis.long_tracks(load_table(spark, data_dir, TRACKS))


def spend_on_top_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend on the best-selling artist."""
    return analysis.spend_on_top_artist(*load_all(spark, data_dir))


def top_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single most purchased genre per customer country."""
    return analysis.top_genre(*load_all(spark, data_dir))


def top_genre_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most purchased genres per customer country, including ties."""
    return analysis.top_genre_ties(*load_all(spark, data_dir))


def top_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single highest-spending customer per billing country."""
    return analysis.top_customer(load_table(spark, data_dir, INVOICES))


def top_customer_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-spending customers per billing country, including ties."""
    return analysis.top_customer_ties(load_table(spark, data_dir, INVOICES))


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with a mismatched total, unpriced lines or unknown tracks."""
    return analysis.reconcile_invoices(*load_all(spark, data_dir))


def artist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new artists per customer, based on sales before 2024."""
    return recommend.recommend_artists(*load_all(spark, data_dir))


def top_type_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nation's most purchased product types from six normalised tables."""
    tables = [load_table(spark, data_dir, name) for name in star.StarSchema._fields]
    return star.top_type_by_nation(star.StarSchema(*tables))


def folded_wholesale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise the wholesale star schema into store tables, analyse them and return invoices."""
    names = "orders", "lineitem", "customer", "nation", "part"
    database = folding.build_wholesale_database(
        *[load_table(spark, data_dir, name) for name in names]
    )
    invoices = jobs.denormalise_and_analyse(
        database, scratch_folder(spark, "folded-store"), "PROMO"
    )
    return invoices.drop("first_name", "email", "billing_city", "support_rep")
