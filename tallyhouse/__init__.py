"""Common analytics jobs on Spark: cleaning, profiling, ranking, comparison and scraping."""

__version__ = "0.1.0"
