"""Property sales: data cleaning, incremental updates and price analysis."""
