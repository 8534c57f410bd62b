"""Small example queries over a data directory, one for each common DataFrame operation.

They show analysts familiar with SQL or pandas the equivalent operations in this library, including
where Spark's defaults differ. Each is followed by the DuckDB reference query it is tested against.
"""
