"""Music store sales: top customers, cities, artists and genres, and invoice reconciliation."""
