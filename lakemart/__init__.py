"""Database-to-lake replication and a sales warehouse, built on Spark DataFrames."""
