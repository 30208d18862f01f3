"""Models trained on sales data. Each is fitted on aggregates and applied as Spark expressions."""
