"""The sales warehouse: staging views, dimensions, the fact table, SCD2 histories and marts."""
