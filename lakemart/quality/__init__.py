"""Data quality checks, freshness, reconciliation and profiling for raw and warehouse tables."""
