"""Daily pipelines that orchestrate individual jobs, and their replay over historical data."""
