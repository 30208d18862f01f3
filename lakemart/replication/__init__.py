"""Replicate tables from a source to a target through a CSV data lake, and audit the lake."""
