"""Batch jobs. Each takes DataFrames and a `Store`, and is safe to interrupt and rerun."""
