"""Predict unscheduled aircraft interruptions from sensor files and operational tables, on Spark."""

__version__ = "0.1.0"
