"""Classifier training, tuning, persistence, scoring and evaluation. Training uses MLlib."""
