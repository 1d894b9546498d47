"""Operators: validation, dedup, fraud rules, features, quality, health and maintenance."""
