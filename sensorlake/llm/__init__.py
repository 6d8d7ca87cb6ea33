"""Operators that clean, count and pack text and vectors for model training."""
