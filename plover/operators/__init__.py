"""Reusable relational and statistical operators on DataFrames."""
