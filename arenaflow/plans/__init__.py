"""Whole jobs: each function takes (spark, tables_dir) and returns a DataFrame."""
