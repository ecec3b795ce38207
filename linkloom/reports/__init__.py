"""Reports on input data and link yield. Each takes parsed DataFrames and returns a DataFrame."""
