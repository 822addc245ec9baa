"""Analytics plans, one module per subject. Each function maps DataFrames to a DataFrame."""
