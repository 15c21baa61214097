"""DataFrame jobs over customs lines. Each takes DataFrames and returns a DataFrame."""
