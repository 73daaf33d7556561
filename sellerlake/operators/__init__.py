"""Domain operators: each is a function from DataFrames to DataFrames."""
