"""Jobs and queries: each function reads the tables of a data folder (or takes
DataFrames) and returns the result as a DataFrame."""
