"""Reports and models over pipeline output. Each takes DataFrames and returns a DataFrame."""
