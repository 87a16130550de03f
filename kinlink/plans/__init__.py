"""End-to-end jobs over a data folder. Each takes (spark, data_dir) and returns a DataFrame."""
