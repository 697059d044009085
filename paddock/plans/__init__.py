"""Jobs: each reads the raw tables from a data folder and returns a DataFrame."""
