"""Jobs: each reads landed tables from a folder and returns (or writes) a DataFrame."""
