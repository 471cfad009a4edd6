"""Generic DataFrame operators that take column names and return DataFrames."""
