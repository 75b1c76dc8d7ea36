"""Data sources: the input Parquet tables, the historical CSV export and the CSV feed."""
