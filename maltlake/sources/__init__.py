"""Data sources: the paginated API, the raw layer and exported Parquet tables."""
