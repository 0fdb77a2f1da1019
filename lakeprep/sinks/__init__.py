"""Writers for Parquet datasets and catalog tables."""
