"""Data quality audits that profile the sources and find rows the loads would drop or corrupt."""
