"""Ingestion of source data into the raw zone and the warehouse, with pre-load validation and profiling."""
