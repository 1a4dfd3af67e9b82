"""Curated tables, maintained from the standardized batches and published for analysts."""
