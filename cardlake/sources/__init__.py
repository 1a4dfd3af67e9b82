"""Readers for all of the lake's data sources: folders, file drops, archives and SQL warehouses."""
