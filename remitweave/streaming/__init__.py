"""Incremental updates to stored tables from streams or batch deliveries."""
