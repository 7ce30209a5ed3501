"""Readers for feeds and raw files, and writers for reports and persisted tables."""
