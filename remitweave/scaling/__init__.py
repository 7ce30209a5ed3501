"""Joins, ordered scans and graph operations that tolerate heavy key skew."""
