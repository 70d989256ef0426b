"""Nightly refresh of the entire warehouse, reading from and writing to catalog tables."""
