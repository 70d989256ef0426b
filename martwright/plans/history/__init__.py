"""Build an SCD Type 2 history or a current-state table from full nightly snapshots of a source table."""
