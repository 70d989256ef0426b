"""Warehouse ETL on Spark: SCD Type 2 history, a promotion mart, laboratory reports, exports and streaming jobs."""

__version__ = "0.1.0"
