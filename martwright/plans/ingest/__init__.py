"""Ingestion: validate incoming data and load text files, Parquet files and database tables into the catalog."""
