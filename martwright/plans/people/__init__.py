"""Reports and exports built from the people register, which is ingested from CSV files."""
