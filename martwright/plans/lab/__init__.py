"""Lab pipeline: ingest result workbooks and report patients with multiple abnormal results."""
