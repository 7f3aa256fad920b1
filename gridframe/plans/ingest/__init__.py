"""Jobs that ingest landed files and raw source data into warehouse tables."""
