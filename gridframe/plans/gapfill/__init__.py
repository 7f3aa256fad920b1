"""Gap filling for the market tables: jobs that maintain gap-filled tables, and reports on gaps and fill methods."""
