"""Jobs and reports for platform operations: directories, catalogues, freshness and exports."""
