"""Data sources and sinks: source tables, landed files and warehouse tables."""
