"""Small edge-case inputs for tests. All data is synthetic."""
