"""Jobs and reports on generation assets: outages, availability and capacity."""
