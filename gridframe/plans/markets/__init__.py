"""Reports on prices, the power system, cross-border trade and hydro power across all market areas."""
