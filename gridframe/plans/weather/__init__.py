"""Jobs and reports on weather forecasts and the reanalysis grid."""
