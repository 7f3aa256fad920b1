"""Day-ahead price forecasting across all areas: inputs, features, models, backtests and run history."""
