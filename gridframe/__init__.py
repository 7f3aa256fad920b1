"""Energy-system data on Spark: feed loading, gap filling, price forecasts and market analytics."""

__version__ = "0.1.0"
