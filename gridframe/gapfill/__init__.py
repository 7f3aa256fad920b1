"""Gap detection and filling for keyed time series, with provenance and quality checks."""

from gridframe.gapfill.filling import fill_grid, fill_metrics, fill_table, was_filled
from gridframe.gapfill.grid import Grid
from gridframe.gapfill.settings import METHODS, FillSettings, SeriesSpec

__all__ = [
    "METHODS",
    "FillSettings",
    "Grid",
    "SeriesSpec",
    "fill_grid",
    "fill_metrics",
    "fill_table",
    "was_filled",
]
