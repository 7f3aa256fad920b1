"""Score and improve the realism of filled gaps.

Both functions take an already filled grid with a boolean column that flags the imputed values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.text import format_series_key
from gridframe.gapfill.grid import Grid, apply_per_tile
from gridframe.kernels.detectability import (
    SCORE_WEIGHTS,
    RefinementSettings,
    refine_gap_fills,
    score_gaps,
)

CONTEXT_SLOTS = 48
DEFAULT_REFINEMENT = RefinementSettings(
    context=CONTEXT_SLOTS, target=0.3, max_passes=50, seed=42
)
REFINEMENT_COLUMNS = ("polished", "passes", "score_before", "score_after")


def score_imputations(
    grid: Grid,
    value_col: str,
    flag_col: str,
    max_gap: int,
    context: int = CONTEXT_SLOTS,
) -> DataFrame:
    """Return one row per filled gap with a `score` that increases as the gap differs from the surrounding slots.

    The score is a weighted sum of four terms: boundary discontinuity (`edge`), `variance`, lag-1 autocorrelation
    (`autocorr`) and a Kolmogorov-Smirnov test of the distribution (`ks`).
    """
    score_cols = (*SCORE_WEIGHTS, "score")
    scored = apply_per_tile(
        grid.tiles(context + max_gap),
        lambda tile: score_gaps(
            tile, tile.column(value_col), tile.column(flag_col), context
        ),
        ", ".join(f"{name} double" for name in score_cols),
    )
    gaps = grid.named(scored.where(F.isnotnull("score")))
    return gaps.select(*grid.spec.keys, F.col("ts").alias("gap_start"), *score_cols)


def refine_fills(
    grid: Grid,
    value_col: str,
    flag_col: str,
    max_gap: int,
    settings: RefinementSettings = DEFAULT_REFINEMENT,
) -> DataFrame:
    """Iteratively blend, rescale, perturb and smooth each filled gap to reduce its score to a target.

    Returns all rows. Filled rows also get the refined value (`polished`), the number of `passes`, and their gap's
    `score_before` and `score_after`. `score_after` never exceeds `score_before`.
    """
    seed = F.xxhash64(format_series_key(grid.spec.keys), F.lit(value_col))
    refined = apply_per_tile(
        grid.named(grid.tiles(settings.context + max_gap)).withColumn("_seed", seed),
        lambda tile: refine_gap_fills(
            tile,
            tile.column(value_col),
            tile.column(flag_col),
            int(tile.column("_seed")[0]),
            settings,
        ),
        "polished double, passes int, score_before double, score_after double",
    )
    return refined.select(*grid.rows.columns, *REFINEMENT_COLUMNS)
