"""Holdout evaluation of fill methods: mask observed points in real series, refill them and measure the error."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.times import DAY
from gridframe.gapfill.filling import fill_grid
from gridframe.gapfill.grid import Grid
from gridframe.gapfill.settings import FillSettings, SeriesSpec
from gridframe.operators.aggregates import mean_where, summarize
from gridframe.operators.joins import Lookup
from gridframe.operators.ranking import top_k
from gridframe.operators.reshape import select_series, union_all
from gridframe.session import materialize

# A value gap sets the held-out values to null; a timestamp gap drops their rows.
FAULT_TYPES = ("value_gap", "timestamp_gap")
EPSILON = 1e-12


@dataclass(frozen=True)
class Holdout:
    """A trial that masks the first `length` points at or after `start` in each series where all are observed."""

    start: datetime
    length: int = 8
    faults: tuple[str, ...] = FAULT_TYPES
    methods: tuple[str, ...] = ("linear", "donor_refined")
    context: timedelta = 28 * DAY
    settings: FillSettings = FillSettings()

    def __post_init__(self):
        if not self.faults or not set(self.faults) <= set(FAULT_TYPES):
            raise ValueError(
                f"faults must be some of {', '.join(FAULT_TYPES)}, not {self.faults}"
            )
        if not 1 <= self.length <= self.settings.max_gap:
            raise ValueError(
                f"length must be from 1 to the gap limit of {self.settings.max_gap}"
            )

    def series(self, rows: DataFrame, keys: tuple[str, ...], value: str) -> DataFrame:
        """Build the trial series per `fault`, labelled by `role`: `truth`, `faulted` and, per `method`, `filled`."""
        context_start = self.start - self.context
        context_end = self.start + self.context
        context_df = materialize(
            select_series(
                rows, [*keys, "ts", value], start=context_start, end=context_end
            )
        )
        holdout_df = top_k(
            context_df.where(F.col("ts") >= self.start), ["ts"], self.length, keys
        )
        holdout_stats = summarize(
            holdout_df, keys, _known=F.count(value), _hidden_until=F.max("ts")
        )
        eligible_series = holdout_stats.where(F.col("_known") == self.length)
        trials = (
            Lookup(eligible_series, keys)
            .join(context_df)
            .withColumn("fault", F.explode(F.lit(list(self.faults))))
        )

        is_held_out = F.col("ts").between(self.start, F.col("_hidden_until"))
        spec = SeriesSpec((*keys, "fault"), (value,))
        retained_df = trials.where(~is_held_out | (F.col("fault") == "value_gap"))
        masked_df = retained_df.withColumn(value, F.when(~is_held_out, F.col(value)))
        grid = Grid.infer(masked_df.select(*spec.columns), spec, self.settings)

        variants = [
            (trials.where(is_held_out), "truth", None),
            (grid.rows, "faulted", None),
        ]
        variants += [
            (fill_grid(grid, self.settings.using(method)), "filled", method)
            for method in self.methods
        ]
        return union_all(
            df.select(
                *spec.columns,
                F.lit(role).alias("role"),
                F.lit(method).cast("string").alias("method"),
            )
            for df, role, method in variants
        )

    def scores(
        self, trial_series: DataFrame, keys: tuple[str, ...], value: str
    ) -> DataFrame:
        """Compute error metrics per series, fault and method.

        `passed` is true if every held-out point was compared and no nulls remain after filling.
        """
        trial_keys = [*keys, "fault", "method"]
        is_truth = F.col("role") == "truth"
        is_filled = F.col("role") == "filled"
        methods = F.when(is_truth, F.lit(list(self.methods))).when(
            is_filled, F.array("method")
        )
        points = summarize(
            trial_series.withColumn("method", F.explode(methods)),
            ["ts", *trial_keys],
            truth=F.max(F.when(is_truth, F.col(value))),
            filled=F.max(F.when(is_filled, F.col(value))),
            is_hole=F.bool_or(is_filled & F.isnull(value)),
        )
        abs_error = F.abs(F.col("filled") - F.col("truth"))
        return summarize(
            points,
            trial_keys,
            compared_points=F.count(abs_error),
            mae=F.avg(abs_error),
            rmse=F.sqrt(F.avg(abs_error * abs_error)),
            max_error=F.max(abs_error),
            mape_pct=100
            * mean_where(
                F.abs("truth") > EPSILON, F.try_divide(abs_error, F.abs("truth"))
            ),
            passed=(F.count(abs_error) == self.length) & ~F.bool_or("is_hole"),
        )
