"""Warehouse tables: partitioned Parquet directories maintained with Spark's dynamic partition overwrite.

A write overwrites only the partitions in which a stored row is updated or deleted; rows for any other partition are
appended as new files. Spark commits each of those two steps once every task has succeeded, so a step whose computation
fails leaves the table unchanged, and retrying an interrupted write completes it. The directory swap itself is not
atomic, and a table supports one writer at a time.

Spark only overwrites partitions that receive a row. A partition whose rows were all deleted therefore gets a single
row with `is_placeholder` set, which `read_table` hides and other readers should filter out.

A hash-partitioned table doubles its bucket count as it grows, so that both bucket count and bucket size scale with
the square root of its size in bytes. With `n` buckets they are numbered `n` to `2n - 1`, so `n` can be inferred from
the directory names.
"""

import hashlib
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from gridframe.functions.times import utc_date
from gridframe.operators import merge
from gridframe.operators.joins import null_safe_join
from gridframe.operators.ranking import latest_per_key
from gridframe.operators.reshape import union_all
from gridframe.session import materialize, new_scratch_path
from gridframe.sources import paths

PERIOD_SETTING = "spark.gridframe.warehouse.period"
BUCKETS_SETTING = "spark.gridframe.warehouse.buckets"
PLACEHOLDER_COLUMN = "is_placeholder"

INITIAL_BUCKETS = 4
# A table with n buckets doubles its bucket count once the average bucket size reaches n times this value.
BUCKET_STEP_BYTES = 2**14
# Maximum number of batch values pushed down to the scan. More would match nearly every file anyway.
MAX_PUSHED_VALUES = 4096

# A date's partition number is its yyyymmdd integer divided by the period's divisor.
_PERIOD_DIVISORS = {"year": 10_000, "month": 100, "day": 1}
_PERIOD_DAYS = {10_000: 365, 100: 30, 1: 1}
_MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)

# Joins stored rows to select ("left_semi") or exclude ("left_anti") the obsolete ones.
Matcher = Callable[[DataFrame, str], DataFrame]


class Table:
    """A warehouse table, partitioned by the period of `by_time`, by a hash of `by_hash`, or not at all.

    Every write creates the table if it is missing, and all but `append` are idempotent. An `evolving` table allows
    schema evolution: writes may add columns. Files carry Bloom filters on the `indexed` column, by default `by_hash`,
    so that a small batch reads only the files that contain its keys. Session settings can override the `period` or
    fix the bucket count, either for all tables or, with the suffix `.<name>`, for this one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        *,
        by_time: str | None = None,
        by_hash: str | None = None,
        evolving: bool = False,
        period: str = "month",
        indexed: str | None = None,
        name: str = "",
    ):
        def get_setting(key: str, default: str) -> str:
            return spark.conf.get(f"{key}.{name}", spark.conf.get(key, default))

        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.name = name
        self.by_time = by_time
        self._by_hash = by_hash
        self._indexed = indexed or by_hash
        self._evolving = evolving
        period = get_setting(PERIOD_SETTING, period)
        if period not in _PERIOD_DIVISORS:
            raise ValueError(
                f"{PERIOD_SETTING} must be one of {', '.join(_PERIOD_DIVISORS)}"
            )
        self._divisor = _PERIOD_DIVISORS[period]
        self._fixed_buckets = int(get_setting(BUCKETS_SETTING, "0")) if by_hash else 1
        bucket_column = (
            f"part_of_{self._fixed_buckets}" if self._fixed_buckets else "part_bucket"
        )
        self._part = f"part_{period}" if by_time else bucket_column
        self._written_schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether a write to the table has ever completed."""
        return bool(paths.list_visible_names(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read the whole table. Consume or materialize the result before the next write."""
        return self._scan(self.path)

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows from `start` to `end` inclusive, pruning all other partitions."""
        return self.read_partitions(self._partitions_between(start, end)).where(
            self._is_between(start, end)
        )

    def read_partitions(self, partitions: set[int]) -> DataFrame:
        """Read the given partitions. If none exists, return an empty DataFrame with another partition's schema."""
        existing = self._partitions()
        if partitions.isdisjoint(existing):
            return self._scan(self._folder(max(existing))).limit(0)
        return self._scan(*map(self._folder, sorted(partitions & existing)))

    def read_matching(
        self, lookup_keys: DataFrame, within: set[int] | None = None
    ) -> DataFrame:
        """Read the rows that match `lookup_keys` on all its columns, scanning as few files as the layout allows.

        If the partitions that can contain matches are known, pass them as `within`.
        """
        if within is None and self._layout_column in lookup_keys.columns:
            within = self.partitions_of(lookup_keys)
        candidates = self.read() if within is None else self.read_partitions(within)
        return null_safe_join(
            self._narrowed(candidates, lookup_keys),
            lookup_keys,
            lookup_keys.columns,
            "left_semi",
        )

    def latest_time(self) -> datetime | None:
        """Return the maximum `by_time` timestamp from the last non-empty partition, or None if there is none."""
        for number in sorted(self._partitions() - {0}, reverse=True):
            (latest,) = merge.collect_timestamps(
                self.read_partitions({number}), F.max(self.by_time)
            )
            if latest is not None:
                return latest
        return None

    def partition(self, rows: DataFrame) -> Column:
        """Return each row's partition number, or 0 if its timestamp is null."""
        if self._by_hash:
            return self._bucket(self._buckets())
        return self._period(rows, self.by_time) if self.by_time else F.lit(0)

    def partitions_of(self, *dfs: DataFrame) -> set[int]:
        """Return the partitions that the rows of the given DataFrames belong to."""
        return set().union(*self._partitions_by_frame(*dfs))

    def partitions_spanned(self, ranges: DataFrame, start: str, end: str) -> set[int]:
        """Return the existing partitions that overlap any of the inclusive time ranges."""
        bounds = (
            ranges.groupBy(self._period(ranges, start))
            .agg(F.max(self._period(ranges, end)))
            .collect()
        )
        return {
            number
            for number in self._partitions()
            if any(first <= number <= last for first, last in bounds)
        }

    def versions(self) -> dict[int, str]:
        """Return a hash of each partition's file names, which changes on every write to it. No file is opened."""
        files_by_folder = paths.list_files_by_folder(self.spark, self.path)
        listings = {
            number: "/".join(files_by_folder.get(f"{self._part}={number}", ()))
            for number in self._partitions()
        }
        return {
            number: hashlib.sha256(listing.encode()).hexdigest()[:32]
            for number, listing in listings.items()
        }

    def replace(
        self, rows: DataFrame, order: Sequence[Column] = (), *, dealt: bool = False
    ) -> None:
        """Overwrite the whole table with `rows`, sorted by `order` if given.

        Set `dealt` to skip the shuffle if the input is pre-partitioned so that each task has many rows for each table
        partition it writes.
        """
        self._overwrite(rows, self._partitions(), order, dealt)
        self._grow(order)

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files, without checking the stored rows."""
        if self._partitions():
            self._write(self._laid_out(rows), mode="append")
        else:
            self._overwrite(rows)
        self._grow()

    def upsert(
        self,
        batch: DataFrame,
        *,
        update: Sequence[str] | None = None,
        newer_by: Sequence[str] | None = None,
        announce: Callable[[DataFrame], None] | None = None,
        dealt: bool = False,
    ) -> None:
        """Upsert a batch into the table on its keys; see `merge.upsert` for the options.

        The `announce` callback receives the inserted and updated rows before any of them is written. Set `dealt` if
        the batch is range-partitioned by the keys, time first: an initial load is then deduplicated and written in
        those same tasks.
        """
        batch = latest_per_key(batch, self.keys, newer_by) if newer_by else batch
        on_change = announce or (lambda rows: None)
        if not self.exists():
            on_change(batch)
            return self.replace(batch, dealt=True) if dealt else self.append(batch)
        batch = materialize(batch)
        merge_batch = partial(
            merge.upsert, keys=self.keys, update=update, newer_by=newer_by
        )
        if not self._layout_column and not announce:
            return self._overwrite(merge_batch(self.read(), batch))

        # Pruning is only safe if the key determines the partition; otherwise the stored row may be in another one.
        target_partitions = (
            self.partitions_of(batch) & self._partitions()
            if self._layout_column in self.keys
            else None
        )
        if target_partitions == set():
            on_change(batch)
            return self.append(batch)
        matched = self.read_matching(batch.select(*self.keys), target_partitions)
        matched = matched if target_partitions else materialize(matched)
        changes = materialize(merge.diff_rows(matched, merge_batch(matched, batch)))
        old, new = (
            changes.where(F.col(merge.IS_NEW) == is_new).drop(merge.IS_NEW)
            for is_new in (False, True)
        )
        on_change(new)
        self._apply(
            new,
            old,
            lambda stored, how: null_safe_join(
                stored, old.select(*self.keys), self.keys, how
            ),
        )

    def replace_groups(
        self, batch: DataFrame, groups: DataFrame, within: set[int] | None = None
    ) -> None:
        """Delete the stored rows that `read_matching` returns for `groups`, and insert the batch."""
        if not self.exists():
            return self.append(batch)
        groups = groups.distinct()
        deletes = self.read_matching(groups, within)
        self._apply(
            materialize(batch),
            deletes,
            lambda stored, how: null_safe_join(stored, groups, groups.columns, how),
        )

    def replace_matching(
        self,
        batch: DataFrame,
        *matchers: Matcher,
        since: datetime | None = None,
        within: set[int] | None = None,
    ) -> None:
        """Delete the stored rows selected by any matcher, and insert the batch.

        Partitions before `since` or not listed in `within` are not read.
        """
        if not self.exists():
            return self.append(batch)
        partitions = (
            self._partitions_between(since, _MAX_TIMESTAMP)
            if since
            else self._partitions()
        )
        candidates = self.read_partitions(
            partitions if within is None else partitions & within
        )
        self._apply(
            materialize(batch),
            union_all(matcher(candidates, "left_semi") for matcher in matchers),
            *matchers,
        )

    def replace_range(
        self, batch: DataFrame, start: datetime, end: datetime, dealt: bool = False
    ) -> None:
        """Overwrite `start` to `end` inclusive with the batch's rows in that range; see `replace` for `dealt`."""
        in_range = self._is_between(start, end)
        if not self.exists():
            return self._overwrite(batch.where(in_range), dealt=dealt)
        affected_partitions = self._partitions_between(start, end)
        rows = union_all(
            [
                self.read_partitions(affected_partitions).where(~in_range),
                batch.where(in_range),
            ]
        )
        self._overwrite(rows, affected_partitions, dealt=dealt)

    def periods_between(self, start: datetime, end: datetime) -> int:
        """Estimate the number of partitions in a time range."""
        return (end - start).days // _PERIOD_DAYS[self._divisor] + 1

    def delete_where(self, condition: Column) -> None:
        """Delete any stored rows for which `condition` is true."""
        if self.exists():
            affected_partitions = self.partitions_of(self.read().where(condition))
            self._overwrite(
                self.read_partitions(affected_partitions).where(
                    ~condition.eqNullSafe(True)
                ),
                affected_partitions,
            )

    @property
    def _layout_column(self) -> str | None:
        return self.by_time or self._by_hash

    def _apply(
        self, inserts: DataFrame, deletes: DataFrame, *matchers: Matcher
    ) -> None:
        """Rewrite the partitions containing `deletes`, the rows the matchers select, and append to all others."""
        rewrite_partitions, insert_partitions = self._partitions_by_frame(
            deletes, inserts
        )
        is_rewritten = self.partition(inserts).isin(*rewrite_partitions)
        if rewrite_partitions:
            retained = self.read_partitions(rewrite_partitions)
            for matcher in matchers:
                retained = matcher(retained, "left_anti")
            self._overwrite(
                union_all([retained, inserts.where(is_rewritten)]), rewrite_partitions
            )
        if insert_partitions - rewrite_partitions:
            self._write(self._laid_out(inserts.where(~is_rewritten)), mode="append")
        self._grow()

    def _grow(self, order: Sequence[Column] = ()) -> None:
        """Rebucket the table if its size requires more buckets. The same write empties the old buckets.

        This happens each time the table grows fourfold, so on average a row is moved little more than once.
        """
        if self._fixed_buckets:
            return
        size_bytes = paths.size_in_bytes(self.spark, self.path)
        num_buckets = self._buckets()
        target_buckets = 1 << isqrt(size_bytes // BUCKET_STEP_BYTES).bit_length()
        if target_buckets > num_buckets:
            rows = self.read()
            rebucketed = self._laid_out(rows, order, self._bucket(target_buckets))
            self._write(
                rebucketed.unionByName(
                    self._placeholders(rows, sorted(self._partitions()))
                )
            )

    def _is_between(self, start: datetime, end: datetime) -> Column:
        return F.col(self.by_time).between(start, end)

    def _buckets(self) -> int:
        return (
            self._fixed_buckets
            or 1 << max({INITIAL_BUCKETS, *self._partitions()}).bit_length() - 1
        )

    def _bucket(self, num_buckets: int) -> Column:
        return (
            F.pmod(F.xxhash64(self._by_hash), F.lit(num_buckets))
            + (0 if self._fixed_buckets else num_buckets)
        ).cast("int")

    def _period(self, rows: DataFrame, time: str) -> Column:
        day = (
            F.col(time)
            if isinstance(rows.schema[time].dataType, DateType)
            else utc_date(time)
        )
        date_key = F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
        return F.coalesce((date_key / self._divisor).cast("int"), F.lit(0))

    def _narrowed(self, stored: DataFrame, lookup_keys: DataFrame) -> DataFrame:
        """Prefilter `stored` on the indexed values in `lookup_keys` using predicate pushdown. May keep extra rows."""
        if self._indexed not in lookup_keys.columns:
            return stored
        values = [
            value
            for (value,) in lookup_keys.select(self._indexed)
            .distinct()
            .take(MAX_PUSHED_VALUES + 1)
        ]
        if len(values) > MAX_PUSHED_VALUES:
            return stored
        non_null_matches = stored.where(
            F.col(self._indexed).isin([value for value in values if value is not None])
        )
        # Bloom filters do not track nulls, so combining both checks in one predicate would disable them.
        return (
            non_null_matches.union(stored.where(F.isnull(self._indexed)))
            if None in values
            else non_null_matches
        )

    def _partitions_by_frame(self, *dfs: DataFrame) -> list[set[int]]:
        """Return the partitions that each DataFrame's rows belong to, using a single Spark job."""
        tagged_dfs = (
            rows.select(F.lit(n), self.partition(rows)).toDF("n", "number")
            for n, rows in enumerate(dfs)
        )
        partition_rows = union_all(tagged_dfs).distinct().collect()
        return [
            {row.number for row in partition_rows if row.n == n}
            for n in range(len(dfs))
        ]

    def _partitions(self) -> set[int]:
        """Return the existing partition numbers."""
        names = paths.list_visible_names(self.spark, self.path)
        for name in names:
            if not name.startswith(f"{self._part}="):
                raise ValueError(
                    f"{self.path} is not a table partitioned by {self._part}: it holds {name}"
                )
        return {int(name.partition("=")[2]) for name in names}

    def _partitions_between(self, start: datetime, end: datetime) -> set[int]:
        first, last = (
            int(f"{bound.astimezone(UTC):%Y%m%d}") // self._divisor
            for bound in (start, end)
        )
        return {number for number in self._partitions() if first <= number <= last}

    def _folder(self, partition: int) -> str:
        return f"{self.path}/{self._part}={partition}"

    def _scan(self, *folders: str) -> DataFrame:
        reader = self.spark.read.options(basePath=self.path, mergeSchema=self._evolving)
        if self._written_schema and not self._evolving:
            reader = reader.schema(self._written_schema)
        return (
            reader.parquet(*folders)
            .where(~F.col(PLACEHOLDER_COLUMN))
            .drop(PLACEHOLDER_COLUMN, self._part)
        )

    def _laid_out(
        self,
        rows: DataFrame,
        order: Sequence[Column] = (),
        number: Column | None = None,
        dealt: bool = False,
    ) -> DataFrame:
        """Add the partition column, using `number` if given, then distribute and sort the rows for writing."""
        number = self.partition(rows) if number is None else number
        rows = rows.withColumns({PLACEHOLDER_COLUMN: F.lit(False), self._part: number})
        if order:
            return rows.orderBy(self._part, *order)
        if self._layout_column:
            # Rebalancing coalesces small partitions into few files and splits large ones across many tasks.
            rows = rows if dealt else rows.hint("rebalance", self._part)
            return rows.sortWithinPartitions(self._part, self._layout_column)
        return rows

    def _overwrite(
        self,
        rows: DataFrame,
        partitions: set[int] = frozenset(),
        order: Sequence[Column] = (),
        dealt: bool = False,
    ) -> None:
        """Overwrite the partitions that `rows` belong to, and empty the rest of `partitions`."""
        old_versions = self.versions() if partitions else {}
        output = self._laid_out(rows, order, dealt=dealt)
        self._write(output)
        self._written_schema = output.schema

        unchanged_versions = (
            old_versions.items() & self.versions().items() if old_versions else ()
        )
        stale_partitions = [
            number for number, _ in unchanged_versions if number in partitions
        ]
        if stale_partitions or not self.exists():
            self._write(self._placeholders(rows, stale_partitions or [0]))

    def _placeholders(self, rows: DataFrame, partitions: list[int]) -> DataFrame:
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in rows.schema
        }
        partition_rows = self.spark.range(1, numPartitions=1).select(
            F.explode(F.lit(partitions)).alias(self._part)
        )
        return partition_rows.withColumns(
            {**null_columns, PLACEHOLDER_COLUMN: F.lit(True)}
        )

    def _write(self, rows: DataFrame, mode: str = "overwrite") -> None:
        options = _bloom_filter_options(self._indexed) if self._indexed else {}
        writer = rows.write.mode(mode).options(
            partitionOverwriteMode="dynamic", **options
        )
        writer.partitionBy(self._part).parquet(self.path)


def _bloom_filter_options(column: str) -> dict[str, object]:
    """Return Parquet options for adaptively sized Bloom filters with a false positive rate of 1 in 100,000."""
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.fpp#{column}": 0.00001,
        f"parquet.bloom.filter.candidates.number#{column}": 13,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 2**23,
    }


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read any warehouse table without knowing its partition layout."""
    rows = spark.read.option("mergeSchema", True).parquet(path)
    return rows.where(~F.col(PLACEHOLDER_COLUMN)).drop(
        PLACEHOLDER_COLUMN, rows.columns[-1]
    )


class Warehouse:
    """A directory of tables. `root` defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def path(self, name: str) -> str:
        """Return the path of a table or other output."""
        return f"{self.root}/{name}"

    def table(self, name: str, keys: Sequence[str] = (), **table_options) -> Table:
        """Return a table of this warehouse; `table_options` are passed to `Table`."""
        return Table(self.spark, self.path(name), keys, name=name, **table_options)

    def publish(
        self, name: str, rows: DataFrame, order: Sequence[Column] = (), **table_options
    ) -> DataFrame:
        """Overwrite a table with `rows` and read it back."""
        table = self.table(name, **table_options)
        table.replace(rows, order)
        return table.read()
