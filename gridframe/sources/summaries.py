"""Summary and index tables maintained alongside a large table, so that a run can skip unchanged partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.columns import ColumnOrName
from gridframe.operators.aggregates import summarize
from gridframe.operators.joins import null_safe_join
from gridframe.operators.reshape import union_all
from gridframe.session import materialize
from gridframe.sources.warehouse import Table, Warehouse

PARTITION_COLUMN = "source_partition"
_VERSION_COLUMN = "source_version"


def refresh_partition_summaries(
    store: Warehouse,
    name: str,
    table: Table,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return a partial aggregate for every partition of a table, recomputing only the changed partitions.

    `aggregate` receives rows that include `PARTITION_COLUMN` and must group by it. Results are stored in
    `partials/<name>` with the version of each partition's source files, so changes are detected even if they came
    from another writer or a run was interrupted.
    """
    cache = store.table(f"partials/{name}")
    versions = table.versions()
    cached_versions = (
        cache.read()
        .where(F.isnotnull(_VERSION_COLUMN))
        .select(PARTITION_COLUMN, _VERSION_COLUMN)
        .collect()
        if cache.exists()
        else []
    )
    stale_partitions = {
        partition
        for partition, _ in versions.items() ^ set(map(tuple, cached_versions))
    }
    if stale_partitions:
        df = table.read_partitions(stale_partitions)
        serialized_versions = ",".join(
            f"{partition}:{version}" for partition, version in versions.items()
        )
        versions_df = store.spark.range(1, numPartitions=1).select(
            F.explode(F.str_to_map(F.lit(serialized_versions)))
        )
        parts = [
            aggregate(df.withColumn(PARTITION_COLUMN, table.partition(df))),
            versions_df.select(
                F.col("key").cast("int").alias(PARTITION_COLUMN),
                F.col("value").alias(_VERSION_COLUMN),
            ),
        ]
        if cached_versions:
            parts.append(
                cache.read().where(
                    F.isnull(_VERSION_COLUMN)
                    & ~F.col(PARTITION_COLUMN).isin(*stale_partitions)
                )
            )
        cache.replace(union_all(parts))
    return (
        cache.read()
        .where(F.isnull(_VERSION_COLUMN))
        .drop(PARTITION_COLUMN, _VERSION_COLUMN)
    )


def incremental_max_per_key(
    store: Warehouse, table: Table, keys: Sequence[str], /, **columns: ColumnOrName
) -> DataFrame:
    """Return each column's maximum per key, named by its keyword and maintained by `refresh_partition_summaries`."""
    partial_aggs = {name: F.max(value) for name, value in columns.items()}
    final_aggs = {name: F.max(name) for name in columns}
    name = "_".join([table.name, *keys, *columns])
    partials = refresh_partition_summaries(
        store,
        name,
        table,
        lambda df: summarize(df, [PARTITION_COLUMN, *keys], **partial_aggs),
    )
    return summarize(partials, keys, **final_aggs)


def replace_indexed_groups(
    store: Warehouse, table: Table, batch: DataFrame, groups: DataFrame
) -> None:
    """Run `table.replace_groups` with partition pruning, for groups (such as files) that span a few arbitrary partitions.

    The index table `spans/<name>` lists each group's partitions, and only those are read. The index is updated before
    the data is written, so an interrupted run can leave extra entries but never missing ones.
    """
    index = store.table(f"spans/{table.name}")

    def build_index_entries(df: DataFrame) -> DataFrame:
        return df.select(
            *groups.columns, table.partition(df).alias(PARTITION_COLUMN)
        ).distinct()

    if not table.exists():
        index.replace(build_index_entries(batch))
        return table.replace(batch)
    if not index.exists():
        index.replace(build_index_entries(table.read()))
    entries = materialize(
        null_safe_join(index.read(), groups, groups.columns, "left_semi")
    )
    index.append(
        null_safe_join(
            build_index_entries(batch), entries, entries.columns, "left_anti"
        )
    )
    table.replace_groups(
        batch,
        groups,
        within={
            partition
            for (partition,) in entries.select(PARTITION_COLUMN).distinct().collect()
        },
    )
