"""Schema enforcement, filtering and reshaping operators."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridframe.functions.columns import ColumnOrName, record, explode_structs
from gridframe.functions.numbers import loose_number, nan_to_null

# Query planning is slow beyond this many columns, so any remaining fields are preserved in a single map column.
MAX_COLUMNS = 2_000


def require_columns(
    df: DataFrame, columns: Iterable[str], table: str = "the input"
) -> None:
    """Fail fast with a ValueError if any of the required columns are missing."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"{table} lacks the columns {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    renames: Mapping[str, str] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Conform `df` to `schema` and drop rows with a null in any `required` column.

    Missing columns, values that cannot be cast and NaN all become null.
    """
    df = df.withColumnsRenamed(dict(renames or {}))
    existing_cols = set(df.columns)
    columns = [
        (F.col(field.name) if field.name in existing_cols else F.lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    conformed_df = replace_nan_with_null(df.select(*columns))
    return conformed_df.dropna(subset=list(required)) if required else conformed_df


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every top-level double column."""
    double_cols = {
        name: nan_to_null(name)
        for name, data_type in df.dtypes
        if data_type == "double"
    }
    return df.withColumns(double_cols) if double_cols else df


def select_series(
    df: DataFrame,
    columns: Sequence[str] = ("*",),
    where: Column | str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    include_end: bool = True,
) -> DataFrame:
    """Filter a time series by a `ts` range and a condition (a Column or SQL string), then select `columns`."""
    if start is not None:
        df = df.where(F.col("ts") >= start)
    if end is not None:
        df = df.where(F.col("ts") <= end if include_end else F.col("ts") < end)
    if where is not None:
        df = df.where(where)
    return df.select(*columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_metrics(
    df: DataFrame,
    ids: Sequence[str],
    metrics: Mapping[str, ColumnOrName],
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot labelled columns into `metric` and `value` rows in a single pass."""
    metric_structs = [
        record(metric=F.lit(label), value=value) for label, value in metrics.items()
    ]
    unpivoted_df = df.select(*ids, explode_structs(*metric_structs))
    return unpivoted_df if keep_nulls else unpivoted_df.where(F.isnotnull("value"))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expensive expression only once per row.

    Spark inlines a column's expression into every filter on it. Passing the values through a single-row
    generator blocks predicate pushdown, so later filters run on the computed values.
    """
    temp_cols = {f"_computed_{name}": value for name, value in columns.items()}
    values_struct = record(**dict(zip(columns, temp_cols)))
    return (
        df.withColumns(temp_cols)
        .drop(*columns)
        .select("*", explode_structs(values_struct))
        .drop(*temp_cols)
    )


def extract_measures(records: DataFrame, reserved_fields: Sequence[str]) -> DataFrame:
    """Unpivot schemaless records stored in the `fields` map into `measure`, `value` and `dimension` rows.

    Every unreserved numeric field is a measure. The remaining non-empty, unreserved fields form its dimension,
    concatenated as `name=text; name=text` in their original order.
    """
    entries = F.filter(
        F.map_entries("fields"),
        lambda field: ~field.key.isin(*reserved_fields) & (field.value != ""),
    )
    parsed_fields = F.transform(
        entries,
        lambda field: record(
            name=field.key, text=field.value, number=loose_number(field.value)
        ),
    )
    dimension_fields = F.filter("_parsed", lambda field: field.number.isNull())
    labels = F.transform(
        dimension_fields, lambda field: F.concat(field["name"], F.lit("="), field.text)
    )
    return (
        records.withColumn("_parsed", parsed_fields)
        .withColumn("dimension", F.nullif(F.array_join(labels, "; "), F.lit("")))
        .withColumn(
            "_field",
            F.explode(F.filter("_parsed", lambda field: field.number.isNotNull())),
        )
        .withColumns({"measure": F.col("_field.name"), "value": F.col("_field.number")})
        .drop("fields", "_parsed", "_field")
    )


def expand_fields_to_columns(
    df: DataFrame, names: Sequence[str], has_more: bool = False
) -> DataFrame:
    """Flatten the `fields` map into one column per name. With `has_more`, keep the rest in the `other_fields` map.

    Spark column names are case-insensitive, so names that differ only in case are coalesced into one column.
    A name that collides with an existing column gets the prefix `field_`.
    """
    passthrough_cols = [column for column in df.columns if column != "fields"]
    reserved_names = {column.lower() for column in passthrough_cols} | {"other_fields"}
    case_variants: dict[str, list[str]] = {}
    for name in sorted(names):
        case_variants.setdefault(name.lower(), []).append(name)
    fields = F.col("fields")
    field_cols = [
        F.coalesce(*[fields[name] for name in group]).alias(
            f"field_{group[0]}" if lower_name in reserved_names else group[0]
        )
        for lower_name, group in case_variants.items()
    ]
    if has_more:
        field_cols.append(
            F.map_filter(fields, lambda name, _: ~name.isin(*names)).alias(
                "other_fields"
            )
        )
    return df.select(*passthrough_cols, *field_cols)


def collect_top_field_names(
    field_usage_df: DataFrame,
) -> dict[str, tuple[list[str], bool]]:
    """Collect each table's most frequent field names from (table, field) rows, and whether it exceeds `MAX_COLUMNS`."""
    counts_df = field_usage_df.toDF("owner", "name").groupBy("owner", "name").count()
    rank = F.row_number().over(
        Window.partitionBy("owner").orderBy(F.isnull("name"), F.desc("count"), "name")
    )
    ranked_df = counts_df.withColumn("place", rank).where(
        F.col("place") <= MAX_COLUMNS + 1
    )
    top_names = F.collect_list(F.when(F.col("place") <= MAX_COLUMNS, F.col("name")))
    tables_df = ranked_df.groupBy("owner").agg(
        F.sort_array(top_names), F.count("name") > MAX_COLUMNS
    )
    return {table: (names, has_more) for table, names, has_more in tables_df.collect()}
