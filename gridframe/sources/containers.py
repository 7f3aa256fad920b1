"""Readers for ZIP archives and XML documents with an unknown schema, which Spark cannot read natively.

Neither is fully expanded in memory. Archive members are distributed across tasks while still compressed, then
decompressed block by block. XML documents are streamed through the parser one record at a time.
"""

from collections.abc import Callable, Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridframe.functions.numbers import or_zero
from gridframe.kernels import containers
from gridframe.operators.aggregates import summarize
from gridframe.operators.joins import Lookup
from gridframe.operators.reshape import union_all
from gridframe.session import materialize
from gridframe.sources.blocks import Blocks, block_bytes
from gridframe.sources.landed import flag_error, flag_failed_downloads

_MEMBER_SCHEMA = "member string, member_no int, member_count int, packing array<long>, content binary, damage string"
_BLOCK_SCHEMA = "block_no int, content binary, damage string"


def _check_integrity(
    files: DataFrame, is_valid: Callable[[bytes], bool], error_message: str
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_corrupt(contents: pa.Array) -> pa.Array:
        return pa.array(
            [not is_valid(content.as_py() or b"") for content in contents], pa.bool_()
        )

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for every filter on `problem`.
    return flag_error(
        flag_failed_downloads(files),
        is_corrupt.asNondeterministic()("content"),
        error_message,
    )


def check_archives(files: DataFrame) -> DataFrame:
    """Flag failed downloads and files that are not intact ZIP archives."""
    return _check_integrity(files, containers.is_zip, containers.CORRUPT_ZIP_MESSAGE)


def check_xml(files: DataFrame) -> DataFrame:
    """Flag failed downloads and files that are not well-formed XML."""
    return _check_integrity(files, containers.is_xml, "cut-off or invalid XML")


def _extract_files(
    df: DataFrame,
    extractor: Callable[..., Iterable[dict]],
    schema: str,
    *extra_cols: str
) -> DataFrame:
    """Replace each valid file's `content` and `extra_cols` with the rows that `extractor` produces from them.

    An invalid file keeps one row. Any `damage` reported by the extractor becomes that row's `problem`.
    """
    files = df.withColumn("content", F.when(F.isnull("problem"), F.col("content")))
    inputs = ["content", *extra_cols]
    row_schema = StructType.fromDDL(schema)
    output_schema = StructType([*files.drop(*inputs).schema, *row_schema])
    rows = files.mapInArrow(
        partial(
            containers.open_batches, extractor, inputs, to_arrow_schema(row_schema)
        ),
        output_schema,
    )
    return (
        flag_error(rows, F.isnotnull("damage"), F.col("damage")).drop("damage")
        if "damage" in row_schema.names
        else rows
    )


def read_archive_members(
    files: DataFrame,
    file_filter: Callable[[DataFrame], DataFrame] = lambda files: files,
) -> Blocks:
    """Read the members of landed ZIP archives as blocks, with `member` (name), 1-based `member_no` and `member_count`.

    Each member is decompressed once, by a single task. A corrupt member invalidates the whole archive, which keeps
    one row with the error. `file_filter`, such as `read_latest_files`, is then applied to the archives.
    """
    spark = files.sparkSession
    file_cols = files.drop("content", "problem").columns
    members = _extract_files(
        flag_failed_downloads(files), containers.packed_members, _MEMBER_SCHEMA
    )
    # Compressed size understates the work, so set the partition count explicitly to prevent AQE coalescing.
    repartitioned = members.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file_id", "member_no"
    )
    inflated = _extract_files(
        repartitioned,
        partial(containers.inflated_blocks, block_bytes(spark)),
        _BLOCK_SCHEMA,
        "packing",
    )
    rows = materialize(inflated.withColumn("block_no", or_zero("block_no")))

    archive_stats = summarize(
        rows,
        file_cols,
        problem=F.max("problem"),
        cuts=F.count_if(F.col("block_no") > 0),
    )
    archives = Lookup(
        file_filter(archive_stats), ["file_id"], cuts=or_zero(F.sum("cuts"))
    )
    joined = archives.keyed_by("file_id", ["problem"]).join(
        rows.drop("problem"), spread_by=["member_no", "block_no"]
    )
    invalid = archives.rows.where(F.isnotnull("problem")).select(
        *file_cols, "problem", F.lit(0).alias("block_no")
    )
    blocks = Blocks(
        union_all([joined.where(F.isnull("problem")), invalid]),
        is_split=archives.totals["cuts"] > 0,
    )
    return blocks.dealt(archives.totals["cuts"]) if blocks.is_split else blocks


def parse_xml_records(checked_files: DataFrame, tag: Column | None = None) -> DataFrame:
    """Parse the output of `check_xml` into one row per child of the root element, with a `fields` map.

    If `tag` is given, only children with that name and at least one field are included. Namespaces are ignored,
    field order is preserved, and the encoding is taken from the document.
    """
    files, extra_cols = (
        (checked_files, [])
        if tag is None
        else (checked_files.withColumn("_tag", tag), ["_tag"])
    )
    return _extract_files(
        files,
        containers.xml_children,
        "line_no int, fields map<string, string>",
        *extra_cols
    )
