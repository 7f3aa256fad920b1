"""Split text files into line-aligned blocks so that one large file can be parsed in parallel.

A block does not contain file-level context such as its line offset or the file's header. That context is computed
with a prefix scan per file, which runs over one narrow summary row per block rather than over the full text.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gridframe.functions.numbers import or_zero
from gridframe.kernels.containers import join_lines
from gridframe.operators.joins import Lookup, null_safe_join
from gridframe.session import materialize
from gridframe.sources.landed import (
    decode,
    explode_lines,
    list_folder,
    flag_failed_downloads,
)

BLOCK_BYTES_SETTING = "spark.gridframe.read.blockBytes"
DEFAULT_BLOCK_BYTES = 2**20
BLOCKS_PER_TASK = 32


def block_bytes(spark: SparkSession) -> int:
    """Return the size above which a file is split. A block ends with the line that takes it to this size."""
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))


@dataclass(frozen=True)
class Blocks:
    """One row per block, with the file's columns and a `block_no` that increases from 0 within each file.

    If `is_split` is false, every file is a single block and no step needs a prefix scan or a shuffle.
    """

    rows: DataFrame
    is_split: bool

    @classmethod
    def of(cls, files: "DataFrame | Blocks", encoding: str = "utf-8") -> "Blocks":
        """Decode blocks or landed files into `text`. Landed files are split if any exceeds the block size."""
        if isinstance(files, Blocks):
            return files.with_rows(
                decode(files.rows, encoding, is_start=F.col("block_no") == 0)
            )
        block_size = block_bytes(files.sparkSession)
        decoded = decode(files, encoding)
        max_bytes, total_bytes = files.agg(
            F.max(F.length("content")), F.sum(F.length("content"))
        ).first()
        if (max_bytes or 0) <= block_size:
            return cls(decoded.withColumn("block_no", F.lit(0)), is_split=False)
        chunks = F.regexp_extract_all(
            "text", F.lit(rf"(?s)(?=.).{{0,{block_size - 1}}}+[^\n]*+\n?"), 0
        )
        df = decoded.select(
            *decoded.drop("text").columns,
            F.posexplode_outer(chunks).alias("block_no", "text"),
        )
        return cls(df.withColumn("block_no", or_zero("block_no")), is_split=True).dealt(
            total_bytes // block_size
        )

    @property
    def file(self) -> list[str]:
        """The key columns that identify a file, including a file inside an archive."""
        return [name for name in ("file_id", "member_no") if name in self.rows.columns]

    def with_rows(self, rows: DataFrame) -> "Blocks":
        """Return a copy with `rows` replaced."""
        return replace(self, rows=rows)

    def where(self, condition: Column) -> "Blocks":
        """Filter the blocks by a file-level condition."""
        return self.with_rows(self.rows.where(condition))

    def dealt(self, num_blocks: int) -> "Blocks":
        """Repartition the blocks evenly and checkpoint them. `num_blocks` is the estimated number of full blocks."""
        num_partitions = max(
            self.rows.sparkSession.sparkContext.defaultParallelism,
            num_blocks // BLOCKS_PER_TASK,
        )
        return self.with_rows(
            materialize(self.rows.repartition(num_partitions, *self.file, "block_no"))
        )

    def along(
        self,
        first: int = Window.unboundedPreceding,
        last: int = Window.unboundedFollowing,
    ) -> WindowSpec:
        """Return a window over each file's block summaries, in block order. The frame is unbounded by default."""
        return (
            Window.partitionBy(*self.file).orderBy("block_no").rowsBetween(first, last)
        )

    def summaries(self, **columns: Column) -> DataFrame:
        """Select one narrow summary row per block, with the block's key and the given columns."""
        return self.rows.select(
            *self.file,
            "block_no",
            *(value.alias(name) for name, value in columns.items()),
        )

    def knowing(self, metadata: DataFrame) -> "Blocks":
        """Left-join `metadata`, which must have at most one row per block, to the blocks."""
        lookup = Lookup(metadata, [*self.file, "block_no"])
        left = self.rows.drop(*metadata.drop(*lookup.keys).columns)
        right = F.broadcast(lookup.rows) if lookup.fits_broadcast else lookup.rows
        return self.with_rows(null_safe_join(left, right, lookup.keys, "left"))

    def without_lines(self, count: int) -> "Blocks":
        """Drop the first `count` physical lines of every file."""
        if not count:
            return self
        df = self.rows.withColumn("_due", F.lit(count))
        if self.is_split:
            to_skip = F.greatest(
                count - or_zero(F.sum("_due").over(self.along(last=-1))), F.lit(0)
            ).cast("int")
            df = self.knowing(
                self.summaries(_due=F.regexp_count("text", F.lit("\n"))).withColumn(
                    "_due", to_skip
                )
            ).rows
        remaining_text = F.get(
            F.split("text", F.lit("\n"), F.col("_due") + 1), F.col("_due")
        )
        return self.with_rows(df.withColumn("text", remaining_text).drop("_due"))

    def with_first_line(
        self, parsers: Mapping[str, Callable[[Column], Column]]
    ) -> "Blocks":
        """Add one column per parser to every block, computed from the first line of the block's file."""
        if not parsers:
            return self
        line = F.substring_index("text", "\n", 1)
        if not self.is_split:
            return self.with_rows(
                self.rows.withColumns(
                    {name: parse(line) for name, parse in parsers.items()}
                )
            )
        first_lines = self.summaries(_line=F.when(F.col("text") != "", line))
        first_lines = first_lines.withColumn(
            "_line", F.first("_line", ignorenulls=True).over(self.along())
        )
        metadata = first_lines.withColumns(
            {name: parse(F.col("_line")) for name, parse in parsers.items()}
        )
        return self.knowing(metadata.drop("_line"))

    def listing(self, lines: Column) -> DataFrame:
        """Return each block with its `_lines`, its offset `_lines_before`, and file-level `_line_count` and `_top_line`."""
        blocks = self.with_rows(self.rows.withColumn("_lines", lines))
        block_stats = {
            "_line_count": or_zero(F.array_size("_lines")),
            "_top_line": F.get("_lines", 0),
        }
        if not self.is_split:
            return blocks.rows.withColumns({**block_stats, "_lines_before": F.lit(0)})
        window_columns = {
            "_lines_before": or_zero(
                F.sum("_line_count").over(self.along(last=-1))
            ).cast("int"),
            "_line_count": F.sum("_line_count").over(self.along()),
            "_top_line": F.first("_top_line", ignorenulls=True).over(self.along()),
            "problem": F.max("problem").over(self.along()),
        }
        return blocks.knowing(
            blocks.summaries(**block_stats, problem=F.col("problem")).withColumns(
                window_columns
            )
        ).rows

    def lines(self) -> DataFrame:
        """Return one parsed row per physical `line` of each file, including empty lines."""
        return explode_listing(
            self.listing(F.split(F.regexp_replace("text", r"\r?\n\z", ""), r"\r?\n")),
            "line",
        )


def explode_listing(
    listing: DataFrame, output_col: str, header_lines: int = 0
) -> DataFrame:
    """Explode `Blocks.listing` into parsed rows, with each line after the header in `output_col`."""
    skip_count = F.greatest(header_lines - F.col("_lines_before"), F.lit(0))
    df = explode_lines(
        listing, F.slice("_lines", skip_count + 1, F.size("_lines")), output_col
    )
    df = df.withColumn(
        "line_no", F.col("line_no") + F.col("_lines_before") + skip_count - header_lines
    )
    has_no_lines = F.isnotnull("problem") | (F.col("_line_count") <= header_lines)
    df = df.where(F.isnotnull("line_no") | (has_no_lines & (F.col("block_no") == 0)))
    return df.drop("block_no", "_lines", "_lines_before", "_line_count", "_top_line")


def scan_folder(
    spark: SparkSession,
    folder: str,
    feed: str,
    file_filter: Callable[[DataFrame], DataFrame] = lambda files: files,
    first_file_id: int = 1,
) -> Blocks:
    """Read text files of any size as blocks, with the same file metadata as `read_folder_as_landed`.

    No task has to read or hold a whole file. `file_filter` filters on `file_name` before any data is read. The
    encoding must represent a line feed as a single byte. Error pages are detected from the first block only.
    """
    lines = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(folder)
    lines = file_filter(
        lines.select(
            "_metadata.file_name",
            "_metadata.file_path",
            "_metadata.file_block_start",
            "value",
        )
    )
    blocks = lines.select(
        "file_path", "file_block_start", F.col("value").cast("binary")
    ).mapInArrow(
        partial(join_lines, block_bytes(spark)),
        "file_path string, block_no long, content binary",
    )
    file_lookup = Lookup(list_folder(spark, folder, feed, first_file_id), ["file_path"])
    df = flag_failed_downloads(
        file_lookup.join(blocks, spread_by=["block_no"]).drop("file_path")
    )
    df = df.withColumn("problem", F.when(F.col("block_no") == 0, F.col("problem")))
    return Blocks(materialize(df), is_split=True)
