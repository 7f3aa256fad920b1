"""Helpers for landed files: one row per download, with the raw bytes in `content`.

Readers flag bad input instead of failing or silently dropping it. They convert files into *parsed rows*, which
keep the file's columns and add two more:

- `line_no`: the 1-based position of the line or record in its file. A file with no records keeps one row with a
  null `line_no`, because even an empty response can replace older data.
- `problem`: the error message for an invalid file or rejected line, otherwise null.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.functions.text import first_non_empty, non_empty
from gridframe.functions.times import DAY, local_midnight, market_day, shift_time
from gridframe.operators.ranking import latest_per_key, add_row_numbers

FILE_ORDER = ("file_id", "line_no")

_BYTE_ORDER_MARK = "\ufeff"
_HTML_PAGE = (
    r"(?is)^(?:\xEF\xBB\xBF)?(?:\s|<\?xml.*?\?>|<!--.*?-->)*+<(?:!doctype\s+)?html\b"
)
# Possible first bytes of an HTML page, used to rule out other files without decoding them.
_HTML_OPENERS = [bytes([byte]) for byte in b"<\xef \t\n\v\f\r"]
_PACKAGE_PERIOD = r"^(\d{4})(?:_(\d\d)|(\d\d)\d\d)?(?!\d)"

# Windows-1252 is Latin-1 with printable characters in place of these control codes.
_WINDOWS_1252 = {
    chr(code): bytes([code]).decode("cp1252", "replace") for code in range(0x80, 0xA0)
}


def _read_plain_files(spark: SparkSession, folder: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.select("*", "_metadata.file_path")


def list_folder(
    spark: SparkSession, folder: str, feed: str, first_file_id: int = 1
) -> DataFrame:
    """List files with the same metadata as `read_folder_as_landed`, but with `file_path` instead of `content`."""
    files = _read_plain_files(spark, folder).select(
        "file_path", "path", "modificationTime"
    )
    return add_row_numbers(files, ["modificationTime", "path"]).select(
        (F.col("position").cast("long") + (first_file_id - 1)).alias("file_id"),
        F.lit(feed).alias("feed"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.lit(None).cast("string").alias("scope"),
        F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("timestamp").alias("window_end"),
        F.col("modificationTime").alias("fetched_at"),
        "file_path",
    )


def read_folder_as_landed(
    spark: SparkSession, folder: str, feed: str, first_file_id: int = 1
) -> DataFrame:
    """Read a folder into the landed files schema that all readers accept, numbering files by modification time."""
    contents = _read_plain_files(spark, folder).select("file_path", "content")
    return (
        list_folder(spark, folder, feed, first_file_id)
        .join(contents, "file_path")
        .drop("file_path")
    )


def flag_error(
    df: DataFrame, condition: Column, error_message: Column | str
) -> DataFrame:
    """Set `problem` on rows that match `condition`, preserving any existing error."""
    return df.withColumn(
        "problem", F.coalesce("problem", F.when(condition, error_message))
    )


def reject_lines(
    parsed: DataFrame, condition: Column, error_message: Column | str
) -> DataFrame:
    """Set `problem` on lines that match `condition`."""
    return flag_error(parsed, F.isnotnull("line_no") & condition, error_message)


def require_non_null(parsed: DataFrame, *columns: str) -> DataFrame:
    """Reject lines with a null in any of the given columns."""
    error_message = F.coalesce(
        *[F.when(F.isnull(name), f"missing or unreadable {name}") for name in columns]
    )
    return parsed.withColumn(
        "problem", F.coalesce("problem", F.when(F.isnotnull("line_no"), error_message))
    )


def flag_failed_downloads(files: DataFrame) -> DataFrame:
    """Flag downloads that are empty or contain an HTML error page. No-op if `problem` already exists."""
    if "problem" in files.columns:
        return files
    is_html = F.substring("content", 1, 1).isin(_HTML_OPENERS) & F.decode(
        "content", "ISO-8859-1"
    ).rlike(_HTML_PAGE)
    is_empty = F.isnull("content") | (F.length("content") == 0)
    error_message = F.when(is_empty, "empty file").when(is_html, "HTML error page")
    return files.withColumn("problem", error_message)


def decode(
    files: DataFrame, encoding: str = "utf-8", is_start: Column | bool = True
) -> DataFrame:
    """Flag failed downloads and decode `content` into `text`. No-op if `text` already exists.

    A UTF-8 byte-order mark is stripped only where `is_start` marks the content as the start of its file.
    """
    if "text" in files.columns:
        return files
    if encoding == "utf-8":
        bom = F.when(F.lit(is_start), _BYTE_ORDER_MARK).otherwise("")
        text = F.ltrim(F.make_valid_utf8(F.col("content").cast("string")), bom)
    elif encoding == "windows-1252":
        text = F.translate(
            F.decode("content", "ISO-8859-1"),
            "".join(_WINDOWS_1252),
            "".join(_WINDOWS_1252.values()),
        )
    else:
        text = F.decode("content", encoding)
    return (
        flag_failed_downloads(files)
        .withColumn("text", F.when(F.isnull("problem"), text))
        .drop("content")
    )


def explode_lines(files: DataFrame, lines: Column, output_col: str) -> DataFrame:
    """Explode each file's `lines` array into parsed rows, with each element in `output_col`."""
    exploded = files.select(
        "*",
        F.posexplode_outer(F.when(F.isnull("problem"), lines)).alias(
            "line_no", output_col
        ),
    )
    return exploded.withColumn("line_no", F.col("line_no") + 1).drop("text")


def read_text_lines(files: DataFrame) -> DataFrame:
    """Return one parsed row per physical `line` of each file, including empty lines."""
    return explode_lines(decode(files), F.split("text", r"\r?\n"), "line")


def newest(files: DataFrame, per: str = "file_name") -> DataFrame:
    """Keep the rows of the latest valid file per name or scope, plus all invalid files for error reporting."""
    window = Window.partitionBy(
        per, F.when(F.isnotnull("problem"), F.col("file_id"))
    ).orderBy(F.desc("file_id"))
    return (
        flag_failed_downloads(files)
        .withColumn("_rank", F.rank().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that have no error."""
    return parsed.where(F.isnull("problem") & F.isnotnull("line_no")).drop("problem")


def select_valid_files(parsed: DataFrame, *columns: str) -> DataFrame:
    """Select the distinct values of file-level columns for valid files, including files with no lines."""
    return (
        parsed.where(F.isnull("problem") | F.isnotnull("line_no"))
        .select(*columns)
        .distinct()
    )


def last_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last line from the latest file that contains the key."""
    return latest_per_key(lines, keys, FILE_ORDER)


def select_errors(parsed: DataFrame) -> DataFrame:
    """Select the invalid files and rejected lines from parsed rows."""
    member = (
        F.col("member") if "member" in parsed.columns else F.lit(None).cast("string")
    )
    errors = parsed.where(F.isnotnull("problem"))
    return errors.select(
        "file_id",
        "file_name",
        "fetched_at",
        member.alias("member"),
        "line_no",
        "problem",
    )


def parse_package_month(file_name: str = "file_name") -> Column:
    """Parse a `YYYY_MM`, `YYYYMMDD` or `YYYY` (read as January) file name prefix as yyyymm, or null if none matches."""
    year, month, month_from_date = (
        F.regexp_extract(file_name, _PACKAGE_PERIOD, group) for group in (1, 2, 3)
    )
    return F.concat(
        non_empty(year), first_non_empty(month, month_from_date, F.lit("01"))
    ).cast("int")


def recent_packages(files: DataFrame, as_of: datetime, months: int) -> DataFrame:
    """Keep packages from the last `months` market months as of `as_of`, plus later and undated packages."""
    if months < 1:
        raise ValueError("months must be at least 1")
    today = market_day(as_of)
    year, month = divmod(today.year * 12 + today.month - months, 12)
    return files.where(
        parse_package_month().isNull()
        | (parse_package_month() >= year * 100 + month + 1)
    )


def filter_packages_between(
    files: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Keep packages from the month of `start_date` through the month of `end_date`, inclusive."""
    start_month = int(f"{start_date:%Y%m}")
    end_month = int(f"{end_date:%Y%m}")
    if start_month > end_month:
        raise ValueError("the first period lies after the last")
    return files.where(parse_package_month().between(start_month, end_month))


def with_period_from_file_name(files: DataFrame) -> DataFrame:
    """Add `period_start` and `period_end` from a date anywhere in the file name, or nulls if there is none.

    The period is the 24 hours from market midnight of the first `20YYMMDD` match, provided it is a valid date.
    Without an eight-digit match, it is the market year of the first `20YY` match.
    """
    day, year = (
        non_empty(F.regexp_extract("file_name", rf"20\d{{{digits}}}", 0))
        for digits in (6, 2)
    )
    date_string = F.coalesce(day, F.concat(year, F.lit("0101")))
    first_day = F.regexp_replace(date_string, r"(....)(..)", "$1-$2-").try_cast("date")
    end = F.when(day.isNull(), local_midnight(F.add_months(first_day, 12))).otherwise(
        shift_time("period_start", DAY)
    )
    return files.withColumn("period_start", local_midnight(first_day)).withColumn(
        "period_end", end
    )
