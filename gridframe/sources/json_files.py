"""Readers for JSON and JSON Lines files.

Feeds declare leaf fields as strings and cast them afterwards, so that a malformed value becomes null
instead of invalidating the whole record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.columns import ColumnOrName
from gridframe.operators.reshape import with_columns_evaluated_once
from gridframe.sources.landed import decode, explode_lines


def is_json(text: ColumnOrName) -> Column:
    """Check whether `text` is exactly one JSON value.

    Spark's parser is lenient and stops after the first value. The text is therefore wrapped in an object with a
    trailing sentinel field, which is parsed only if the value is complete and has no trailing content.
    """
    wrapped = F.concat(F.lit('{"text":'), text, F.lit(',"reached":true}'))
    return F.from_json(
        wrapped, "reached boolean", {"allowSingleQuotes": "false"}
    ).reached.isNotNull()


def _flag_invalid(files: DataFrame, is_valid: Column) -> DataFrame:
    return with_columns_evaluated_once(
        files,
        problem=F.coalesce("problem", F.when(~is_valid, "cut-off or invalid JSON")),
    )


def json_texts(files: DataFrame) -> DataFrame:
    """Decode each file into `text` and flag files that are not valid JSON."""
    return _flag_invalid(decode(files), is_json("text"))


def read_json(files: DataFrame, schema: str) -> DataFrame:
    """Return one row per file, with the parsed JSON in `document`."""
    return with_columns_evaluated_once(
        json_texts(files),
        document=F.when(F.isnull("problem"), F.from_json("text", schema)),
    )


def json_line_texts(files: DataFrame) -> DataFrame:
    """Return one row per file with its `_lines`, flagging the whole file if any line is not valid JSON."""
    lines = F.regexp_extract_all("text", F.lit(r"\S[^\r\n]*"), 0)
    return _flag_invalid(
        decode(files).withColumn("_lines", lines), F.forall("_lines", is_json)
    )


def read_json_lines(files: DataFrame, schema: str) -> DataFrame:
    """Return parsed rows with one `record` per line of each valid file."""
    lines = explode_lines(json_line_texts(files), F.col("_lines"), "_line")
    return with_columns_evaluated_once(lines, record=F.from_json("_line", schema)).drop(
        "_lines", "_line"
    )


def unwrap_records(
    text: Column, list_keys: Sequence[str] = ("data", "items", "value")
) -> Column:
    """Extract the records of an API response as an array of JSON strings.

    Use the top-level array if there is one, otherwise the first non-empty array under one of `list_keys`. If
    neither exists, treat the whole response as a single record.
    """
    envelope = F.from_json(text, "map<string, string>")
    candidates = F.array(
        *[F.from_json(envelope[key], "array<string>") for key in list_keys]
    )
    nested = F.get(F.filter(candidates, lambda records: F.size(records) > 0), 0)
    top_level = F.when(text.rlike(r"^\s*\["), F.from_json(text, "array<string>"))
    return F.coalesce(top_level, nested, F.array(text))
