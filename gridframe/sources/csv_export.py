"""CSV exports for use outside the cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Use RFC 4180 quoting and microsecond UTC timestamps, and preserve whitespace, so that data round-trips exactly.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str, append: bool = False) -> None:
    """Write one CSV file per task to a new folder, or to an existing folder if `append` is set."""
    df.write.mode("append" if append else "errorifexists").options(**CSV_OPTIONS).csv(
        folder
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder written by `write_csv`."""
    # Use a null marker that never occurs in the data, so only an empty field is null and `""` stays an empty string.
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, nullValue="\0")
        .csv(folder)
    )
