"""Persist intermediate results to the cluster's shared storage so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from gridframe.session import materialize, new_scratch_path

# Applied while an intermediate result is computed, unless already set on the session.
_SETTINGS = {
    # Delete shuffle files when their query ends instead of waiting for its plan to be garbage collected.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use a shuffled hash join when all build-side partitions are small, to avoid sorting the larger side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
_SETTINGS_LOCK = Lock()
_SETTINGS_IN_USE: dict[SparkSession, tuple[int, list[str]]] = {}

# Scratch tables are mostly hashes, which do not benefit from dictionary encoding or high compression levels.
_SCRATCH_FORMAT = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 2**24,
}


@contextmanager
def _scratch_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `_SETTINGS`, reference-counted per session so only the last overlapping call unsets them."""
    with _SETTINGS_LOCK:
        ref_count, applied_keys = _SETTINGS_IN_USE.get(spark, (0, []))
        for key in (key for key in _SETTINGS if spark.conf.get(key, None) is None):
            spark.conf.set(key, _SETTINGS[key])
            applied_keys.append(key)
        _SETTINGS_IN_USE[spark] = ref_count + 1, applied_keys
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            ref_count, applied_keys = _SETTINGS_IN_USE.pop(spark)
            if ref_count > 1:
                _SETTINGS_IN_USE[spark] = ref_count - 1, applied_keys
            for key in applied_keys if ref_count == 1 else ():
                spark.conf.unset(key)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of narrow rows as a reliable checkpoint and clean up its shuffle files."""
    with _scratch_settings(df.sparkSession):
        return materialize(df.select("*"))


class Workspace:
    """A new scratch directory for tables that benefit from compression. It is deleted on exit from a `with` block."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "corpus")
        self._tables = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write `df` to the scratch directory as Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{len(self._tables)}"
        with _scratch_settings(self._spark):
            df.write.options(**_SCRATCH_FORMAT).parquet(path)
        self._tables.append(self._spark.read.schema(df.schema).parquet(path))
        return self._tables[-1]

    def release(self, df: DataFrame) -> None:
        """Delete a table returned by `keep`. Call this once nothing reads from it any more."""
        self._delete(f"{self._folder}/{self._tables.index(df)}")

    def remove(self) -> None:
        """Delete the scratch directory, including every table written by `keep`."""
        self._delete(self._folder)

    def _delete(self, path: str) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *error) -> None:
        self.remove()
