"""Helpers for Spark sessions, shared scratch space, checkpointing and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results; the library also runs on a session without them.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs reuse the same plan fragments across feeds and batches; a larger cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every Column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults applied only when the cluster configuration does not set them.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet predicate pushdown on timestamps requires this encoding.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Time series compress to a few bytes per row, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
}

MAX_CONCURRENT_ACTIONS = 8

T = TypeVar("T")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. `settings` override all other configuration."""
    builder = SparkSession.builder.appName("gridframe").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The folder that all executors share for checkpoints, from `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="gridframe-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared scratch root."""
    return f"{scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into a reliable checkpoint, which survives executor loss and overwritten inputs."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` without running a job. For a scan, it is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], object]) -> Iterator[None]:
    """Run a Spark action in a background thread during the `with` block, and wait for it on exit."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
    future.result()
