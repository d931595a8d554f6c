"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings for sessions created by this package. They do not affect query results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default, INT96, has no min/max statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A cycle generates more classes than the default cache size of 100, forcing recompilation on every cycle.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams and cached plans run in cloned sessions. With isolation, each clone would recompile its classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # By default, every AQE plan update generates a full plan description, even with the Spark UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Runtime tuning defaults. Values explicitly set on the session take precedence.
TUNING_DEFAULTS = {
    # Snapshots are repetitive and compress about 20x, so Spark's minimum partition sizes (4 MB for input,
    # 1 MB for shuffle) would leave most cores idle on a modest load. Large loads are not affected.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Spark estimates table size from compressed file size and would broadcast tables far above the threshold.
    "spark.sql.sources.fileCompressionFactor": "5",
    # A small micro-batch would otherwise be cached with the full number of shuffle partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("railclock").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def set_default_conf(spark: SparkSession, key: str, value: str) -> None:
    """Set a runtime config option unless it is already set on the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``TUNING_DEFAULTS`` to any unset options and return the same session."""
    for key, value in TUNING_DEFAULTS.items():
        set_default_conf(spark, key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override runtime config options within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent jobs concurrently so that small jobs can use cores left idle by large ones.

    Waits for all jobs to finish, then returns their results in input order or raises the first error.
    """
    jobs = list(jobs)
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
