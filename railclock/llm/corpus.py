"""Spark helpers shared by the corpus operators: assigning unique row keys and materializing intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from railclock.session import overridden, set_default_conf, apply_tuning_defaults
from railclock.sources.scratch import Scratch, materialize

# Sentinel that sorts documents with a null id last.
MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Tune the session's batch sizes for long texts and return it, preserving any user-set values."""
    set_default_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    set_default_conf(spark, "spark.sql.parquet.columnarReaderBatchSize", "1024")
    return apply_tuning_defaults(spark)


class Workspace(Scratch):
    """A scratch directory for steps that shuffle roughly the entire corpus.

    Once a result is materialized, its upstream shuffle files are no longer needed, so Spark is configured to delete
    them immediately. Otherwise they would accumulate on the executors across steps until the next garbage collection.
    """

    def store(self, df: DataFrame) -> DataFrame:
        with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return super().store(df)

    def finish(self, df: DataFrame) -> DataFrame:
        """Materialize the final result and keep it readable after the context manager exits."""
        return self.keep(self.store(df))


def keyed(docs_df: DataFrame) -> DataFrame:
    """Wrap each row in a ``doc`` struct to avoid column name collisions, and add a unique ``key``.

    The key is ``doc_id`` if that is a unique, non-null integer. Otherwise the rows are materialized with generated
    ids, so that every row is treated as a separate document and its key is stable across task retries.
    """
    configure_for_text(docs_df.sparkSession)
    wrapped_df = docs_df.select(struct("*").alias("doc"))
    ids_df = docs_df.select("doc_id")
    if ids_df.dtypes[0][1] in ("int", "bigint"):
        if (
            ids_df.groupBy("doc_id")
            .count()
            .filter("count > 1 OR doc_id IS NULL")
            .count()
            == 0
        ):
            return wrapped_df.withColumn("key", col("doc.doc_id").cast("long"))
    return materialize(
        wrapped_df.withColumn("key", monotonically_increasing_id()), "keyed"
    )


def select_text_bytes(keyed_df: DataFrame) -> DataFrame:
    """Select ``key``, ``doc_id`` and ``text`` (as UTF-8 bytes) from the output of ``keyed``."""
    return keyed_df.select(
        "key", "doc.doc_id", col("doc.text").cast("binary").alias("text")
    )
