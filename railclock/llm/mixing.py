"""Interleave sources according to target weights using proportionate-fair (Pfair) scheduling.

Each block has a release time and a deadline derived from its source's weight, and blocks are scheduled earliest
deadline first; see ``pfair``. Spark splits the stream into chunks, and each task computes the schedule for its own
chunk. The schedule is then joined with each source's documents, which are ranked one hash bucket at a time.
"""

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from railclock.llm.corpus import keyed
from railclock.llm.pfair import MAX_CHUNK_SLOTS, iter_schedule, to_integer_shares
from railclock.operators.joins import null_safe_join

# Limits the size of the broadcast source table.
MAX_SOURCES = 200_000
_DOCS_PER_BUCKET = 100_000
_MIN_CHUNK_SLOTS = 64
_SCHEDULE_COLUMNS = ["slot", "number", "block", "release", "deadline"]

Weights = Mapping[str | None, float]


def count_docs_by_source(docs: DataFrame) -> dict[str | None, int]:
    """Return the row count for each ``source``. Null is treated as its own source."""
    doc_counts = dict(
        docs.groupBy("source").count().orderBy("source").take(MAX_SOURCES + 1)
    )
    if len(doc_counts) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return doc_counts


def compute_temperature_weights(docs: DataFrame, temperature: float = 2) -> Weights:
    """Compute temperature-scaled source weights: 1 preserves proportions, and higher values make them more uniform."""
    return {
        source: size ** (1 / temperature)
        for source, size in count_docs_by_source(docs).items()
    }


def _assign_slots(spark: SparkSession, shares: list[int], n_slots: int) -> DataFrame:
    """Return each ``slot`` with its source index (``number``), ``block``, ``release`` and ``deadline``."""
    chunk_size = min(
        max(-(-n_slots // spark.sparkContext.defaultParallelism), _MIN_CHUNK_SLOTS),
        MAX_CHUNK_SLOTS,
    )

    def schedule_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["id"].to_pylist():
                rows = np.fromiter(
                    iter_schedule(shares, start, min(start + chunk_size, n_slots)),
                    (np.int64, len(_SCHEDULE_COLUMNS)),
                )
                yield pa.record_batch(list(rows.T), names=_SCHEDULE_COLUMNS)

    chunk_starts = spark.range(
        0, n_slots, chunk_size, numPartitions=max(1, -(-n_slots // chunk_size))
    )
    return chunk_starts.mapInArrow(
        schedule_chunks, ", ".join(f"{name} long" for name in _SCHEDULE_COLUMNS)
    )


def _shuffle_within_sources(doc_keys: DataFrame, n_docs: int, seed: int) -> DataFrame:
    """Rank each ``key`` in a seeded shuffle of its source. Each window sorts only one hash bucket of a source."""
    bucket_bits = max(8, (n_docs // _DOCS_PER_BUCKET).bit_length())
    doc_keys = doc_keys.withColumn("lot", xxhash64(lit(seed), "key"))
    doc_keys = doc_keys.withColumn("bucket", shiftright("lot", 64 - bucket_bits))
    offset = F.sum("count").over(Window.partitionBy("number").orderBy("bucket")) - col(
        "count"
    )
    bucket_offsets = (
        doc_keys.groupBy("number", "bucket")
        .count()
        .select("number", "bucket", offset.alias("before"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("number", "bucket").orderBy("lot", "key"))
        - 1
    )
    return doc_keys.join(bucket_offsets, ["number", "bucket"]).select(
        "number", (col("before") + rank_in_bucket).alias("rank"), "key"
    )


def build_mixing_schedule(
    docs: DataFrame,
    weights: Weights,
    n_draws: int | None = None,
    block_docs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return one row per ``position`` in the mixed stream, with the sampled document in the ``doc`` struct.

    Each row also includes its ``slot``, the source's ``block`` with its ``release`` and ``deadline``, the source's
    ``target_weight`` after ``to_integer_shares``, and the ``epoch``. Each source yields its documents in a seeded
    order and starts a new epoch when exhausted. The stream has ``n_draws`` rows, which defaults to the total row
    count of the sources with a positive weight.

    Weights are relative. Sources without a positive weight are not sampled, and weights for sources without rows are
    ignored, so an empty table produces an empty stream. Null is treated as its own source. Every row counts as a
    document, regardless of its ``doc_id``, text or other columns.
    """
    if block_docs < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "block_docs must be at least 1, and weights finite and not negative"
        )
    spark, keyed_docs = docs.sparkSession, keyed(docs)
    doc_counts = {
        source: size
        for source, size in count_docs_by_source(docs).items()
        if weights.get(source)
    }
    n_docs = sum(doc_counts.values())
    shares = to_integer_shares([weights[source] for source in doc_counts])
    n_draws = n_docs if n_draws is None or not n_docs else n_draws
    int_columns = {
        "number": range(len(doc_counts)),
        "share": shares,
        "size": doc_counts.values(),
    }
    sources = {
        name: pa.array(values, pa.int64()) for name, values in int_columns.items()
    }
    sources = broadcast(
        spark.createDataFrame(
            pa.table({"source": pa.array(doc_counts.keys(), pa.string()), **sources})
        )
    )

    draws = (
        _assign_slots(spark, shares, -(-n_draws // block_docs))
        .selectExpr("*", f"explode(sequence(0, {block_docs - 1})) AS place")
        .join(sources, "number")
        .selectExpr(
            "*",
            f"slot * {block_docs} + place AS position",
            f"block * {block_docs} + place AS draw",
        )
        .filter(col("position") < n_draws)
        .withColumn("rank", expr("draw % size"))
    )
    doc_keys = null_safe_join(
        keyed_docs.select("key", "doc.source"), sources, ["source"], "inner"
    ).select("key", "number")
    # Force a sort-merge join: Spark estimates the size of draws from its few input rows and would always broadcast it.
    sampled_docs = (
        draws.hint("merge")
        .join(_shuffle_within_sources(doc_keys, n_docs, seed), ["number", "rank"])
        .join(keyed_docs, "key")
    )
    weight_sql = f"share / {max(1, sum(shares))} AS target_weight"
    return sampled_docs.selectExpr(
        "position",
        "slot",
        "block",
        "release",
        "deadline",
        weight_sql,
        "draw DIV size AS epoch",
        "doc",
    )


def mix_sources(
    docs: DataFrame, weights: Weights, **schedule_options: int
) -> DataFrame:
    """Return the rows sampled by ``build_mixing_schedule`` in stream order, with their original columns."""
    return (
        build_mixing_schedule(docs, weights, **schedule_options)
        .orderBy("position")
        .select("doc.*")
    )
