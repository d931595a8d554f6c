"""Join helpers that handle skewed keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, expr, get

# Caps the filter from ``build_bloom_filter`` at 32 MB, since it is sent to every task.
_MAX_BLOOM_FILTER_WORDS = 1 << 22
_BITS_PER_KEY = 6


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality.

    Use it to join an aggregate back to its source rows. A plain join would reuse the aggregate's
    partitioning, which prevents adaptive query execution (AQE) from splitting skewed partitions. Null-safe
    keys force a separate shuffle on each side, which AQE can split, or replace with a broadcast if
    ``right`` turns out to be small.
    """
    aliases = {key: f"_lookup_{key}" for key in on}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def build_bloom_filter(
    keys: DataFrame, key: str, n_keys: int
) -> Callable[[str], Column]:
    """Build a Bloom filter over ``n_keys`` values of ``key`` and return a function from column name to predicate.

    The predicate has no false negatives and is never null. With one word per key, the false positive rate is
    one in thousands; it rises steadily beyond roughly 30 million keys.
    """
    n_words = max(1, min(n_keys, _MAX_BLOOM_FILTER_WORDS))

    def word_index(column: str) -> Column:
        return expr(f"int(pmod(xxhash64(`{column}`, 0), {n_words}))")

    def bit_mask(column: str) -> Column:
        bits = (
            f"shiftleft(1L, int(xxhash64(`{column}`, {n + 1}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
        return expr(" | ".join(bits))

    zeros = keys.sparkSession.range(n_words).selectExpr("int(id) AS word", "0L AS bits")
    words = (
        zeros.union(keys.select(word_index(key), bit_mask(key)))
        .groupBy("word")
        .agg(expr("bit_or(bits) AS bits"))
    )
    bitset = words.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    return (
        lambda column: bitwise_not(get(bitset, word_index(column)))
        .bitwiseAND(bit_mask(column))
        .eqNullSafe(0)
    )


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Keep the rows whose ``key`` is among the ``n_keys`` keys, plus a few false positives, without shuffling ``df``.

    Use it before a join whose other side is much smaller but still too large to broadcast.
    """
    return df.filter(build_bloom_filter(keys, key, n_keys)(key))


def transform_where(
    df: DataFrame, condition: Column, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the rows matching ``condition``. Other rows pass through unchanged, skipping its shuffles."""
    return df.filter(~condition.eqNullSafe(True)).unionByName(
        transform(df.filter(condition))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
