"""The training-data operators with their production settings, as functions of ``(spark, data_dir)``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from railclock.llm.corpus import configure_for_text
from railclock.llm.impact_search import top_inner_products
from railclock.llm.jaccard import jaccard_join
from railclock.llm.language import identify_language, train_language_model
from railclock.llm.mixing import build_mixing_schedule, compute_temperature_weights
from railclock.llm.pieces import encode_texts
from railclock.llm.prefix_forest import nearest_neighbours
from railclock.llm.substrings import remove_repeated_windows
from railclock.llm.suffix_dedup import remove_repeated_bytes


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return configure_for_text(spark).read.parquet(f"{data_dir}/{name}.parquet")


def get_sentencepiece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "set TOKENIZER_DIR to the folder that holds piece_bpe_32k.model"
        )
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components (5-word shingles, Jaccard similarity >= 0.75)."""
    components = jaccard_join(
        read_table(spark, data_dir, "documents"), threshold=0.75, width=5
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return per-document counts and a hash of the remaining bytes."""
    deduped = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    return deduped.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return per-document counts and a hash of the remaining text."""
    deduped = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), width=13, keep_spacing=False
    )
    return deduped.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        "sha2(coalesce(kept_text, ''), 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    fold = expr("crc32(string(doc_id)) % 3")
    predictions = identify_language(docs, train_language_model(docs.filter(fold != 1)))
    return predictions.select(
        "doc_id", fold.eqNullSafe(1).alias("held_out"), "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-length mixing schedule that weights each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return build_mixing_schedule(
        docs, compute_temperature_weights(docs, temperature=2)
    ).selectExpr("doc.*", "* EXCEPT (doc)")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"), get_sentencepiece_model_path()
    )
    return encoded.selectExpr(
        "doc_id", "bigint(array_size(token_ids)) AS n_tokens", "token_ids", "round_trip"
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the exact top 5 others by inner product, with components quantised to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5, scale=256
    )


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find 5 approximate nearest neighbours with the LSH forest, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
