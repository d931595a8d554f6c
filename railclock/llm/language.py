"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text in one pass. The log-probability matrix has a fixed size
(languages by hash buckets), so it is broadcast and each task multiplies it by the sparse counts of its batches.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    when,
)

from railclock.llm.arrays import (
    counts_to_offsets,
    rebatch_by_text_bytes,
    slice_texts_by_bytes,
)
from railclock.llm.corpus import configure_for_text

UNDETERMINED = "und"
# Caps the broadcast matrix at 128 MB.
MAX_MODEL_CELLS = 1 << 25
_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Each ``log_probabilities`` row holds one language's buckets, then a zero for positions without an n-gram."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_gram: int
    hash_bits: int


def _text_with_letters() -> Column:
    text = make_valid_utf8("text")
    return when(text.rlike(r"\p{L}"), text)


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets of lowercased, space-padded texts. Runs of ASCII non-letters become one space."""
    texts = [f" {text or ''} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    starts = counts_to_offsets([len(text) for text in texts])[:-1]
    is_separator = (code_points < 128) & (code_points - ord("a") >= 26)
    keep_mask = np.append(True, ~(is_separator[1:] & is_separator[:-1]))
    keep_mask[starts] = True
    return np.where(is_separator, ord(" "), code_points)[keep_mask], counts_to_offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, longest_gram: int, hash_bits: int
) -> Iterator[np.ndarray]:
    """Yield every position's hash bucket for each n-gram length. With ``offsets``, these form a sparse count matrix."""
    hashes = np.ones(len(code_points), np.uint32)
    for length in range(1, min(longest_gram, len(code_points)) + 1):
        hashes[: len(code_points) - length + 1] += code_points[length - 1 :]
        hashes *= 0x9E3779B1
        buckets = (hashes >> 32 - hash_bits).astype(np.intp)
        for distance_from_end in range(1, length):
            buckets[np.maximum(offsets[1:] - distance_from_end, offsets[:-1])] = (
                1 << hash_bits
            )
        yield buckets


def _count_ngrams(
    n_languages: int,
    longest_gram: int,
    hash_bits: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((n_languages, (1 << hash_bits) + 1), np.int64)
    for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
        code_points, offsets = _normalize_code_points(batch["text"])
        row_offsets = np.repeat(
            batch["label"].to_numpy() * counts.shape[1], np.diff(offsets)
        )
        for buckets in _hash_ngrams(code_points, offsets, longest_gram, hash_bits):
            np.add.at(counts.reshape(-1), buckets + row_offsets, 1)
    labels, buckets = np.nonzero(counts[:, :-1])
    yield pa.record_batch(
        {"label": labels, "bucket": buckets, "n": counts[labels, buckets]}
    )


def train_language_model(
    docs: DataFrame, longest_gram: int = 4, hash_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full ``text`` of every row with a ``lang`` and at least one letter. Rows are not deduplicated."""
    configure_for_text(docs.sparkSession)
    labelled_docs = docs.select("lang", _text_with_letters().alias("text")).dropna()
    n_buckets = 1 << hash_bits
    max_languages = MAX_MODEL_CELLS >> hash_bits
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages need fewer hash_bits")
    languages = list(doc_counts)
    log_probabilities = np.zeros((len(languages), n_buckets + 1), np.float32)
    if languages:
        indexed_docs = labelled_docs.select(
            (array_position(lit(languages), col("lang")) - 1).alias("label"), "text"
        )
        count_partition = partial(
            _count_ngrams, len(languages), longest_gram, hash_bits
        )
        bucket_counts = indexed_docs.mapInArrow(
            count_partition, "label long, bucket long, n long"
        ).groupBy("label", "bucket")
        bucket_counts = (
            bucket_counts.agg(F.sum("n").alias("n"))
            .selectExpr("smallint(label)", "int(bucket)", "float(n)")
            .toArrow()
        )
        labels, buckets, n = (column.to_numpy() for column in bucket_counts.columns)
        counts = np.full((len(languages), n_buckets), smoothing, np.float32)
        counts[labels, buckets] += n
        log_probabilities[:, :-1] = np.log(counts / counts.sum(axis=1, keepdims=True))
    log_priors = np.log([n / sum(doc_counts.values()) for n in doc_counts.values()])
    return LanguageModel(
        languages, log_priors, log_probabilities, longest_gram, hash_bits
    )


def predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    """Return a struct column of ``lang_pred`` and ``score`` for each row's ``text``; see ``identify_language``."""
    broadcast_weights = configure_for_text(docs.sparkSession).sparkContext.broadcast(
        model.log_probabilities
    )
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    longest_gram = model.longest_gram
    hash_bits = model.hash_bits

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(log_priors))
        scores = np.zeros(len(texts))
        joint_log_likelihood = np.repeat(log_priors[:, None], len(texts), axis=1)
        for rows in slice_texts_by_bytes(texts, _BATCH_BYTES):
            code_points, offsets = _normalize_code_points(texts[rows])
            for buckets in _hash_ngrams(code_points, offsets, longest_gram, hash_bits):
                for log_scores, weights in zip(
                    joint_log_likelihood, broadcast_weights.value
                ):
                    log_scores[rows] += np.add.reduceat(
                        weights.take(buckets), offsets[:-1], dtype=np.float64
                    )
        if len(log_priors):
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            # Rescale to avoid overconfidence: naive Bayes counts a character once for every n-gram that contains it.
            odds = np.exp(
                (joint_log_likelihood - joint_log_likelihood.max(axis=0))
                / (longest_gram * (longest_gram + 1) / 2)
            )
            predictions[is_valid], scores[is_valid] = (
                joint_log_likelihood.argmax(axis=0)[is_valid],
                1 / odds.sum(axis=0)[is_valid],
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(predictions), pa.array(scores)],
            ["lang_pred", "score"],
        )

    return predict(_text_with_letters())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most probable language of each full ``text`` as ``lang_pred`` and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` and a score of 0, as do all texts if the model is empty.
    Ties go to the language that sorts first. Rows are scored independently, so duplicates get identical predictions.
    Existing ``lang_pred`` and ``score`` columns are overwritten; all other columns are preserved.
    """
    prediction = predict_language(docs, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows, unchanged, whose text contains a letter and has a language score of at least ``min_score``.

    An empty model cannot score texts, so only those without letters are dropped.
    """
    if not model.languages:
        return docs.filter(_text_with_letters().isNotNull())
    return docs.filter(
        predict_language(docs, model)["score"] >= max(min_score, np.finfo(float).tiny)
    )
