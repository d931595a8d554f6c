"""Convert raw documents to token ids: identify languages, deduplicate, redact secrets, mix sources, tokenize.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared directory, so an
executor failure only recomputes the current stage. Every stage accepts nulls in any column, empty and very long
texts, duplicate rows, extra columns and an empty table; see each operator for how these cases are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from railclock.llm.corpus import Workspace
from railclock.llm.jaccard import drop_near_duplicates
from railclock.llm.language import filter_by_language_score, train_language_model
from railclock.llm.mixing import mix_sources, compute_temperature_weights
from railclock.llm.pieces import encode_texts
from railclock.llm.queries import get_sentencepiece_model_path, read_table
from railclock.llm.secret_scan import redact_secrets
from railclock.session import build_session


def identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents, then drop documents with no letters or a low score."""
    return filter_by_language_score(docs, train_language_model(docs), min_score=0.65)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs, threshold=0.75, width=5)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. No documents are dropped."""
    redacted = redact_secrets(docs, repository="doc_id", owner="source")
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same total, weighting sources by the square root of their size to upsample small ones."""
    return mix_sources(docs, compute_temperature_weights(docs, temperature=2))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids and flag whether they decode back to the original."""
    return encode_texts(docs, get_sentencepiece_model_path()).selectExpr(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "bigint(array_size(token_ids)) AS n_tokens",
        "token_ids",
        "round_trip",
    )


STAGES = [
    ("language_id", identified_languages),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed_sources),
    ("sentencepiece", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    with Workspace(spark, "pipeline") as workspace:
        docs, previous = read_table(spark, sf_dir, "documents"), []
        for _, stage in STAGES:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.release(*previous)
            previous = [docs]
        return workspace.keep(docs)


def main() -> None:
    """Run the pipeline in a dedicated Spark session."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    with build_session() as spark:
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
