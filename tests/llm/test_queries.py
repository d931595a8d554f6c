"""Test the queries against their reference SQL and run the corpus pipeline end to end."""

import hashlib
import inspect
import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from railclock.llm import queries, statements
from railclock.llm.pieces import decode_tokens
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    generate_edge_case_rows,
    generate_text,
)
from tests.llm.test_suffix_dedup import reference_suffix_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_components, statements.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.best_inner_products, statements.TOP_INNER_PRODUCTS_SQL),
        (queries.repeated_window_removal, statements.REPEATED_WINDOW_REMOVAL_SQL),
    ],
    ids=["near duplicates", "inner products", "repeated windows"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    assert_same_table(
        query(spark, str(data_root / "sf0.01")).toArrow(),
        run_sql(statement, data_root / "sf0.01"),
    )


def test_repeated_byte_removal_matches_reference(spark, data_root):
    table = pq.read_table(data_root / "sf0.001/documents.parquet")
    reference_rows = reference_suffix_dedup(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())), 400
    )
    expected = [
        (*fields, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *fields, spans, kept_bytes in reference_rows
    ]
    assert any(row[2] for row in expected)
    assert sort_rows(
        queries.repeated_byte_removal(spark, str(data_root / "sf0.001")).collect()
    ) == sort_rows(expected)


def test_all_queries_handle_empty_input(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, [], "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    functions = [
        function for _, function in inspect.getmembers(queries, inspect.isfunction)
    ]
    query_functions = [
        query
        for query in functions
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
    ]
    assert [query(spark, str(tmp_path)).collect() for query in query_functions] == [
        []
    ] * 9


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 200) for _ in range(18)]
    # The token is a dummy value, not a real credential.
    texts = [
        *clean_texts[:17],
        clean_texts[17] + " token=9f3c1b7e5a2d4086bc17",
        clean_texts[0],
        replace_random_words(rng, clean_texts[1], 2),
        "12 34",
        None,
    ]
    rows = [
        (n, text, "en", "small" if n in (16, 17) else "large", 0)
        for n, text in enumerate(texts)
    ]
    documents(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")

    result = decode_tokens(
        corpus_pipeline.run(spark, str(tmp_path)),
        queries.get_sentencepiece_model_path(),
    ).collect()
    expected = [*clean_texts[:17], clean_texts[17] + " token=<SECRET>"]
    assert len(result) == 18
    assert all(
        row.round_trip
        and (row.text, row.n_chars) == (expected[row.doc_id], len(row.text))
        for row in result
    )
    assert (
        abs(sum(row.source == "small" for row in result) - 18 * 2**0.5 / (2**0.5 + 4))
        < 1
    )


@pytest.mark.parametrize(
    "rows", [[], generate_edge_case_rows(seed=1)], ids=["empty", "odd"]
)
def test_stages_preserve_schema_on_empty_and_edge_case_input(spark, tmp_path, rows):
    labelled_rows = [
        (*row, [None, "en", "en"][n % 3], [None, "a"][n % 2], None)
        for n, row in enumerate(rows)
    ]
    docs = input_docs = documents(spark, labelled_rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert docs.isEmpty() == (not rows)
