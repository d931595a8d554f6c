"""Test language identification on held-out documents and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from railclock.llm import language
from railclock.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from railclock.llm.queries import document_languages
from tests.llm.corpora import documents

SCHEMA = "doc_id long, text string, lang string"
SAMPLES = {
    "en": "the train with the others ",
    "de": "der zug fährt über die brücke ",
    "ru": "поезд идёт на север ",
}


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (8, None, "xx"),
        (9, "123", "yy"),
        (None, "text without a label", None),
    ]
    labelled_rows = [(1, text * 9, lang) for lang, text in SAMPLES.items()]
    return train_language_model(documents(spark, labelled_rows + invalid_rows, SCHEMA))


def test_accuracy_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))
    rows = (
        document_languages(spark, str(data_root / "sf0.01"))
        .join(docs.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, SAMPLES["en"], "hidden" if zlib.crc32(str(n).encode()) % 3 == 1 else "en")
        for n in range(30)
    ]
    documents(spark, [*rows, (None, SAMPLES["ru"], "hidden")], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert {
        row.lang_pred for row in document_languages(spark, str(tmp_path)).collect()
    } == {"en"}


def test_handles_edge_case_rows(spark, model):
    mostly_russian_text = SAMPLES["en"] * 20_000 + SAMPLES["ru"] * 60_000
    texts = [
        None,
        "",
        " 12 ?! ① ",
        "ÜBER DIE BRÜCKE",
        "ÜBER DIE BRÜCKE",
        mostly_russian_text,
    ]
    docs = documents(spark, [(None, text, "en") for text in texts], SCHEMA)
    rows = identify_language(docs, model).collect()
    assert model.languages == ["de", "en", "ru"]
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "de", "de", "ru"]
    assert [round(row.score, 2) for row in rows] == [0, 0, 0, 1, 1, 1]
    assert {row.key for row in rows} == {"extra"}


def test_filter_drops_low_confidence_rows_and_preserves_others(spark, model):
    docs = documents(
        spark,
        [(1, SAMPLES["en"], None), (2, None, "en"), (3, "###", "en"), (4, "q", "en")],
        SCHEMA,
    )
    assert (
        filter_by_language_score(docs, model).collect()
        == docs.filter("doc_id = 1").collect()
    )


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same", "fr"), (2, "same", "es")], SCHEMA)
    rows = identify_language(docs, train_language_model(docs)).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("es", 0.5)}


def test_ngrams_do_not_cross_document_boundaries():
    def get_ngram_hashes(*texts):
        hashes = np.concatenate(
            list(
                language._hash_ngrams(
                    *language._normalize_code_points(pa.array(texts)), 4, 17
                )
            )
        )
        return sorted(hashes[hashes < 1 << 17])

    assert get_ngram_hashes("ab, c", "", "É") == sorted(
        get_ngram_hashes("AB  c") + get_ngram_hashes("") + get_ngram_hashes("é")
    )
    assert len(get_ngram_hashes("ab")) == 4 + 3 + 2 + 1


def test_handles_empty_training_set(spark):
    empty_docs = documents(spark, [], SCHEMA)
    empty_model = train_language_model(empty_docs)
    assert identify_language(empty_docs, empty_model).collect() == []
    assert (
        identify_language(documents(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert [
        row.doc_id
        for row in filter_by_language_score(
            documents(spark, [(1, "text"), (2, "3")]), empty_model
        ).collect()
    ] == [1]
