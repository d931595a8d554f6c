"""Test token encoding and decoding against the SentencePiece library."""

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from railclock.llm.pieces import (
    Codec,
    decode_tokens,
    encode_texts,
    load_vocabulary,
    build_suffix_array,
)
from railclock.llm.queries import document_tokens, get_sentencepiece_model_path
from tests.llm.corpora import documents, generate_text


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=get_sentencepiece_model_path()
    )


@pytest.fixture(scope="module")
def codec():
    return Codec(load_vocabulary(get_sentencepiece_model_path()))


@pytest.mark.parametrize("alphabet", [2, 70_000])
def test_suffix_array_matches_naive_sort(alphabet):
    symbols = np.tile(np.random.default_rng(0).integers(1, alphabet + 1, 300), 2)
    prefixes = [symbols[i : i + 16].tolist() for i in build_suffix_array(symbols, 16)]
    assert prefixes == sorted(symbols[i : i + 16].tolist() for i in range(600))


def test_encode_matches_sentencepiece_on_random_texts(codec, library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(n) for n in range(library.get_piece_size())]
    edge_cases = [
        " ",
        " ",
        "  ",
        "▁",
        "\n",
        "\t",
        "\0",
        "a",
        "a",
        "l",
        "=",
        "-",
        ".",
        "😀",
        "\U0001f9ed",
        "é",
        "<s>",
    ]
    texts = [
        "".join(rng.choices(pieces, k=rng.randrange(30))).replace(
            "▁", rng.choice(["", " "])
        )
        for _ in range(4000)
    ]
    texts += [
        "".join(
            part * rng.choice([1, 1, 2, 5, 19])
            for part in rng.choices(edge_cases, k=12)
        )
        for _ in range(2000)
    ]
    texts += [symbol * length for symbol in " =-a*" for length in range(70)]
    texts += ["ab" * 3000, " " * 3000, "a" * 200_000]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_decode_matches_sentencepiece_on_random_ids(codec, library):
    rng = random.Random(1)
    candidate_ids = [*range(259), *range(259, 32_000, 97), 0, 1, 2, 28705, 259]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(1, 9)) for _ in range(3000)]
    assert codec.decode(pa.array(sequences)).to_pylist() == [
        library.decode(ids) for ids in sequences
    ]


def test_round_trip_on_edge_case_rows(spark, library):
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "a▁b",
        "\0\r\n😀",
        generate_text(random.Random(2), 150_000, 10**6),
    ]
    encoded = encode_texts(
        documents(spark, [(None, text) for text in texts]),
        get_sentencepiece_model_path(),
    )
    rows = decode_tokens(encoded, get_sentencepiece_model_path()).collect()
    assert [row.token_ids for row in rows] == [
        None,
        *(library.encode(text) for text in texts[1:]),
    ]
    assert [row.round_trip for row in rows] == [
        None,
        True,
        True,
        True,
        True,
        False,
        True,
        True,
    ]
    assert [row.text for row in rows] == [
        text and text.replace("▁", " ") for text in texts
    ]
    assert {row.key for row in rows} == {"extra"}


def test_invalid_ids_decode_as_unknown_token(spark, library):
    df = spark.createDataFrame(
        [([None, -1, 32_000],), ([],), (None,)], "token_ids array<int>"
    )
    assert [
        row.text for row in decode_tokens(df, get_sentencepiece_model_path()).collect()
    ] == [library.decode([0, 0, 0]), "", None]


def test_document_tokens_query_matches_sentencepiece(spark, data_root, library):
    docs = spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))
    rows = (
        document_tokens(spark, str(data_root / "sf0.01")).join(docs, "doc_id").collect()
    )
    assert len(rows) == docs.count()
    assert all(
        row.round_trip and row.token_ids == library.encode(row.text) for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_tokens(
            encode_texts(documents(spark, []), get_sentencepiece_model_path()),
            get_sentencepiece_model_path(),
        ).collect()
        == []
    )
