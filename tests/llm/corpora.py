"""Small synthetic text corpora for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "doc",
    "n",
    "id",
    "count",
    "anchor",
    "spans",
    "places",
    "score",
    "rank",
    "block",
    "n_tokens",
    "a.b",
]


def documents(
    spark: SparkSession,
    rows,
    schema: str = "doc_id long, text string",
    n_partitions: int = 3,
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(list(rows), schema).coalesce(n_partitions)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words of varying length, separated by mixed whitespace."""
    words = (f"w{rng.randrange(vocab_size)}" for _ in range(n_words))
    return "".join(
        word * (1 + len(word) % 4) + rng.choice([" "] * 8 + ["\n", " \t"])
        for word in words
    ).rstrip()


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` after ``n_edits`` random word replacements."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"é{rng.randrange(50)}"
    return " ".join(words)


def generate_edge_case_rows(seed: int) -> list[tuple[int | None, str | None]]:
    """Generate (doc_id, text) rows that cover edge cases.

    Includes exact and near duplicates, shared passages, repetitive, blank and very long texts, and null and
    duplicate IDs.
    """
    rng = random.Random(seed)
    shared_passage = generate_text(rng, 90)
    long_text = generate_text(rng, 12_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "one  two\n",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        "a\0 b",
    ]
    texts += [
        "a" * 1500,
        "ab " * 400,
        "x " * 30,
        "x " * 31,
        "漢字" * 300,
        long_text,
        replace_random_words(rng, long_text, 40),
        shared_passage,
    ]
    for _ in range(12):
        base_text = generate_text(rng, rng.randrange(20, 260))
        texts += [
            base_text,
            *(
                replace_random_words(rng, base_text, rng.randrange(7))
                for _ in range(rng.randrange(5))
            ),
        ]
    texts += [
        f"{generate_text(rng, rng.randrange(40))} {shared_passage} {generate_text(rng, rng.randrange(40))}"
        for _ in range(40)
    ]
    repeated_passage = generate_text(rng, 70)
    texts += [
        f"{repeated_passage} and {repeated_passage}",
        *[generate_text(rng, 80)] * 25,
    ]
    rng.shuffle(texts)
    rows = [(7 * index - 100, text) for index, text in enumerate(texts)]
    null_id_text = generate_text(rng, 100)
    duplicate_id_text = generate_text(rng, 100)
    return [
        *rows,
        (None, shared_passage),
        (None, null_id_text),
        (None, null_id_text),
        (1, duplicate_id_text),
        (1, duplicate_id_text),
        (1, "other"),
    ]


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted by ``repr`` for null-safe ordering."""
    return sorted((tuple(row) for row in rows), key=repr)


def find_true_runs(flags: list[bool]) -> list[tuple[int, int]]:
    """Return the half-open (start, end) span of each run of consecutive True values."""
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]
