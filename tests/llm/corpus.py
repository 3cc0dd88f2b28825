"""Small test corpora and naive reference implementations of the operators."""

import random
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

LONG_TEXT = " ".join(f"w{number * number % 70_001}" for number in range(150_000))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Twice the same row"),
    (4, "Twice the same row"),
    (5, "One id"),
    (5, "Two texts"),
    (None, "No id at all"),
    (None, None),
    (6, "É😀▁\x00 ß İ"),
    (7, LONG_TEXT),
    (8, "again " * 50_000),
    (9, "a" * 30_000),
]

# Names that collide with the operators' intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "key",
    "id",
    "count",
    "size",
    "lot",
    "block",
    "_salt",
    "a.b",
    "c `d`",
]


def documents(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's intermediate and output columns."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)),
    )


def make_edge_case_documents(spark: SparkSession, *output_columns: str) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), *output_columns)


def assert_passed_through(result: list) -> None:
    """Assert that every edge-case row is present with its extra columns unchanged."""
    assert Counter((row.doc_id, row.text) for row in result) == Counter(EDGE_CASE_ROWS)
    assert {row[name] for row in result for name in CONFLICTING_COLUMNS} == {"mine"}
    assert len(result[0].asDict()) == len(result[0])


def generate_random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.random()}"
    return words


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def shingle_set(words: list[str], width: int) -> set[tuple]:
    count = max(len(words) - width + 1, bool(words))
    return {tuple(words[start : start + width]) for start in range(count)}


def brute_force_clusters(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    """Cluster documents into connected components by the Jaccard similarity of their shingles.

    Return ``(doc_id, shingle count, smallest ID in the component, degree)`` for each document.
    """
    shingle_sets = {doc_id: shingle_set(words_of(text), width) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    adjacency, min_jaccard = {}, Fraction(threshold)
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        adjacency[doc_id] = [
            other_id
            for other_id, overlap in overlaps.items()
            if other_id != doc_id
            and overlap
            >= min_jaccard * (len(shingles) + len(shingle_sets[other_id]) - overlap)
        ]
    cluster_ids = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root_id
                stack += adjacency[doc_id]
    return [
        (doc_id, len(shingle_sets[doc_id]), cluster_ids[doc_id], len(adjacency[doc_id]))
        for doc_id in shingle_sets
    ]
