"""Small synthetic corpora for the tests."""

import os
import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]


def generate_text(seed: int, num_words: int, words_per_line: int = 12) -> str:
    """Generate lines of random words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstuvéñ", k=rng.randint(2, 11)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\n\v\f"),
    (903, "one"),
    (904, "ONE"),
    (905, "Ünïcödé 漢字 🙂 a b c \0 é İ ΟΔΟΣ it's <|endoftext|> 12,5.  x \n\n y"),
    (None, generate_text(1001, 90)),
    (None, generate_text(1002, 90)),
    (None, None),
    (906, generate_text(1003, 90)),
    (906, generate_text(1003, 90)),
    (907, generate_text(1004, 90)),
    (907, generate_text(1005, 90)),
    (-5, "x" * 3000),
    (2**62, generate_text(1006, 90_000)),
]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document]
) -> DataFrame:
    """Create a DataFrame of the documents, coalesced to three partitions."""
    return spark.createDataFrame(list(documents), "doc_id long, text string").coalesce(
        3
    )


def get_sample_corpus_path(scale: str = "sf0.01") -> str:
    """Return the path of a generated corpus. The default scale has 1,000 documents."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def read_sample_rows(table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample corpus table as tuples."""
    rows = pq.read_table(
        f"{get_sample_corpus_path()}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def tokenize_words(text: str | None) -> list[bytes]:
    """Split text into words on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, regardless of their value types."""
    return sorted(map(tuple, rows), key=repr)
