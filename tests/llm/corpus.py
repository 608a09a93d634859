"""Small test corpora. All texts defined here are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmeter.workspace import create_local_df

# Column names the operators use internally, plus one that requires quoting.
CLASHING_NAMES = (
    "facts Facts_ text_hash row slice n_slices count rank position line n_lines keep_runs fingerprint component_id "
    "is_first first root excerpt tokens seeds item_id coverage verdict kept good draw spans ids n_tokens score "
    "digest payload page scope entry block state col pos a.b"
).split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, list(rows), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def generate_text(n_words: int, seed: int, line_words: int = 12) -> str:
    """Generate lines of random pseudo-words mixed with a few stop words."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "pu", "ra", "si", "to", "vé", "zu"]
    words = [
        (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


# Null, empty and blank texts, null and duplicate ids, duplicate rows, unusual characters and one very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (None, generate_text(40, seed=1)),
    (None, None),
    (4, generate_text(40, seed=2)),
    (4, generate_text(40, seed=2)),
    (4, generate_text(40, seed=3)),
    (5, "İstanbul ẞ Σ 😀 x y\x1cz\0 <|endoftext|> 漢字"),
    (-6, "one"),
    (7, generate_text(30_000, seed=4)),
]


def table_rows(
    data_dir: str, name: str, columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def split_ascii_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Split text into words as bytes, whose ASCII-only case and whitespace rules match the operators' contract."""
    encoded = (text or "").encode()
    return (encoded.lower() if lower else encoded).split()
