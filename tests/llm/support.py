"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from shelfsync.storage.tables import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
CORPUS_TABLES = ("documents", "labels", "pages", "conversations")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row size score rank digest hash node label copies kept words whole order position payload ids
    n_tokens failures _salt a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  spaces\tand\na line ",
    "ÄÖÜ äöü İ ΣΑΣ e\u0301 \u0301 ﬁ ２ \u00a0\u2003\u3000\u0085\x1f",
    "𝄞😀 漢字 \x00\x01\x7f \ufeff\ufffd ▁▁x▁",
    "<s> </s> <unk> <|endoftext|> a<|startoftext|>b it's '''s",
]


def random_words(seed: int, length: int) -> list[str]:
    """Generate random words. Different seeds are unlikely to share a 5-gram."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=2)) for _ in range(length)]


def random_text(seed: int, length: int) -> str:
    return " ".join(random_words(seed, length))


def documents(spark, rows: list) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return create_small_df(spark, [(*row, "web")[:3] for row in rows], DOCUMENTS_SCHEMA)


def numbered(spark, texts: list) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("content"))


def query_duckdb(source: str, sql: str, **extra_tables: pa.Table) -> list[dict]:
    """Run a DuckDB query over the corpus tables in ``source`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            path = Path(source, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        for name, table in extra_tables.items():
            connection.register(name, table)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
