"""Small test corpora and their helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_arrow_table, create_df, get_physical_plan

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

VERY_LONG_TEXT = " ".join(f"long{i}" for i in range(60_000))

# Null, empty and blank texts, non-ASCII whitespace and letters, and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "One",
    "É É\u00a0é \u3000 İ 𠀀 \x00",
    "12 + 3 !",
    VERY_LONG_TEXT,
]


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> list[str]:
    """Generate random words from a synthetic vocabulary."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def words_of(text: str | None, word: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Lowercase ASCII letters only and return the tokens matching the ``word`` regex."""
    return re.findall(word, (text or "").encode().lower().decode())


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a literal column for each space-separated name, using the name as its value."""
    return df.withColumns({name: F.lit(name) for name in column_names.split()})


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def runs_python(df: DataFrame) -> bool:
    """Return whether the last stage of a query runs Python code outside the JVM."""
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))


def write_test_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def connect_corpus_database(corpus_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a corpus directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    return connection
