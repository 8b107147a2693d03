"""Build small test corpora. All texts, addresses and chat turns in these tests are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardrisk.schemas import LONG, TEXT, build_schema
from tests.compare import assert_same_rows, run_sql
from tests.rows import make_df

DOCUMENT_SCHEMA = build_schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT)

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "digest",
    "line",
    "position",
    "positions",
    "key",
    "x",
    "size",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "1234 5678",
    "it's  they'll 'd ''s  \n x\n\ny\r\n\tz  ",
    "née NAÏVE İstanbul ß 日本語の文。😀👩‍👩‍👧 \u00a0a\u2003\nb\u3000\n\u0085 c\x1c\nd\x00",
    "<|endoftext|> </turn>",
    "a" * 5_000,
]


def generate_text(
    seed: int, num_words: int = 80, syllables: str = "an er in th ou le st ra mi so"
) -> str:
    """Generate sentences of random pseudo-words. Different seeds share almost no word n-grams."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )
    return " ".join(sentences)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from tuples holding the leading columns of ``DOCUMENT_SCHEMA``."""
    return make_df(
        spark, [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names may collide with an operator's intermediate columns."""
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, table_name: str
) -> None:
    expected = run_sql(
        data_dir, sql, **{table_name: pq.read_table(f"{data_dir}/{table_name}.parquet")}
    )
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
