"""Tests for boilerplate removal against exact distinct site counts."""

from pyspark.sql.functions import col, concat_ws, explode, lit

from cardrisk.llm import queries
from cardrisk.llm.boilerplate import deduplicate_boilerplate, remove_boilerplate
from tests.compare import to_multiset
from tests.llm.corpus import (
    assert_matches_sql,
    make_documents,
    with_conflicting_columns,
)
from tests.rows import by_key

LONG_TEXT = "\n".join(f"line {number}" for number in range(20_000))

# Each case is (doc_id, text, source, expected text, expected number of removed lines).
CASES = [
    (1, "menu\nown\n\nlocal", "a", "own\n\nlocal", 1),
    (2, "local\n  menu\r\nMenu\nmenu\n", "b", "local\nMenu\n", 2),
    (2, "same id\nlocal", "b", "same id\nlocal", 0),
    (3, "menu", None, "", 1),
    (3, "menu", None, "", 1),
    (None, "menu\nnameless\nlocal", "a", "nameless\nlocal", 1),
    (4, None, "c", None, 0),
    (5, "", "d", "", 0),
    (6, " \n", "e", " \n", 0),
    (7, LONG_TEXT.replace("\n", "\nmenu\n"), "a", LONG_TEXT, 19_999),
]


def make_corpus_df(spark):
    return with_conflicting_columns(
        make_documents(spark, [(case[0], case[1], None, case[2]) for case in CASES])
    )


def test_removes_only_lines_meeting_min_sites(spark):
    docs = with_conflicting_columns(make_corpus_df(spark), "n_removed")
    result = remove_boilerplate(docs, min_sites=3)
    assert to_multiset(result.drop("text", "n_removed")) == to_multiset(
        docs.drop("text", "n_removed")
    )
    assert set(to_multiset(result.select("doc_id", "text", "n_removed"))) == {
        (c[0], *c[3:]) for c in CASES
    }


def test_deduplication_keeps_line_in_first_document_and_drops_emptied_documents(spark):
    docs = make_corpus_df(spark)
    deduplicated = deduplicate_boilerplate(docs, min_sites=3)
    expected = [
        CASES[0][:2],
        *((case[0], case[3]) for case in CASES[1:] if case[0] != 3),
    ]
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == dict.fromkeys(
        expected, 1
    )


def test_threshold_is_exact_despite_sketch_error(spark):
    site_counts = [10, *range(1_996, 2_005), 4_000]
    docs = spark.range(4_000).select(
        col("id").alias("doc_id"), explode(lit(site_counts)).alias("spread")
    )
    docs = docs.filter("doc_id < spread").withColumns(
        {
            "text": col("spread").cast("string"),
            "source": concat_ws("/", "spread", "doc_id"),
        }
    )
    removed = (
        remove_boilerplate(docs, min_sites=2_000)
        .select("spread", "n_removed")
        .distinct()
    )
    assert by_key(removed, "n_removed", "spread") == {
        n: int(n >= 2_000) for n in site_counts
    }


def test_empty_input_returns_empty_output(spark):
    assert remove_boilerplate(make_documents(spark, [])).isEmpty()


def test_sample_matches_reference_sql(spark, sample_dir):
    result = queries.boilerplate_free_texts(spark, sample_dir)
    assert_matches_sql(
        result, queries.BOILERPLATE_FREE_TEXTS_SQL, sample_dir, "documents"
    )
