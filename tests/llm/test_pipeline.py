"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from cardrisk.llm import bpe
from cardrisk.llm.pieces import resolve_tokenizer_path
from cardrisk.llm.queries import MULTILINGUAL_RANKS
from cardrisk.workspace import materialize
from tests.compare import to_multiset, to_dicts
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns

FOOTER = generate_text(100, 10)
ITEM = generate_text(101, 30)
CLEAN_DOCS = [(n, generate_text(n, 60 + 10 * n)) for n in range(20)]
DOCS_WITH_FOOTER = [
    (n, f"{generate_text(n, 90)}\n{FOOTER}", None, f"site {n}") for n in range(20, 25)
]
LOW_QUALITY_DOCS = [
    (n, generate_text(n, n).upper().replace(" ", "$$$ ")) for n in range(30, 40)
]
DUPLICATE_DOCS = [
    (40, CLEAN_DOCS[15][1]),
    (41, CLEAN_DOCS[15][1] + " An ending."),
    CLEAN_DOCS[3],
]
CONTAMINATED_DOC = (50, f"{generate_text(50, 90)} {ITEM}")


def write_data_dir(tmp_path, docs, labels: dict[int, int]) -> str:
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    label_columns = [
        pa.array(list(values), pa.int64()) for values in (labels, labels.values())
    ]
    pq.write_table(
        pa.table(label_columns, ["doc_id", "quality"]), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def ids(docs) -> set:
    return {row["doc_id"] for row in to_dicts(docs.select("doc_id"))}


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [
                *CLEAN_DOCS,
                *DOCS_WITH_FOOTER,
                *LOW_QUALITY_DOCS,
                *DUPLICATE_DOCS,
                CONTAMINATED_DOC,
            ],
        ),
        "score",
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    labels = {n: 1 for n, _ in CLEAN_DOCS} | {n: 0 for n, _ in LOW_QUALITY_DOCS}
    data_dir = write_data_dir(tmp_path, docs, labels)
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_input = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert (
            docs.dtypes == stage_input.dtypes
            and docs.filter("n_chars <> length(text)").isEmpty()
        )
        removed_ids.append(ids(stage_input) - ids(docs))
    assert removed_ids == [set(range(30, 40)), set(), {40, 41}, {50}]

    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    decoded = bpe.decode(encoded, resolve_tokenizer_path(MULTILINGUAL_RANKS))
    expected = [
        *CLEAN_DOCS,
        DOCS_WITH_FOOTER[0][:2],
        *((n, generate_text(n, 90)) for n in range(21, 25)),
    ]
    assert to_multiset(decoded.select("doc_id", "decoded")) == {
        (n, t.encode()): 1 for n, t in expected
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (None, "word"), (3, generate_text(3, 50_000))]]
)
def test_edge_case_rows_pass_through_without_low_quality_labels(spark, tmp_path, rows):
    result = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, make_documents(spark, rows), {})
    )
    assert result.columns == ["doc_id", "n_tokens", "token_ids"]
    assert to_multiset(result.select("doc_id", col("n_tokens") > 0)) == {
        (n, bool(t)): 1 for n, t in rows
    }
