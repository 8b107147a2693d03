"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data folder with ``documents``, ``labels`` and ``benchmark``. Every stage except
the last preserves its input columns. Null text is treated as empty, text is never truncated, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from cardrisk.llm import bpe
from cardrisk.llm.boilerplate import deduplicate_boilerplate
from cardrisk.llm.decontamination import decontaminate
from cardrisk.llm.jaccard import drop_near_duplicates
from cardrisk.llm.pieces import resolve_tokenizer_path
from cardrisk.llm.quality import filter_by_quality
from cardrisk.llm.queries import (
    MIN_QUALITY_SCORE,
    MULTILINGUAL_RANKS,
    read_corpus_table,
    train_quality_model,
)
from cardrisk.workspace import save_report, transient_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled ones.

    Duplicate rows get the same prediction. If no document is labelled bad, all are kept.
    """
    return filter_by_quality(docs, train_quality_model(docs, sf_dir), MIN_QUALITY_SCORE)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by five or more sources, keeping each in the lowest-id document.

    Documents that become empty are dropped; those that were already empty are kept. ``n_chars``, if
    present, is set to the length of the remaining text. Duplicate rows are treated identically.
    """
    stripped_df = deduplicate_boilerplate(docs)
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single row, the one with the lowest id, from each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.8 over 5-word shingles. Documents
    without words belong to no cluster and are kept.
    """
    return drop_near_duplicates(docs, length=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows, including duplicates, that contain at least half of a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` per row. Empty text yields no tokens."""
    encoded_df = bpe.encode(docs, resolve_tokenizer_path(MULTILINGUAL_RANKS))
    return encoded_df.select(
        "doc_id", size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", deduplicate),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, saving each output as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with transient_tables():
            docs = save_report(stage(spark, docs, sf_dir), name)
    return docs
