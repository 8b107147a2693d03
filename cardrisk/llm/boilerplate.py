"""Remove boilerplate lines that appear on many different sites, in plain Spark SQL.

A document's site is its ``source``; rows with a null source count as a single site. Text is split
on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. Blank lines
are always kept. A HyperLogLog sketch estimates each line's distinct site count in fixed memory,
regardless of line or site skew. Only lines with an estimate near the threshold are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode_outer,
    regexp_instr,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cardrisk.functions.payloads import evaluate_once
from cardrisk.llm.columns import digest, document_key, sanitize_text
from cardrisk.operators.groups import join_salted
from cardrisk.workspace import materialize, settled

_SKETCH_BITS = 12

# An estimate is trusted if it is six standard errors away from the threshold.
_SKETCH_ERROR_MARGIN = 6 * 1.04 / math.sqrt(2**_SKETCH_BITS)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Explode documents into one narrow row per non-blank line, replacing the line with its hash."""
    keyed_docs = docs.select(
        evaluate_once(document_key()).alias("document"),
        "doc_id",
        xxhash64("source").alias("site"),
        "text",
    )
    lines = posexplode_outer(split(sanitize_text(), "\n")).alias("position", "line")
    exploded = keyed_docs.select("document", "doc_id", "site", lines)
    trimmed_line = btrim("line", lit(" \t\r"))
    return exploded.filter(trimmed_line != "").withColumn("line", digest(trimmed_line))


def _find_boilerplate_lines(occurrences: DataFrame, min_sites: int) -> DataFrame:
    """Return each ``line`` found on at least ``min_sites`` sites, with ``copies`` and ``first_id``."""
    margin = math.ceil(_SKETCH_ERROR_MARGIN * min_sites)
    estimates = occurrences.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", _SKETCH_BITS)).alias("sites"),
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
    )
    candidates = materialize(estimates.filter(col("sites") >= min_sites - margin))
    is_above_margin = col("sites") >= min_sites + margin
    borderline = join_salted(
        occurrences, candidates.filter(~is_above_margin), ["line"], size="copies"
    )
    site_count = count_distinct("site").alias("sites")
    exact_counts = borderline.groupBy("line", "first_id", "copies").agg(site_count)
    return candidates.filter(is_above_margin).unionByName(
        exact_counts.filter(col("sites") >= min_sites)
    )


@settled
def _find_lines_to_remove(
    docs: DataFrame, min_sites: int, spare_first: bool
) -> DataFrame:
    """Return the ``positions`` of the lines to remove for each affected ``document``."""
    occurrences = materialize(_explode_lines(docs))
    boilerplate = materialize(_find_boilerplate_lines(occurrences, min_sites))
    matches = join_salted(occurrences, boilerplate, ["line"], size="copies")
    if spare_first:
        matches = matches.filter(~col("doc_id").eqNullSafe(col("first_id")))
    return matches.groupBy("document").agg(collect_set("position").alias("positions"))


def _join_remaining_lines(lines: Column) -> Column:
    remaining_positions = array_except(sequence(lit(0), size(lines) - 1), "positions")
    return array_join(
        transform(remaining_positions, lambda position: lines[position]), "\n"
    )


def _strip_boilerplate_lines(
    docs: DataFrame, min_sites: int, spare_first: bool
) -> DataFrame:
    """Return each document as a ``row`` struct with its cleaned text, plus ``n_removed``."""
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    keyed_docs = docs.select(struct("*").alias("row"), document_key().alias("document"))
    joined = keyed_docs.join(
        _find_lines_to_remove(docs, min_sites, spare_first), "document", "left"
    )
    # Bind the lines to a lambda variable so the optimizer doesn't repeat the split per position.
    cleaned_text = transform(
        array(split(sanitize_text("row.text"), "\n")), _join_remaining_lines
    )[0]
    text = evaluate_once(
        when(col("positions").isNull(), col("row.text")).otherwise(cleaned_text)
    )
    return joined.withColumn("text", text).select(
        col("row").withField("text", col("text")).alias("row"),
        zeroifnull(array_size("positions")).alias("n_removed"),
    )


def remove_boilerplate(
    docs: DataFrame, min_sites: int = 5, spare_first: bool = False
) -> DataFrame:
    """Remove lines found on ``min_sites`` or more sites from ``text``, and add ``n_removed``.

    With ``spare_first``, each such line is kept in the lowest-id document that contains it, so
    that a widely copied article isn't lost altogether.

    All rows are preserved, including duplicates and rows with a null id. Text with no lines removed
    is unchanged, even if null; text with all lines removed is empty. Empty input gives empty output.
    """
    return _strip_boilerplate_lines(
        docs.drop("n_removed"), min_sites, spare_first
    ).select("row.*", "n_removed")


def deduplicate_boilerplate(docs: DataFrame, min_sites: int = 5) -> DataFrame:
    """Keep each boilerplate line only in its lowest-id document, and drop rows this leaves blank."""
    has_content = regexp_instr("row.text", lit(r"[^ \t\r\n]")) > 0
    cleaned = _strip_boilerplate_lines(docs, min_sites, spare_first=True)
    return cleaned.filter((col("n_removed") == 0) | has_content).select("row.*")
