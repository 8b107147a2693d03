"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    lit,
    make_valid_utf8,
    md5,
    unhex,
)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def digest(text: Column) -> Column:
    """Hash text to a 128-bit join key. A 64-bit hash would collide across billions of texts."""
    return unhex(md5(text))


def row_key(id_col: str, text_digest: Column) -> Column:
    """Build a non-null key that is equal only for rows with the same id and text."""
    id_string = coalesce(col(id_col).cast("string"), lit(""))
    return concat(text_digest, id_string.cast("binary"))


def document_key() -> Column:
    """Build a document's ``row_key`` from its ``doc_id`` and sanitized text."""
    return row_key("doc_id", digest(sanitize_text()))


def assign_fold(num_folds: int) -> Column:
    """Assign each document a deterministic fold: the CRC-32 of its id string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds
