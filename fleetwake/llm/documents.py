"""Column expressions and row selection shared by the corpus operators."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    struct,
    substring,
    translate,
    unhex,
)

from fleetwake.functions.values import ColumnLike, quoted_col

WHITESPACE = r"\x20\x09-\x0D"
SHORT_DIGEST_BYTES = 16


class DocumentFields(NamedTuple):
    """Input column names for a document."""

    id: str = "doc_id"
    text: str = "text"
    source: str = "source"

    def doc_id(self) -> Column:
        return quoted_col(self.id).cast("bigint").alias("doc_id")

    def whole_text(self) -> Column:
        """Return the text as valid UTF-8, with null replaced by an empty string."""
        return make_valid_utf8(coalesce(quoted_col(self.text), lit(""))).alias("text")

    def source_name(self) -> Column:
        return quoted_col(self.source).cast("string").alias("source")

    def digest(self) -> Column:
        return sha256(self.whole_text()).alias("digest")


def sha256(value: ColumnLike) -> Column:
    return unhex(sha2(value, 256))


def short_digest(value: ColumnLike) -> Column:
    """Return SHA-256 truncated to 128 bits, which keeps the collision risk negligible for a trillion values."""
    return substring(sha256(value), 1, SHORT_DIGEST_BYTES)


def lower_ascii(text: ColumnLike) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: ColumnLike) -> Column:
    return regexp_count(text, lit(f"[^{WHITESPACE}]+")).cast("bigint")


def fold(doc_id: ColumnLike, n_folds: int) -> Column:
    """Assign each id a deterministic fold from 0 to ``n_folds - 1``, for train/holdout splits."""
    return crc32(concat_ws("", doc_id).cast("binary")) % n_folds


def document_key(
    doc_id: ColumnLike = "doc_id", digest: ColumnLike = "digest"
) -> Column:
    """Return a composite key of id and text digest, which distinguishes documents even if ids are null or repeated."""
    return struct(doc_id, digest).alias("name")


def with_document_key(
    docs: DataFrame, fields: DocumentFields = DocumentFields()
) -> DataFrame:
    """Return each document's key as ``name``, with its columns nested under ``row`` to avoid name collisions in joins."""
    return docs.select(
        document_key(fields.doc_id(), fields.digest()), struct("*").alias("row")
    )
