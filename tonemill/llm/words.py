"""Column expressions for word tokenization. ``batches`` tokenizes the same way inside tasks."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_text(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(coalesce_text(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
