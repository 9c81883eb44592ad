"""Words as every operator here counts them: runs of characters other than
the space and the control characters U+0009 to U+000D."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def split_bytes(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text.  ``bytes.split`` cuts at exactly the
    characters that ``WORD`` leaves out."""
    return text.split() if text else []
