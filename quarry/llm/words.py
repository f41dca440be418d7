"""Word positions in Spark expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Everything in ASCII but digits and lower-case letters; other characters belong to words.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """``array<string>``: the words of a text in order, with A to Z in lower
    case; empty for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, WORD_BREAKS), "")

