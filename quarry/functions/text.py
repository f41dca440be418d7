"""Character classes and text helpers shared by the log expressions.

Access logs are read by Python's notion of text: ``str.isspace`` decides what
separates fields and ``str.splitlines`` decides where one logical line ends.
These constants restate those sets for Java regular expressions, so the whole
parse runs inside the JVM as built-in Spark expressions.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it: TAB, LF, VT, FF,
# CR, the information separators U+001C..U+001F, SPACE, NEL, NO-BREAK SPACE,
# OGHAM SPACE MARK, U+2000..U+200A, LINE and PARAGRAPH SEPARATOR, NARROW
# NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITESPACE_CHARS = (
    r"\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WS = "[" + WHITESPACE_CHARS + "]"
# Printable ASCII is named first: Java tests a character against one range after
# another, and nearly all characters of a log then need a single test.
NON_WS = "[!-~[^" + WHITESPACE_CHARS + "]]"

# Line boundaries of Python's str.splitlines(): CR LF as one boundary, then
# LF, CR, VT, FF, U+001C..U+001E, NEL, LINE and PARAGRAPH SEPARATOR. Printable
# ASCII is ruled out by the first test.
LINE_BREAK = r"[[^ -~]&&[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}]](?:(?<=\r)\n)?"


@lru_cache(maxsize=1)
def _decimal_digit_zeros() -> tuple[int, ...]:
    """Code points of every Unicode digit zero (category Nd, value 0).

    Each decimal digit block holds ten consecutive code points, zero to nine,
    so the zeros alone describe all decimal digits of every script.
    """
    return tuple(
        cp
        for cp in range(sys.maxunicode + 1)
        if unicodedata.category(chr(cp)) == "Nd" and unicodedata.decimal(chr(cp)) == 0
    )


@lru_cache(maxsize=1)
def decimal_digit_class() -> str:
    """A Java regex class matching any decimal digit of any script, ASCII ones first."""
    ranges = "".join(f"\\x{{{z:X}}}-\\x{{{z + 9:X}}}" for z in _decimal_digit_zeros())
    return "[0-9[" + ranges + "]]"


@lru_cache(maxsize=1)
def digit_translation() -> tuple[str, str]:
    """Non-ASCII decimal digits and their ASCII values, for ``translate``."""
    src, dst = [], []
    for zero in _decimal_digit_zeros():
        if zero == ord("0"):
            continue
        for k in range(10):
            src.append(chr(zero + k))
            dst.append(str(k))
    return "".join(src), "".join(dst)


def ascii_digits(col: Column) -> Column:
    """Rewrites decimal digits of any script as ASCII digits (text that is
    already ASCII skips the translation table)."""
    src, dst = digit_translation()
    return F.when(col.rlike(r"\A[\x00-\x7F]*\z"), col).otherwise(F.translate(col, src, dst))


def trim_whitespace(col: Column) -> Column:
    """Strips Unicode white space from both ends, like Python's str.strip()."""
    return F.regexp_replace(col, rf"\A{WS}+|{WS}+\z", "")


def logical_lines(col: Column) -> Column:
    """Splits a text record into its logical lines as an array of strings.

    One trailing line break adds no line; an empty record is one empty line;
    a null record is one null line, so every record yields at least one row.
    Every break is first rewritten as LF in one pass (``regexp_replace`` keeps
    its compiled pattern), so the split is on one plain character, which
    Spark's ``split`` handles without compiling a pattern per row.
    """
    body = F.regexp_replace(col, LINE_BREAK, "\n")
    parts = F.split(body, "\n", -1)
    # A final break ends the last line rather than starting a new one.
    lines = F.when(body.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return F.when(col.isNull(), F.array(F.lit(None).cast("string"))).otherwise(lines)
