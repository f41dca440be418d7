"""Column expressions that parse and label Common/Combined Log Format lines.

A line is ``ip ident user [time] "request" status bytes``, optionally followed
by exactly two quoted strings (referer and agent). Each logical line gets one
label: ``valid`` or the first failing test, in this order:

1. ``missing_field``       the shape above does not hold (also blank and null lines)
2. ``invalid_ipv4``        ip is not a strict dotted quad
3. ``non_numeric_status``  status is not an integer literal
4. ``status_out_of_range`` status is outside 100..599
5. ``malformed_request``   request is not ``METHOD endpoint HTTP/digits[.digits]``

The parser accepts exactly the lines labelled ``valid``; both derive from the
same expressions below, so they cannot drift apart.

Everything here is a built-in Spark expression: the work stays in the JVM and
one regular expression pass per line yields every field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import NON_WS, WS, ascii_digits, decimal_digit_class

# The labels, in the order their tests run.
VALID = "valid"
MISSING_FIELD = "missing_field"
INVALID_IPV4 = "invalid_ipv4"
NON_NUMERIC_STATUS = "non_numeric_status"
STATUS_OUT_OF_RANGE = "status_out_of_range"
MALFORMED_REQUEST = "malformed_request"
LABELS = (
    VALID,
    MISSING_FIELD,
    INVALID_IPV4,
    NON_NUMERIC_STATUS,
    STATUS_OUT_OF_RANGE,
    MALFORMED_REQUEST,
)
FAULT_KINDS = (MISSING_FIELD, INVALID_IPV4, NON_NUMERIC_STATUS, MALFORMED_REQUEST)

# Whole-line shape, with nine groups: ip, ident, user, time, request, status,
# bytes, and the quoted referer and agent (quotes kept, so that an absent tail
# and an empty quoted string stay distinguishable). Surrounding white space is
# allowed, which is the same as stripping the line first.
LINE_SHAPE = (
    rf"\A{WS}*({NON_WS}+){WS}+({NON_WS}+){WS}+({NON_WS}+){WS}+"
    rf"\[([^\]]+)\]{WS}+"
    rf'"([^"]*)"{WS}+'
    rf"({NON_WS}+){WS}+({NON_WS}+)"
    rf'(?:{WS}+("[^"]*"){WS}+("[^"]*"))?{WS}*\z'
)
_GROUPS = 9
# The parts come out joined by NUL, with a leading NUL marking a match. A line
# that holds NUL itself takes the slower path of one extraction per group.
_SEP = "\x00"
_JOINED = _SEP + _SEP.join(f"${i}" for i in range(1, _GROUPS + 1))

# One octet of a strict dotted quad: 0..255 without leading zeros.
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4 = rf"\A{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}\z"
PREFIX24 = rf"\A{OCTET}\.{OCTET}\.{OCTET}\z"


def _status_literal() -> str:
    d = decimal_digit_class()
    return rf"\A[+-]?{d}(?:_?{d})*\z"


def _request_shape() -> str:
    d = decimal_digit_class()
    return rf"\A[A-Z]+{WS}+{NON_WS}+{WS}+HTTP/{d}+(?:\.{d}+)?\z"


def line_parts(line: Column) -> Column:
    """Array of the nine shape groups with a leading empty element, or a one
    element array when the line does not have the shape (null for null)."""
    fast = F.split(F.regexp_replace(line, LINE_SHAPE, _JOINED), _SEP, -1)
    slow = F.when(
        line.rlike(LINE_SHAPE),
        F.array(F.lit(""), *[F.regexp_extract(line, LINE_SHAPE, i) for i in range(1, _GROUPS + 1)]),
    ).otherwise(F.array(line))
    return F.when(F.instr(line, _SEP) > 0, slow).otherwise(fast)


def _unquote(quoted: Column) -> Column:
    """``"x"`` to ``x``."""
    return F.substr(quoted, F.lit(2), F.length(quoted) - 2)


def shape_fields(parts: Column) -> list[Column]:
    """The nine shape groups of ``line_parts`` as named columns (null when the
    line lacks the shape), plus the ``shaped`` flag."""
    shaped = F.size(parts) == _GROUPS + 1
    names = ("ip", "ident", "user", "timestamp", "request", "status", "bytes", "_referer_q", "_agent_q")
    return [F.coalesce(shaped, F.lit(False)).alias("_shaped")] + [
        F.when(shaped, parts.getItem(i + 1)).alias(name) for i, name in enumerate(names)
    ]


def field_checks() -> list[Column]:
    """Each field test as its own column, so every pattern runs once per line:
    ``_ipv4``, ``_magnitude`` (status digits without sign, underscores or leading
    zeros, in ASCII; null if the status is no number), ``_negative`` and ``_request_ok``."""
    status = F.col("status")
    return [
        F.col("ip").rlike(IPV4).alias("_ipv4"),
        status_magnitude(status).alias("_magnitude"),
        status.startswith("-").alias("_negative"),
        F.col("request").rlike(_request_shape()).alias("_request_ok"),
    ]


def label_of_checks() -> Column:
    """The first failing test, from the ``field_checks`` columns."""
    magnitude = F.col("_magnitude")
    in_range = (~F.col("_negative")) & (F.length(magnitude) == 3) & magnitude.between("100", "599")
    return (
        F.when(~F.col("_shaped"), F.lit(MISSING_FIELD))
        .when(~F.col("_ipv4"), F.lit(INVALID_IPV4))
        .when(magnitude.isNull(), F.lit(NON_NUMERIC_STATUS))
        .when(~in_range, F.lit(STATUS_OUT_OF_RANGE))
        .when(~F.col("_request_ok"), F.lit(MALFORMED_REQUEST))
        .otherwise(F.lit(VALID))
    )


def values_of_label() -> list[Column]:
    """Values that depend on the label: tail fields, method, endpoint, the
    status as an int and the /24 prefix of a valid address."""
    valid = F.col("label") == VALID
    referer_q, agent_q = F.col("_referer_q"), F.col("_agent_q")
    tail = (F.length(referer_q) >= 2) & (F.length(agent_q) >= 2)
    request = F.col("request")
    return [
        F.when(tail, _unquote(referer_q)).alias("referer"),
        F.when(tail, _unquote(agent_q)).alias("agent"),
        F.when(valid, F.regexp_extract(request, r"\A([A-Z]+)", 1)).alias("method"),
        F.when(valid, F.regexp_extract(request, rf"\A[A-Z]+{WS}+({NON_WS}+)", 1)).alias("endpoint"),
        F.when(valid, F.col("_magnitude").cast("int")).alias("status_code"),
        F.when(F.col("_shaped") & F.col("_ipv4"), F.substring_index(F.col("ip"), ".", 3)).alias("prefix"),
    ]


def status_magnitude(status: Column) -> Column:
    """Digits of an integer status literal without sign, underscores or
    leading zeros, in ASCII; null when the text is not an integer literal
    (optional sign, digits of any script, single underscores between digits)."""
    digits = ascii_digits(F.regexp_replace(status, r"[+_\-]", ""))
    return F.when(status.rlike(_status_literal()), F.regexp_replace(digits, r"\A0+(?=[0-9])", ""))


def http_status(status: Column) -> Column:
    """The status text as an int when it is an integer literal within
    100..599, else null. Sign and underscores are allowed and digits may be of
    any script; values too long for an int are simply out of range."""
    magnitude = status_magnitude(status)
    in_range = (~status.startswith("-")) & (F.length(magnitude) == 3) & magnitude.between("100", "599")
    return F.when(in_range, magnitude.cast("int"))


def request_parts(request: Column) -> Column:
    """``struct(method, endpoint)`` of a well-formed request line
    (``METHOD endpoint HTTP/digits[.digits]``, upper-case ASCII method, no
    padding), else null."""
    return F.when(
        request.rlike(_request_shape()),
        F.struct(
            F.regexp_extract(request, r"\A([A-Z]+)", 1).alias("method"),
            F.regexp_extract(request, rf"\A[A-Z]+{WS}+({NON_WS}+)", 1).alias("endpoint"),
        ),
    )


def ip_prefix(ip: Column) -> Column:
    """The /24 key of a dotted quad: the text before its last dot."""
    return F.substring_index(ip, ".", 3)


def is_ipv4(col: Column) -> Column:
    """True for a strict dotted quad (four ASCII octets 0..255, no leading zeros)."""
    return col.rlike(IPV4)
