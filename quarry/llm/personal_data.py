"""Personal data in texts: fixed patterns, and a skip-chain conditional random
field for what the patterns miss.

E-mail addresses, IP addresses, payment cards and phone numbers that match a
pattern are always reported, and so are secrets: long strings of letters and
digits to which the text gives a name such as ``token`` or ``api_key``. The
random field then labels the other numbers, addresses and long strings of a
text, such as a phone number without its country code or a secret repeated
without its name.
Its nodes are the spans that could be personal data. Neighbours share a
potential, and so do repeated or similar spans, however far apart; loopy belief
propagation brings their labels into agreement. All other words can't be
personal data, so they carry no nodes.

The potentials are smoothed log-ratios of counts that Spark gathers over all
texts, with the patterns' matches and named secrets as labels. What no pattern
matches may still be personal data, so such counts speak against a label only up
to a bound; a repeat of a match outweighs them.

Each text is labelled for itself: repeated rows give equal spans, and no other
column is read. Of spans with equal start and kind, the shorter comes first. An
empty table gives counts of nothing, with which only patterns, named secrets and
repeats of these are found.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "secret")
SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"

_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_host = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
_short_host = re.compile(r"[A-Za-z0-9-]+").match
_ips = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}").finditer
_cards = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++").finditer
_phones = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
_numbers = re.compile(r"(?<![0-9])[0-9]++(?:[ ().-]{1,2}[0-9]++)*+").finditer
_strings = re.compile(r"[A-Za-z0-9_+/-]{20,}+={0,2}").finditer
_secret_name = re.compile(r"""(?:token|secret|passw(?:or)?d|credentials?|(?:api|access|private|secret)[ _-]?key)["']?\s{0,3}[:=]\s{0,3}["']?\Z""", re.IGNORECASE).search
_hex = re.compile("[0-9A-Fa-f]+").fullmatch
_not_digits = re.compile("[^0-9]+")

_NEAR = 100  # characters between neighbours that share a potential
_ROUNDS = 12
_AGREEMENT = 200.0  # how much likelier similar spans have the same label
_LEAST_OWN = 0.03  # the least probability that a span's shape leaves to its kind


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return _not_digits.sub("", text)


def _addresses(text: str) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Spans of e-mail addresses, and of names at a host without a dot."""
    full, short, end, at = [], [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at:
            if host := _host(text, at + 1):
                end = host.end()
                full.append((start, end))
            elif host := _short_host(text, at + 1):
                short.append((start, host.end()))
        at = text.find("@", max(at + 1, end))
    return full, short


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of every pattern match, by kind (an index into ``KINDS``) and place."""
    found = [(0, a, b) for a, b in _addresses(text)[0]] if "@" in text else []
    found += [(1, *m.span()) for m in _ips(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _cards(text):
        if len(m[0]) >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and _passes_luhn(d):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _phones(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _long_strings(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Long strings of letters and digits: those named as secrets, as ``(kind, start, end)``, and the spans of all others."""
    named, others = [], []
    for m in _strings(text):
        digits = len(_digits(m[0]))
        if digits >= 3 and sum(map(str.isalpha, m[0])) >= 3:
            if _secret_name(text[max(0, m.start() - 40) : m.start()]):
                named.append((len(KINDS), *m.span()))
            else:
                others.append(m.span())
    return named, others


def _apart(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ``spans`` that overlap none of ``taken``."""
    if not taken or not spans:
        return spans
    ordered = np.array(sorted(taken), dtype=np.int64)
    reach = np.maximum.accumulate(ordered[:, 1])
    before = np.searchsorted(ordered[:, 0], [b for _, b in spans])
    return [span for span, n in zip(spans, before, strict=True) if not n or reach[n - 1] <= span[0]]


def _nodes(text: str, known: list[tuple[int, int, int]], strings: list[tuple[int, int]]) -> list[tuple[int, int, int, str, str]]:
    """``(start, end, label, shape, key)`` in order of place. Labels are kinds
    from 1 for the spans in ``known``, and 0 for long ``strings`` and for the
    text's other numbers and addresses; similar spans share a key."""
    taken = [(a, b) for _, a, b in known]
    strings = _apart(strings, taken)
    others = [m.span() for m in _numbers(text) if m.end() - m.start() >= 7 and 7 <= len(_digits(m[0])) <= 15]
    others += _addresses(text)[1] if "@" in text else []
    spans = [(a, b, kind + 1, kind == len(KINDS)) for kind, a, b in known] + [(a, b, 0, True) for a, b in strings]
    spans += [(a, b, 0, False) for a, b in _apart(others, taken + strings)]
    nodes = []
    for a, b, label, is_string in sorted(spans):
        span = text[a:b]
        if is_string:
            alphabet = "hex" if _hex(span) else "mixed" if span.isalnum() else "symbols"
            nodes.append((a, b, label, f"{alphabet} {min(len(span) // 8, 9)}", span))
        elif "@" in span:
            nodes.append((a, b, label, "@", span[: span.index("@")].lower()))
        else:
            digits = _digits(span)
            size = sum(len(digits) > n for n in (11, 15, 19))
            nodes.append((a, b, label, f"{size}{''.join(c for c in ' ().-' if c in span[-8:])}", digits[-7:]))
    return nodes


def _edges(nodes: list) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs of neighbours, and pairs of similar nodes: each with the next one of
    its key, and each unlabelled one with the key's first labelled one."""
    near = [(i, i + 1) for i in range(len(nodes) - 1) if nodes[i + 1][0] - nodes[i][1] <= _NEAR]
    labelled: dict[str, int] = {}
    for i, (_, _, label, _, key) in enumerate(nodes):
        if label:
            labelled.setdefault(key, i)
    last: dict[str, int] = {}
    alike = set()
    for i, (_, _, label, _, key) in enumerate(nodes):
        if key in last:
            alike.add((last[key], i))
        if not label and key in labelled:
            alike.add((min(labelled[key], i), max(labelled[key], i)))
        last[key] = i
    return near, sorted(alike)


def learn_potentials(docs: DataFrame, text_column: str = "text") -> dict[str, list[int]]:
    """How often each label occurs with each shape, after each label and with
    each label of a similar span, over all texts. At most some hundred keys."""

    @F.arrow_udf("array<struct<feature: string, label: int>>")
    def features(texts: pa.Array) -> pa.Array:
        out = []
        for text in (t.as_py() or "" for t in texts):
            secrets, strings = _long_strings(text)
            nodes = _nodes(text, pattern_spans(text) + secrets, strings)
            near, alike = _edges(nodes)
            seen = [(shape, label) for _, _, label, shape, _ in nodes]
            seen += [(f"near {nodes[a][2]}", nodes[b][2]) for a, b in near]
            seen += [(f"alike {nodes[a][2]}", nodes[b][2]) for a, b in alike]
            out.append([{"feature": f, "label": label} for f, label in seen])
        return pa.array(out, pa.list_(pa.struct([("feature", pa.string()), ("label", pa.int32())])))

    counted = docs.select(F.explode(features(F.col(text_column))).alias("seen")).groupBy("seen.feature", "seen.label").count()
    potentials: dict[str, list[int]] = {}
    for feature, label, n in counted.collect():
        potentials.setdefault(feature, [0] * (len(LABELS) + 1))[label] = n
    return potentials


def _pair_potential(counts: Mapping[str, list[int]], name: str, agreement: float) -> np.ndarray:
    """Bounded ratios of how often two labels meet to how often they would by chance."""
    n = len(LABELS) + 1
    met = np.array([counts.get(f"{name} {a}", [0] * n) for a in range(n)], dtype=float) + 1
    met = met + met.T
    chance = met.sum(axis=1, keepdims=True) * met.sum(axis=0, keepdims=True) / met.sum()
    return np.clip(met / chance, 0.5, 2.0) * np.where(np.eye(n) > 0, agreement, 1.0)


def marginals(own: np.ndarray, edges: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Label probabilities of each node by loopy belief propagation; exact where the edges form no loop
    of more than a few steps. ``edges`` has rows (node, node), ``potentials`` a matrix for each."""
    m = len(edges)
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    pair = np.concatenate([potentials, potentials.transpose(0, 2, 1)])
    back = np.concatenate([np.arange(m, 2 * m), np.arange(m)])
    sent = np.zeros((2 * m, own.shape[1]))
    start = np.log(np.maximum(own, 1e-12))
    for _ in range(_ROUNDS):
        belief = start.copy()
        np.add.at(belief, target, sent)
        out = belief[source] - sent[back]
        out = np.einsum("ma,mab->mb", np.exp(out - out.max(axis=1, keepdims=True)), pair)
        sent = (sent + np.log(out / out.sum(axis=1, keepdims=True))) / 2
    belief = start.copy()
    np.add.at(belief, target, sent)
    belief = np.exp(belief - belief.max(axis=1, keepdims=True))
    return belief / belief.sum(axis=1, keepdims=True)


def _own_potential(label: int, shape: str, counts: Mapping[str, list[int]]) -> np.ndarray:
    """What a node's label, or else its shape, says about it. An IP address or a
    card that fails its test is none, so only one kind is open to each shape."""
    own = np.zeros(len(LABELS) + 1)
    if label:
        own[label] = 1
    else:
        kind = "email" if shape == "@" else "phone" if shape[0].isdigit() else "secret"
        seen, at = counts.get(shape, own), LABELS.index(kind) + 1
        own[at] = max(seen[at] / (seen[0] + seen[at] + 1), _LEAST_OWN)
        own[0] = 1 - own[at]
    return own


def find_spans(text: str, counts: Mapping[str, list[int]]) -> list[tuple[int, int, int, bool]]:
    """``(kind, start, end, base)`` by kind and place; ``base`` tells a pattern's match."""
    base = pattern_spans(text)
    secrets, strings = _long_strings(text)
    found = [(*span, True) for span in base] + [(*span, False) for span in secrets]
    nodes = _nodes(text, base + secrets, strings)
    if any(not node[2] for node in nodes):
        n = len(LABELS) + 1
        own = np.array([_own_potential(label, shape, counts) for _, _, label, shape, _ in nodes])
        near, alike = _edges(nodes)
        pair = np.concatenate([
            np.tile(_pair_potential(counts, "near", 1.0), (len(near), 1, 1)).reshape(-1, n, n),
            np.tile(_pair_potential(counts, "alike", _AGREEMENT), (len(alike), 1, 1)).reshape(-1, n, n),
        ])
        best = marginals(own, np.array(near + alike, dtype=np.int64).reshape(-1, 2), pair)
        found += [(int(p.argmax()) - 1, node[0], node[1], False) for node, p in zip(nodes, best, strict=True) if not node[2] and p.argmax() and p.max() > 0.5]
    return sorted(found)


def personal_spans(text: Column, counts: Mapping[str, list[int]]) -> Column:
    """The spans of personal data in each text, in code points with the end
    exclusive, by kind and start. A null text has none."""

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        found = [find_spans(t.as_py() or "", counts) for t in texts]
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]
        return pa.array([[{"kind": LABELS[k], "start": a, "end": b, "base": base} for k, a, b, base in x] for x in found], pa.list_(pa.struct(fields)))

    return spans(text)


def mask_edits(text: str, counts: Mapping[str, list[int]]) -> list[tuple[int, int, str]]:
    """``(start, end, replacement)`` for all personal data of a text, in order:
    spans that overlap become one, named after the first."""
    edits: list[tuple[int, int, str]] = []
    for start, end, kind in sorted((a, b, k) for k, a, b, _ in find_spans(text, counts)):
        if edits and start < edits[-1][1]:
            edits[-1] = (edits[-1][0], max(end, edits[-1][1]), edits[-1][2])
        else:
            edits.append((start, end, f"<{LABELS[kind]}>"))
    return edits


def masked(text: Column, counts: Mapping[str, list[int]]) -> Column:
    """Each text with its personal data replaced by the kind in angle brackets; null stays null."""

    def mask(text: str) -> str:
        parts, at = [], 0
        for start, end, name in mask_edits(text, counts):
            parts += [text[at:start], name]
            at = end
        return "".join([*parts, text[at:]])

    @F.arrow_udf("string")
    def masks(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else mask(t) for t in texts.to_pylist()], pa.string())

    return masks(text)
