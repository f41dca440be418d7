"""Merkle manifests, near-duplicate vectors and collocations against plain versions.

All texts, vectors and ids are made up for these tests.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import collocations, merkle, polytope


def _h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _plain_tree(digests: list[str]) -> tuple[str, list[str]]:
    """The root over ``digests``, and the joined siblings of each, level by level."""
    nodes, beside = [(d, [i]) for i, d in enumerate(digests)], [""] * len(digests)
    while len(nodes) > 1:
        pairs, nodes = [nodes[i : i + 2] for i in range(0, len(nodes), 2)], []
        for pair in pairs:
            for one, other in (pair, pair[::-1]) if len(pair) == 2 else ():
                for i in one[1]:
                    beside[i] += other[0]
            nodes.append((_h("".join(d for d, _ in pair)), [i for _, rows in pair for i in rows]))
    return nodes[0][0], beside


@pytest.mark.parametrize("height", [1, 3])
def test_witnesses_equal_those_of_a_plain_tree(spark, height):
    sizes = {None: 1, "": 2, "de": 13, "en": 37, "é": 8}
    rows = [(i, lang, f"text {i}" if i % 5 else None, "x") for lang, n in sizes.items() for i in range(n)]
    rows += [(3, "en", "text 3", "x"), (None, "en", "no id", "x")]  # a repeated row, and one without an id
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string").repartition(5)
    docs = docs.withColumn("leaf", merkle.row_digest([F.col("doc_id"), F.col("text")]))
    found = merkle.with_witnesses(docs, "leaf", "doc_id", "lang", height)
    found = found.select("*", merkle.folded_root(F.col("leaf"), F.col("witness")).alias("folded"), F.concat_ws("", merkle.siblings(F.col("witness"))).alias("beside")).collect()

    def leaf(doc_id, text):
        return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))

    groups = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = [[leaf(r[0], r[2]) for r in sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0))] for g in groups]
    tops = [_plain_tree(t) for t in trees]
    root, above = _plain_tree([t[0] for t in tops])
    expected = Counter((g, digest, top, beside + up) for g, tree, (top, all_beside), up in zip(groups, trees, tops, above) for digest, beside in zip(tree, all_beside))
    assert Counter((r.lang, r.leaf, r.subroot, r.beside) for r in found) == expected
    assert {r.root for r in found} == {r.folded for r in found} == {root}


def test_a_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.range(50).withColumn("leaf", merkle.row_digest([F.col("id")])).withColumn("lang", F.lit("en"))
    found = merkle.with_witnesses(docs, "leaf", "id", "lang")
    changed = merkle.folded_root(merkle.row_digest([F.col("id") + F.lit(1)]), F.col("witness"))
    assert found.where(changed == F.col("root")).count() == 0
    assert merkle.with_witnesses(docs.limit(0), "leaf", "id", "lang").count() == 0


def _plain_links(vectors: list, least: float) -> tuple[list[int], list[int]]:
    usable = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for v in vectors]
    n = len(vectors)
    linked = np.zeros((n, n), bool)
    for i in range(n):
        for j in range(n):
            if i != j and usable[i] and usable[j] and len(vectors[i]) == len(vectors[j]):
                a, b = np.array(vectors[i], float), np.array(vectors[j], float)
                linked[i, j] = a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least
    reach = list(range(n))
    for _ in range(n):
        new = [min([reach[i], *(reach[j] for j in np.flatnonzero(linked[i]))]) for i in range(n)]
        if new == reach:
            break
        reach = new
    return linked.sum(axis=1).tolist(), reach


def _near(rng, base: np.ndarray, cosine: float) -> np.ndarray:
    other = rng.standard_normal(len(base))
    other -= other @ base * base / (base @ base)
    return cosine * base / np.linalg.norm(base) + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(polytope, "_CHUNK", 40)  # so that lists are cut into chunks
    rng = np.random.default_rng(7)
    vectors = [list(map(float, v)) for v in rng.standard_normal((150, 20))]
    hub = rng.standard_normal(20)
    vectors += [[float(x) for x in 5 * _near(rng, hub, c)] for c in rng.uniform(0.93, 1, 120)]
    vectors += [vectors[3]] * 30 + [vectors[160]] * 9
    vectors += [None, [], [0.0] * 20, [float("nan")] * 20, [None] * 20, [float("inf")] + [1.0] * 19, [1.0, 2.0], [2.0, 4.0], [1e300, 0.0], [3.0]]
    order = rng.permutation(len(vectors))
    vectors = [vectors[i] for i in order]
    table = spark.createDataFrame([(i, v, 1.5) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, vector double")
    rows = polytope.near_duplicates(table).orderBy("vec_id").collect()
    links, component = _plain_links(vectors, 0.9)
    assert [r.component_id for r in rows] == component
    assert [r.n_links for r in rows] == links
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    assert polytope.near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("turns", [(64,), (64, 8), (64, 64)])
def test_lists_hold_nearly_all_close_pairs(turns):
    rng = np.random.default_rng(11)
    base = rng.standard_normal((4000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    near = np.stack([_near(rng, v, 0.92) for v in base])
    one, other = (polytope.lists_of(x, turns, tables=4, probes=3) for x in (base, near))
    met = (one[:, :, None] == other[:, None, :]).any(axis=(1, 2))
    assert met.mean() > (0.999 if len(turns) == 1 else 0.9)


def test_rows_without_ids_stay_rows(spark):
    table = spark.createDataFrame([(None, [1.0, 0.0]), (None, [0.0, 1.0]), (4, [0.0, 2.0]), (4, [0.0, 2.0])], "vec_id long, embedding array<float>")
    rows = sorted((str(r.vec_id), r.n_links, str(r.component_id), r.kept) for r in polytope.near_duplicates(table).collect())
    assert rows == [("4", 2, "4", True), ("4", 2, "4", True), ("None", 0, "None", True), ("None", 2, "4", False)]


def _plain_collocations(docs: list[tuple], support: int, top: int) -> list[tuple]:
    counts, total = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= support}
    inside = {(q[0], *q[i:j]) for q, a in found.items() for i in range(1, len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) - 1 and a >= counts[(q[0], *q[i:j])]}
    rows = []
    for p, a in found.items():
        if p not in inside:
            lang, *words = p
            cuts = [(1000 * a * total[lang] // (counts[p[: k + 1]] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            rows.append((lang, " ".join(words), a, counts[p[: k + 1]], counts[(lang, *words[k:])], total[lang], score))
    rows.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    first = {}
    return [(r[0], i - first[r[0]] + 1, *r[1:]) for i, r in enumerate(rows) if i - first.setdefault(r[0], i) < top]


def test_collocations_equal_a_plain_count(spark):
    rng = np.random.default_rng(2)
    names = np.array(["The", "old", "river", "bridge", "été", "Ünder", "a-b", "x", "東京", "market", "\x00", "\xa0"])
    fixed = ["the old river bridge opens", "x x x x x", "A market,a Market\ta market"]
    docs = [(None, None), ("en", ""), ("en", " \t,.;"), ("", "lone words here"), (None, "und und und. " * 30), ("fr", "one two three four five six " * 40)]
    for i in range(400):
        words = " ".join(rng.choice(names, rng.integers(1, 40)))
        docs.append((["en", "de", None][i % 3], f"{words}{rng.choice(list('.,;:!? ') + [chr(10), chr(13), chr(11)])}{fixed[i % 3]}"))
    table = spark.createDataFrame([(lang, text, 1) for lang, text in docs], "lang string, text string, n int")
    for partitions, top in ((1, 2000), (7, 9)):
        rows = collocations.collocations(table.repartition(partitions), support=25, top=top).orderBy("lang", "rank").collect()
        assert [tuple(r) for r in rows] == _plain_collocations(docs, 25, top)
    assert collocations.collocations(table.limit(0)).count() == 0


def test_scores_are_exact_beyond_doubles(spark):
    text = " ".join(["big deal"] * 60_000)
    table = spark.createDataFrame([("en", text)] * 40, "lang string, text string")
    row = collocations.collocations(table, support=2_400_000, longest=2).first()
    assert 1000 * row.a * row.n > 2**53 and row.score == 1000 * row.a * row.n // (row.l * row.r)
