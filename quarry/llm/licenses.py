"""Licence notices in texts, by a positional index of rare words.

The index lists, for the rarest words of every notice's key phrase (by document
frequency over all texts), the notices they stand in and at which place. Looking
up a text's words there and subtracting places gives the positions where a
notice would have to start. Positions on which all indexed words of a notice
agree are kept if its whole key phrase stands there. Each text is searched
whole, in one pass of built-in Spark expressions without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import words

#: Phrases that are reported wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening words of common licence notices: label, notice, and the phrase that must be there.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person obtaining a copy"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", "authors be held liable for any damages"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]

#: Names by which texts refer to a licence, as headings, in a sentence or as an identifier.
NAMES = {
    "apache-2.0": ["apache license 2 0", "apache 2 0"],
    "artistic-2.0": ["artistic license 2 0"],
    "bsd": ["bsd license", "bsd 2 clause", "bsd 3 clause"],
    "bsl-1.0": ["boost software license"],
    "cc-by": ["creative commons attribution"],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial"],
    "cc-by-nd": ["cc by nd", "creative commons attribution noderivatives"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike"],
    "cc0-1.0": ["cc0 1 0", "creative commons zero"],
    "epl-2.0": ["eclipse public license 2 0", "eclipse public license v 2 0", "epl 2 0"],
    "isc": ["isc license"],
    "mit": ["mit license"],
    "mpl-2.0": ["mozilla public license version 2 0", "mpl 2 0"],
    "unlicense": ["the unlicense"],
    "zlib": ["zlib license"],
}

#: The GNU licences: identifier, full name and versions.
GNU = [("gpl", "gnu general public license", ("2", "3")), ("lgpl", "gnu lesser general public license", ("2 1", "3")), ("agpl", "gnu affero general public license", ("3",))]

_RARE_WORDS = 2


class Notice(NamedTuple):
    """Words that go with a label; those from ``first`` to before ``last`` are the key phrase."""

    label: str
    words: list[str]
    first: int
    last: int
    is_phrase: bool = False


def _gnu_names() -> list[tuple[str, str]]:
    """Labels such as ``lgpl-2.1`` with the ways to name that version."""
    names = []
    for short, name, versions in GNU:
        for version in versions:
            label = f"{short}-{version.replace(' ', '.')}" if " " in version else f"{short}-{version}.0"
            published = f"{name} as published by the free software foundation either version {version} of the license"
            identifier = f"{short} {version}" if " " in version else f"{short} {version} 0"
            names += [(label, x) for x in (f"{name} version {version}", f"{name} v{version}", published, identifier, f"{short}v{version}")]
    return names


def notices() -> list[Notice]:
    """Everything that the scan looks for."""
    whole = [(label, phrase, True) for phrase, label in PHRASES.items()]
    whole += [(label, name, False) for label, names in NAMES.items() for name in names]
    whole += [(label, name, False) for label, name in _gnu_names()]
    listed = [Notice(label, phrase.split(), 0, len(phrase.split()), is_phrase) for label, phrase, is_phrase in whole]
    for label, notice, key in NOTICES:
        first = len(notice[: notice.index(key)].split())
        listed.append(Notice(label, notice.split(), first, first + len(key.split())))
    return listed


def document_frequency(docs: DataFrame, text_column: str, vocabulary: list[str]) -> dict[str, int]:
    """In how many texts each word of ``vocabulary`` stands."""
    known = F.array(*map(F.lit, vocabulary))
    held = docs.select(F.explode(F.array_intersect(words(F.col(text_column)), known)).alias("word"))
    return dict.fromkeys(vocabulary, 0) | {r.word: r["count"] for r in held.groupBy("word").count().collect()}


def license_scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, n_words, phrase_starts, phrase_labels, labels, score``: one row per row of ``docs``.

    ``phrase_starts`` holds the places (in words, from 0) of all base phrases,
    ``phrase_labels`` their labels and ``labels`` those of notices and names
    too, both distinct and sorted. A general label may stand beside a closer
    one (``gpl`` and ``gpl-3.0``). ``score`` is the largest share of a found
    notice's words that stand in their places; a phrase or name counts as 1.

    A null text is empty; it has no words, no labels and score 0. A null id
    stays null, and repeated rows stay repeated. Words of equal frequency are
    indexed in alphabetical order, which changes no result. An empty table
    gives an empty result. Other columns are not read, whatever their names.
    """
    listed = notices()
    frequency = document_frequency(docs, text_column, sorted({w for n in listed for w in n.words[n.first : n.last]}))
    postings: dict[str, list[tuple[int, int]]] = {}
    agreeing = []
    for number, notice in enumerate(listed):
        key = notice.words[notice.first : notice.last]
        rarest = sorted(set(key), key=lambda w: (frequency[w], w))[:_RARE_WORDS]
        places = [notice.first + i for i, word in enumerate(key) if word in rarest]
        agreeing.append(len(places))
        for place in places:
            postings.setdefault(notice.words[place], []).append((number, place))

    rare = F.array(*map(F.lit, postings))
    index = F.array(*(F.array(*(F.struct(F.lit(n).alias("notice"), F.lit(p).alias("place")) for n, p in places)) for places in postings.values()))
    needed = F.array(*map(F.lit, agreeing))
    known = F.array(
        *(
            F.struct(F.lit(n.label).alias("label"), F.array(*map(F.lit, n.words)).alias("words"), F.lit(n.first).alias("first"),
                     F.array(*map(F.lit, n.words[n.first : n.last])).alias("key"), F.lit(n.is_phrase).alias("is_phrase"))
            for n in listed
        )
    )

    def posted(w: Column) -> Column:
        """``(notice, start)`` for each posting of each rare word of a text, in order."""
        held = F.transform(w, lambda word, i: F.when(word.isin(*postings), F.struct(word.alias("word"), i.alias("i"))))
        starts = F.transform(
            F.filter(held, lambda x: x.isNotNull()),
            lambda x: F.transform(
                F.get(index, F.array_position(rare, x["word"]).cast("int") - 1),
                lambda p: F.struct(p["notice"].alias("notice"), (x["i"] - p["place"]).alias("start")),
            ),
        )
        return F.sort_array(F.flatten(starts))

    def agreed(p: Column) -> Column:
        """The starts that every indexed word of a notice posts: as many equal entries follow each other."""
        return F.filter(p, lambda x, i: F.get(p, i + F.get(needed, x["notice"]) - 1) == x)

    def checked(c: Column, w: Column) -> Column:
        notice = F.get(known, c["notice"])
        key_start = c["start"] + notice["first"]
        key_stands = (key_start >= 0) & (F.slice(w, F.greatest(key_start, F.lit(0)) + 1, F.size(notice["key"])) == notice["key"])
        in_place = F.size(F.filter(F.transform(notice["words"], lambda word, i: F.get(w, c["start"] + i) == word), lambda same: same))
        return F.struct(
            notice["label"].alias("label"), c["start"].alias("start"), notice["is_phrase"].alias("is_phrase"),
            F.when(key_stands, in_place / F.size(notice["words"])).alias("share"),
        )

    split = docs.select(F.col(id_column).alias("id"), words(F.col(text_column)).alias("w"))
    candidates = split.select("id", "w", posted(F.col("w")).alias("p")).select("id", "w", agreed(F.col("p")).alias("c"))
    found = candidates.select(
        "id", F.size("w").cast("bigint").alias("n_words"), F.filter(F.transform("c", lambda c: checked(c, F.col("w"))), lambda x: x["share"].isNotNull()).alias("found")
    )
    phrases = F.filter("found", lambda x: x["is_phrase"])
    return found.select(
        F.col("id").alias(id_column),
        "n_words",
        F.array_sort(F.transform(phrases, lambda x: x["start"].cast("bigint"))).alias("phrase_starts"),
        F.array_sort(F.array_distinct(F.transform(phrases, lambda x: x["label"]))).alias("phrase_labels"),
        F.array_sort(F.array_distinct(F.transform("found", lambda x: x["label"]))).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )
