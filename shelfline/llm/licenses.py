"""Licence notices in whole texts, as a set-similarity join of text blocks with templates.

Everything runs as DataFrame expressions on the row that holds the text, so
nothing but template word counts is shuffled.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.binding import let

#: What separates words: ASCII other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words to look for; an exact one must stand in the text word by word.

    The words of ``key`` tell a notice from similar ones, so they must all be there.
    """

    label: str
    text: str
    exact: bool = False
    key: str = ""

    @property
    def words(self) -> list[str]:
        return [w for w in re.split(SEPARATORS, self.text.lower()) if w]


PHRASES = (
    Template("gpl", "gnu general public license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("cc-by", "cc by", exact=True),
    Template("mit", "mit license", exact=True),
)
#: Usual one-line notices.
NOTICES = (
    Template("gpl-3.0", "Licensed under the GNU General Public License, version 3", key="gnu general public 3"),
    Template("gpl-2.0", "Licensed under the GNU General Public License, version 2", key="gnu general public 2"),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", key="apache license 2"),
    Template("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", key="cc by nc 4"),
    Template("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", key="cc by sa 4"),
    Template("mit-notice", "Released under the MIT License", key="mit license"),
    Template("mpl-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0", key="mozilla public license 2"),
    Template("bsd", "Use of this source code is governed by a BSD-style license", key="bsd license"),
)
#: Paragraphs by which licences and file headers are known.
PARAGRAPHS = (
    Template(
        "mit-text",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
        "so, subject to the following conditions",
    ),
    Template(
        "bsd-text",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution",
    ),
    Template(
        "isc-text",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
        key="apache 2",
    ),
    *(
        Template(
            f"gpl-{v}.0",
            "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
            f"published by the Free Software Foundation; either version {v} of the License, or (at your option) any later version",
            key=f"gnu general public {v}",
        )
        for v in (2, 3)
    ),
)


def lower(text: Column) -> Column:
    """The text with the letters A to Z in lower case and all others as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def word_order(docs: DataFrame, templates: tuple[Template, ...]) -> list[str]:
    """Words of the templates, the rarest of the whole corpus first."""
    words = sorted({w for t in templates for w in t.words})
    found = docs.select(F.explode(F.filter("words", lambda w: F.lower(w).isin(words))).alias("word"))
    counts = {r.word: r["count"] for r in found.groupBy(F.lower("word").alias("word")).count().collect()}
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def license_notices(
    docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES + PARAGRAPHS, containment: float = 0.9, half_block: int = 16
) -> DataFrame:
    """``doc_id, n_words, found`` for every row.

    A text is covered by blocks of ``2 * half_block`` words, each beginning half
    a block after the one before, so every passage of up to half a block lies
    whole in one. ``found`` has an entry for each block and template of which
    the block holds at least the share ``containment`` (all, for exact ones):
    ``label``, ``exact``, ``share`` and ``starts``, the word positions at which
    an exact template stands. Exact ones without a position are left out. Of
    the others, one word outside the key may be missing in any case if they have a key.
    Templates longer than half a block have blocks of their own, as long as the longest needs.

    The corpus counts put template words in one order, the rarest first. Only
    blocks with one of the few rarest words that a match cannot do without are
    looked at (prefix). Their template words are counted (length), then the
    place of the first shared word bounds the overlap (position), and what is
    left is intersected. Null and empty texts have no words and no entry.
    """
    docs = docs.select("doc_id", F.array_remove(F.split(F.coalesce("text", F.lit("")), SEPARATORS), "").alias("words"))
    order = word_order(docs, templates)
    longest = max(len(t.words) for t in templates)
    groups = {half_block: [t for t in templates if len(t.words) <= half_block]}
    if longest > half_block:  # with room for a few words in between, such as numbers of clauses
        groups[longest + longest // 8] = [t for t in templates if len(t.words) > half_block]
    found = []
    for half, group in groups.items():
        if group:
            numbers, matches = block_matches(group, order, containment, half)
            docs = docs.withColumn(f"numbers_{half}", numbers)
            found.append(matches(F.col(f"numbers_{half}")))
    return docs.select("doc_id", F.size("words").cast("long").alias("n_words"), F.concat(*found).alias("found"))


def block_matches(
    templates: list[Template], order: list[str], containment: float, half_block: int
) -> tuple[Column, Callable[[Column], Column]]:
    """The numbers of the blocks of ``words`` to look at, and what finds the matches in blocks of these numbers."""
    order = [w for w in order if any(w in t.words for t in templates)]
    prefixes, entries = set(), []
    for t in templates:
        words = sorted(set(t.words), key=order.index)
        needed = len(words) if t.exact else math.ceil(containment * len(words))
        if t.key:
            needed = min(needed, len(words) - 1)
        prefixes.update(words[: len(words) - needed + 1])
        fields = {"label": F.lit(t.label), "exact": F.lit(t.exact), "words": strings(words), "needed": F.lit(needed), "phrase": strings(t.words)}
        fields["key"] = strings(t.key.split()) if t.key else F.array().cast("array<string>")
        entries.append(F.struct(*[v.alias(k) for k, v in fields.items()]))
    prefix = sorted(prefixes)
    places = F.filter(F.transform("words", lambda w, i: F.when(F.lower(w).isin(prefix), i)), lambda i: i.isNotNull())
    numbers = F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(F.floor(i / half_block), F.floor(i / half_block) - 1))))

    def block(number: Column) -> Column:
        words = F.transform(F.slice("words", number * half_block + 1, 2 * half_block), lower)
        return F.struct((number * half_block).alias("start"), words.alias("words"))

    def match(block: Column, own: Column, t: Column) -> Column:
        shared = F.array_intersect(t["words"], own)
        starts = F.filter(
            F.sequence(F.lit(1), F.least(F.lit(half_block), F.size(block["words"]))),
            lambda i: t["exact"] & (F.slice(block["words"], i, F.size(t["phrase"])) == t["phrase"]),
        )
        starts = F.transform(starts, lambda i: block["start"] + i - 1)
        return F.struct(t["label"].alias("label"), t["exact"].alias("exact"), (F.size(shared) / F.size(t["words"])).alias("share"), starts.alias("starts"))

    def may_match(own: Column, t: Column) -> Column:
        first = F.array_position(F.transform(t["words"], lambda w: F.array_contains(own, w)), True)
        return (F.size(own) >= t["needed"]) & (first > 0) & (F.size(t["words"]) - first + 1 >= t["needed"]) & (
            F.size(F.array_intersect(t["words"], own)) >= t["needed"]
        ) & (F.size(F.array_except(t["key"], own)) == 0)

    def matches(block: Column) -> Column:
        own = F.filter(strings(order), lambda w: F.array_contains(block["words"], w))
        return let(own, lambda own: F.transform(F.filter(F.array(*entries), lambda t: may_match(own, t)), lambda t: match(block, own, t)))

    def found(numbers: Column) -> Column:
        blocks = F.transform(F.filter(numbers, lambda n: n >= 0), block)
        return F.filter(F.flatten(F.transform(blocks, matches)), lambda m: ~m["exact"] | (F.size(m["starts"]) > 0))

    return numbers, found
