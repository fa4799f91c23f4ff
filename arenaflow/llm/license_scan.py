"""Finds licence phrases and notices in texts with a positional index of rare words.

Each template is a licence phrase or a standard notice with mandatory key phrases. The index holds the postings,
template and position, of the ``RARE_WORDS`` words in its key phrases that are rarest over all documents (the highest
inverse document frequency). In each text these words are looked up: every place of one implies a place where the
template would start, and only starts that all its rare words agree on are left. There the key phrases have to stand
word for word at their positions. The template's score is the share of its words, weighted by rarity, that stand
where they should, so a shortened or edited notice scores less than a whole one.

Words are runs of ASCII letters (lowered), digits and characters outside ASCII. Everything runs on built-in
functions, and nothing but counts of the templates' own words leaves the executors.

Defined results: null and empty texts have no words, no places and score 0. Rows are neither merged nor dropped, and
input columns with the output's names are replaced.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.llm.common import lower_words_text, text_of

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


RARE_WORDS = 3


def _words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


@dataclass(frozen=True)
class Template:
    """A licence text; the ``keys`` are the parts of it that have to be there word for word."""

    label: str
    text: str
    keys: tuple[str, ...]

    @property
    def words(self) -> list[str]:
        return _words(self.text)

    @property
    def required(self) -> dict[int, str]:
        """The words of the key phrases by their positions in the text."""
        words, found = self.words, {}
        for key in map(_words, self.keys):
            start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
            found |= {start + i: word for i, word in enumerate(key)}
        return found


# Phrases that name a licence: places of these are counted.
PHRASES = tuple(Template(label, phrase, (phrase,)) for phrase, label in {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}.items())

# Short statements that tell the version.
STATEMENTS = tuple(Template(label, f"licensed under {name}", (name,)) for label, name in {
    "gpl-2.0": "the GNU General Public License, version 2",
    "gpl-3.0": "the GNU General Public License, version 3",
    "apache-2.0": "the Apache License, Version 2.0",
    "cc-by-4.0": "CC BY 4.0",
    "cc-by-sa-4.0": "CC BY-SA 4.0",
    "cc-by-nc-4.0": "CC BY-NC 4.0",
    "cc-by-nd-4.0": "CC BY-ND 4.0",
}.items())

# The notice of the GNU licences, with each one's name and version.
GNU_NOTICES = tuple(Template(label, f"""This program is free software: you can redistribute it and/or modify it under the terms of
    the {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
    any later version.""", (f"{name} as published by the Free Software Foundation", f"version {version} of the License"))
    for label, name, version in (
        ("gpl-2.0", "GNU General Public License", "2"),
        ("gpl-3.0", "GNU General Public License", "3"),
        ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
        ("lgpl-3.0", "GNU Lesser General Public License", "3"),
        ("agpl-3.0", "GNU Affero General Public License", "3"),
    ))

# Notices and terms of other licences.
NOTICES = (
    Template("apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
             ("Apache License, Version 2.0", "you may not use this file except in compliance")),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
             ("Mozilla Public License, v. 2.0",)),
    Template("epl-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public
        License 2.0""", ("Eclipse Public License 2.0",)),
    Template("mit-terms", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
             ("hereby granted, free of charge, to any person obtaining a copy",)),
    Template("bsl-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
        software and accompanying documentation covered by this license""",
             ("to any person or organization obtaining a copy of the software",)),
    Template("bsd-terms", """Redistributions of source code must retain the above copyright notice, this list of conditions and
        the following disclaimer.""", ("must retain the above copyright notice",)),
    Template("isc-terms", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
             ("copy, modify, and/or distribute this software",)),
    Template("zlib-terms", """This software is provided 'as-is', without any express or implied warranty. In no event will the
        authors be held liable for any damages arising from the use of this software.""",
             ("without any express or implied warranty", "will the authors be held liable")),
    Template("unlicense", "This is free and unencumbered software released into the public domain.",
             ("free and unencumbered software",)),
    Template("cc0-1.0", "has waived all copyright and related or neighboring rights to this work",
             ("waived all copyright and related or neighboring rights",)),
)


def rarity(words: Column, docs: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """Inverse document frequency, over all of ``docs``, of every word of the templates."""
    vocabulary = sorted({word for template in templates for word in template.words})
    total = docs.count()
    held = docs.select(F.explode(F.array_intersect(words, F.lit(vocabulary))).alias("word")).groupBy("word").count()
    counts = {row.word: row["count"] for row in held.collect()}  # one row for each template word at most
    return {word: math.log((total + 1) / (counts.get(word, 0) + 1)) + 1e-6 for word in vocabulary}


def _rare(template: Template, weights: dict[str, float]) -> list[int]:
    """Positions of the template's rarest required words, rarest first."""
    required = template.required
    return sorted(required, key=lambda at: (-weights[required[at]], at))[:RARE_WORDS]


def _places(template: Template, weights: dict[str, float]) -> Column:
    """Where the template starts in ``words``: starts that all its rare words in ``hits`` imply, with its key phrases."""
    required = template.required
    implied = [F.transform(F.filter("hits", lambda hit: hit.word == required[at]), lambda hit: hit.at - at)
               for at in _rare(template, weights)]
    return F.filter(reduce(F.array_intersect, implied), lambda start: reduce(
        Column.__and__, (F.get("words", start + at) == word for at, word in required.items())))


def _named(label: str, places: str) -> Column:
    return F.transform(places, lambda at: F.struct(F.lit(label).alias("label"), at.alias("start")))


def _score(template: Template, places: str, weights: dict[str, float]) -> Column:
    """The best place's share of the template's word weights."""
    own = [weights[word] for word in template.words]
    there = lambda start: F.transform(F.lit(template.words), lambda word, i: F.when(F.get("words", start + i) == word, F.get(F.lit(own), i)))
    share = lambda start: F.aggregate(there(start), F.lit(0.0), lambda total, weight: total + F.coalesce(weight, F.lit(0.0))) / sum(own)
    return F.coalesce(F.array_max(F.transform(places, share)), F.lit(0.0))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``places`` of the phrases (label, start), ``notices`` (labels) and ``score`` (0 to 1)."""
    templates = PHRASES + STATEMENTS + GNU_NOTICES + NOTICES
    words = F.array_remove(F.split(lower_words_text(text_of(text)), SEPARATORS), "")
    weights = rarity(words, docs, templates)
    rare = [[template.required[at] for at in _rare(template, weights)] for template in templates]
    index, rarest = sorted({word for own in rare for word in own}), sorted({own[0] for own in rare})
    hits = F.filter(F.transform("words", lambda word, at: F.struct(word.alias("word"), at.alias("at"))),
                    lambda hit: hit.word.isin(index))
    none = F.array().cast("array<struct<word: string, at: int>>")
    found = (docs.withColumn("words", words)
             .withColumn("hits", F.when(F.arrays_overlap("words", F.lit(rarest)), hits).otherwise(none))
             .withColumns({f"_at_{i}": _places(template, weights) for i, template in enumerate(templates)}))
    named = [_named(template.label, f"_at_{i}") for i, template in enumerate(PHRASES)]
    noticed = [F.when(F.size(f"_at_{i}") > 0, template.label) for i, template in enumerate(templates) if i >= len(PHRASES)]
    scores = [_score(template, f"_at_{i}", weights) for i, template in enumerate(templates)]
    return (found.withColumns({"n_words": F.size("words").cast("long"), "places": F.concat(*named),
                               "notices": F.array_distinct(F.array_compact(F.array(*noticed))),
                               "score": F.least(F.greatest(*scores), F.lit(1.0))})
            .drop("words", "hits", *(f"_at_{i}" for i in range(len(templates)))))
