"""Near duplicates, benchmark passages, toxicity and licences against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np

from arenaflow.llm import decontaminate, license_scan, simhash, toxicity
from arenaflow.llm.components import components

WORDS = [f"w{i}" for i in range(400)]


def _text(draw: random.Random, size: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(size))


def test_groups_equal_all_pairs_within_the_radius(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 20)  # so that buckets are dealt out in blocks
    draw = random.Random(5)
    texts = [None, "", " ", "one", "One"]
    for _ in range(30):
        words = _text(draw, 150).split()
        for copy in range(6):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
            texts += [" ".join(words)] * draw.choice((1, 1, 2))
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, print string")
    found = {row.doc_id: row for row in simhash.near_duplicates(docs.unionByName(docs.where("doc_id = 9"))).collect()}
    prints = np.array([found[i].fingerprint for i in range(len(texts))], np.int64).view(np.uint64)
    assert prints[0] == prints[1] == prints[2] == 0 and prints[3] == prints[4]
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    groups = np.arange(len(texts))
    while (lower := np.array([groups[row].min() for row in near])).tolist() != groups.tolist():
        groups = lower
    assert [found[i].component_id for i in range(len(texts))] == groups.tolist()
    assert len(set(groups.tolist())) < len(texts) / 2


def test_rows_without_an_id_link_nothing(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    assert sorted((row.doc_id or 0, row.component_id) for row in simhash.near_duplicates(docs).collect()) == [(0, None), (2, 2), (4, 2)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {row.node: row.component for row in components(spark.createDataFrame(links, "node long, low long")).collect()}
    assert got == {i: 10 for i in range(11, 61)} | {i: 100 for i in range(101, 140)}


def test_matches_equal_a_search_for_every_window(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 300)  # so that the benchmark comes in blocks
    draw = random.Random(8)
    items = [(i, _text(draw, size)) for i, size in enumerate((30, 12, 10, 4, 1, 25, 40))] + [(7, ""), (8, None), (None, _text(draw, 15))]
    texts = [None, "", "...", "w1 " * 30]
    for _ in range(60):
        passage = (draw.choice(items)[1] or "x").split()
        start = draw.randrange(len(passage))
        texts.append(f"{_text(draw, 20)}, {'; '.join(passage[start:start + 14]).upper()} {_text(draw, 5)}")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    split = lambda text: re.findall(r"[^\W_]+", (text or "").lower())
    for row in decontaminate.find_passages(docs, benchmark).collect():
        words, hit, held = split(row.text), set(), set()
        for item, text in items:
            passage = split(text)
            size = min(10, len(passage))
            windows = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)} if size else set()
            at = [i for i in range(len(words) - size + 1) if size and tuple(words[i:i + size]) in windows]
            hit |= {i + j for i in at for j in range(size)}
            held |= {item and str(item) or item} if at and item is None else {str(item)} if at else set()
        assert (row.n_words, row.n_hit, {match.item_id for match in row.matches}) == (len(words), len(hit), held)
        for match in row.matches:  # verbatim, and as long as can be
            passage = split(next(text for item, text in items if (item and str(item) or item) == match.item_id or str(item) == match.item_id))
            start, place, size = match.item_start, match.start, match.n_words
            assert size >= min(10, len(passage)) and words[place:place + size] == passage[start:start + size]
            assert not (start and place) or words[place - 1] != passage[start - 1]
            assert words[place + size:place + size + 1] != passage[start + size:start + size + 1] or start + size == len(passage) or place + size == len(words)
    clean = decontaminate.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and 0 < clean.count() < len(texts)
    assert decontaminate.remove_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_matches_that_only_adjoin_stay_apart(spark):
    words = WORDS[:30]
    docs = spark.createDataFrame([(1, " ".join(words[20:] + words[:10])), (2, "x " + " ".join(words) + " x"), (3, "w7 " * 5000)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", " ".join(words)), ("b", "w7 " * 3000)], "item_id string, text string")
    found = {row.doc_id: [tuple(match) for match in row.matches] for row in decontaminate.find_passages(docs, benchmark).collect()}
    assert found[1] == [("a", 0, 10, 20), ("a", 10, 10, 0)] and found[2] == [("a", 1, 30, 0)]
    assert found[3][0] == ("b", 0, 3000, 0) and found[3][-1][1] + found[3][-1][2] == 5000


def test_toxicity_learns_words_and_combinations(spark):
    draw = random.Random(2)
    rows = []
    for i in range(600):  # made-up insults
        toxic = i % 4 == 0
        rows.append((i, _text(draw, 40) + (" blarg you snerd" if toxic else draw.choice(["", "", " fine"])), int(toxic)))
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i < 400] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, iterations=60)
    odd = spark.createDataFrame([(1000, None), (1001, "")], "doc_id long, text string")
    scores = {row.doc_id: row for row in toxicity.score(docs.unionByName(odd), model).collect()}
    held_out = [(toxic, scores[i].predicted) for i, _, toxic in rows if i >= 400]
    assert sum(toxic == predicted for toxic, predicted in held_out) >= 0.95 * len(held_out)
    assert scores[1000].score == scores[1001].score < 0.7


def test_toxicity_learns_pairs_of_words_that_decide_nothing_alone(spark):
    draw = random.Random(3)
    rows = []
    for i in range(1200):  # made-up words; a text is toxic with both or neither
        one, other = draw.random() < 0.5, draw.random() < 0.5
        rows.append((i, _text(draw, 30) + " blarg" * one + " snerd" * other, int(one == other)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 800").select("doc_id", "toxic"))
    held_out = toxicity.score(docs.where("doc_id >= 800"), model).collect()
    assert sum(row.toxic == row.predicted for row in held_out) >= 0.95 * len(held_out)


def test_toxicity_sees_words_inside_text_without_spaces(spark):
    draw = random.Random(4)
    rows = []
    for letters, insult in (("天地人山水火木金土日月年", "笨蛋"), ("กขคงจชซญดตถทนบปพ", "โง่")):  # made-up texts around mild insults
        for _ in range(300):
            toxic = draw.random() < 0.3
            before, after = ("".join(draw.choices(letters, k=20)) for _ in range(2))
            rows.append((len(rows), f"{before}，{after[:9]}{insult * toxic}{after[9:]}。", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    held_out = toxicity.score(docs.where("doc_id % 3 = 0"), model).collect()
    assert sum(row.toxic == row.predicted for row in held_out) >= 0.95 * len(held_out)


def test_toxicity_without_usable_labels_is_constant(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0)], [(1, None)]):
        model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(row.predicted == 0 for row in toxicity.score(docs, model).collect())


def test_licence_places_and_notices(spark):
    texts = ["Released under the MIT License. MIT  license; mit_license", "Licensed under CC BY-NC 4.0.", None, "",
             "This work is licensed under the GNU General Public License, version 3.", "mitlicense, MIT-licensed", "license gpl of the apache"]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, hits string")
    rows = {row.doc_id: row for row in license_scan.scan(docs).collect()}
    assert [(place.label, place.start) for place in rows[0].places] == [("mit", 3), ("mit", 5), ("mit", 7)]
    assert [(place.label, place.start) for place in rows[1].places] == [("cc-by", 2)] and rows[1].notices == ["cc-by-nc-4.0"]
    assert rows[4].places[0].start == 6 and rows[4].notices == ["gpl-3.0"] and rows[4].score > 0.99
    assert all(not rows[i].places and not rows[i].notices and rows[i].score == 0 for i in (2, 3, 5, 6))
    assert rows[2].n_words == 0 and license_scan.scan(docs.limit(0)).count() == 0


def test_licences_equal_a_plain_search(spark):
    templates = license_scan.STATEMENTS + license_scan.GNU_NOTICES + license_scan.NOTICES
    draw = random.Random(6)
    texts = [template.text for template in templates] + ["mit license " * 50, "cc by cc by 4 0 cc by sa 4 0"]
    for _ in range(150):
        words = draw.choice(templates).words
        for _ in range(draw.choice((0, 1, 3))):  # edited notices: words replaced, left out or added
            at = draw.randrange(len(words))
            words[at:at + draw.choice((0, 1))] = draw.choice(([], ["license"], ["w1"]))
        texts.append(" ".join([*_text(draw, 3).split(), *words, *draw.choice(license_scan.PHRASES).words, "by"]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in license_scan.scan(docs).collect():
        words = re.findall("[a-z0-9]+", row.text.lower())
        starts = lambda template: [start for start in range(-len(template.words), len(words)) if all(
            0 <= start + at < len(words) and words[start + at] == word for at, word in template.required.items())]
        assert sorted(tuple(place) for place in row.places) == sorted(
            (template.label, start) for template in license_scan.PHRASES for start in starts(template))
        assert set(row.notices) == {template.label for template in templates if starts(template)}
        assert 0 < row.score <= 1 and (row.doc_id >= len(templates) or row.score > 0.999)


def test_common_notices_get_their_version(spark):
    notice = ("You can redistribute it under the terms of the GNU Lesser General Public License as published by the Free Software "
              "Foundation; either version 3 of the License, or later.")
    rows = license_scan.scan(spark.createDataFrame([(1, notice), (2, notice.replace("Lesser ", ""))], "doc_id long, text string")).collect()
    assert {row.doc_id: row.notices for row in rows} == {1: ["lgpl-3.0"], 2: ["gpl-3.0"]}
