"""Packed sequences: ids as the tokenizers library gives them, no gaps, and nearly as few sequences as possible."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from arenaflow.llm import packing
from arenaflow.llm.common import tokenizer_file

# Made up for the tests: every kind of white space run, marks, accents, emoji and control strings.
TEXTS = [None, "", " ", "\n", "a\nb\n\nc\n\n\nd", "x \n y", "end ", " start", "tab\there\r\n", "don't we'll I'M 12345é½", "中文 字🙂",
         "x<|endoftext|>y", "\x1c a\x1c", "thin sp", "long " * 3000]


def test_ids_equal_those_of_the_library():
    path = tokenizer_file("byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(path), packing.ByteLevelEncoder(open(path, encoding="utf-8").read())
    draw = random.Random(2)
    mixed = ["".join(draw.choice(["a", "The", "é", "'s", "'ll", " ", " ", "\n", "\n\n", "\t", "\xa0", "\x85", "7", "!?", "　", "字", "\x1c"])
                     for _ in range(draw.randrange(1, 25))) for _ in range(5000)]
    for text in [text or "" for text in TEXTS] + mixed:
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids, text


def test_pieces_cover_every_document_without_gaps(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS * 2)], "doc_id long, text string")
    packed = packing.pack(packing.encode_pieces(docs, path, end_id=0, capacity=100), 100).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for row in packed:
        by_document[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    for i, text in enumerate(TEXTS * 2):
        pieces = sorted(by_document[i], key=lambda row: row.piece)
        assert sum((row.ids for row in pieces), []) == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert [row.piece for row in pieces] == list(range(len(pieces))) and all(row.length == 100 for row in pieces[1:])
        assert [row.start for row in pieces] == [sum(row.length for row in pieces[:k]) for k in range(len(pieces))]
        assert all(len(row.ids) == row.length for row in pieces)
    for rows in by_sequence.values():
        rows.sort(key=lambda row: (row.offset, row.length))
        assert [row.offset for row in rows] == [sum(row.length for row in rows[:k]) for k in range(len(rows))]
        assert sum(row.length for row in rows) <= 100


def test_ids_are_handed_over_in_small_arrays(monkeypatch):
    monkeypatch.setattr(packing, "IDS_TOGETHER", 50)
    path = tokenizer_file("byte_bpe_50k.json")
    texts = [f"made up text {i}" for i in range(200)]
    arrays = list(packing.encode_batches(iter([pa.array(texts)]), open(path, encoding="utf-8").read(), end_id=0))
    library = Tokenizer.from_file(path)
    assert sum((ids.to_pylist() for ids in arrays), []) == [library.encode(text, add_special_tokens=False).ids + [0] for text in texts]
    assert max(len(ids.flatten()) for ids in arrays) < 50 + 20


def hard_lengths(sequences: int, capacity: int) -> np.ndarray:
    """Three pieces for each sequence that fill it exactly, longest first."""
    draw = np.random.default_rng(4)
    one = draw.integers(capacity // 5, capacity // 2, sequences)
    other = np.array([draw.integers(capacity // 5, capacity - first - capacity // 5) for first in one])
    return np.sort(np.concatenate([one, other, capacity - one - other]))[::-1]


def test_generations_beat_plain_best_fit():
    lengths = hard_lengths(200, 2048)
    problem = packing.Packing(lengths, 2048, [1])
    greedy = problem.fills(problem.start(0))
    best = problem.evolve(problem.evolve([]))[0]
    fills = problem.fills(best)
    assert fills.max() <= 2048 and fills.sum() == lengths.sum() and 200 <= len(fills) < len(greedy)


def test_blocks_and_islands_pack_every_piece(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_PIECES", 100)
    lengths = [*hard_lengths(150, 64).tolist(), *([3] * 200), 64, 64, 0, None, 65]
    table = spark.createDataFrame([(n, "clash") for n in lengths], "length int, offset string")
    rows = packing.pack(table, 64).collect()
    assert sorted(row.length for row in rows if row.sequence_id is None and row.length) == [65]
    places = defaultdict(list)
    for row in rows:
        if row.sequence_id is not None:
            places[row.sequence_id].append((row.offset, row.length))
    assert sum(map(len, places.values())) == len(lengths) - 2
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    least = -(-sum(n for n in lengths if n and n <= 64) // 64)
    assert len(places) <= least + 8


def test_no_pieces(spark):
    assert packing.pack(spark.createDataFrame([], "length long"), 10).collect() == []


def test_blocks_that_go_on_are_told_apart_without_a_join(spark):
    seen = spark._jsparkSession.sharedState().statusStore().executionsList
    before = seen().size()
    pieces = spark.range(300).selectExpr("id AS piece", "CAST(1100 AS long) AS length")  # no two fit together, so no block is settled
    assert packing.pack(pieces, 2048).select("sequence_id").distinct().count() == 300
    plans = [seen().apply(i).physicalPlanDescription() for i in range(before, seen().size())]
    assert plans and not any(re.search(r"keys \[1\]: \[block#\d+L?\]\s+Join type: Left(Semi|Anti)", plan) for plan in plans)
    assert any(re.search(r"keys \[2\]: \[block#", plan) for plan in plans)
