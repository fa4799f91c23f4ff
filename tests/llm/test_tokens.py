"""Token ids against the public libraries, and exact round trips."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from arenaflow.llm import byte_bpe, token_files
from arenaflow.llm.common import Memory, tokenizer_file
from arenaflow.session import new_output_dir

# Made up for the tests: white space runs, marks, accents, emoji and control strings.
TEXTS = [None, "", " ", "Plain words, and  more.\n\n\tend ", "L'été déjà — c'est ½ fini! 中文字 🙂🙂", "a" * 5000, "x<|endoftext|>y\x1cz",
         "THE the ΑΣ σ İ.", "don't we'll 12345   \xa0 é"]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_those_of_the_library_and_decode_back(spark, vocabulary):
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(vocabulary), special_tokens={})
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(TEXTS * 2)], "doc_id long, text string, ids string")
    for row in byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_long_random_pieces_merge_like_the_library(vocabulary):
    ranks = byte_bpe.parse_ranks(vocabulary)
    library = tiktoken.Encoding("test", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    for size in [1, 2, 3, 10, 100, 3000] * 20:
        piece = "".join(draw.choice("aabcé ") for _ in range(size))
        assert byte_bpe.encode_piece(piece.encode(), ranks) == library.encode_ordinary(piece)


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = spark.createDataFrame([([1, 99_999_999],), (None,), ([],), ([None],)], "ids array<int>")
    assert [row.decoded for row in byte_bpe.decode(rows, vocabulary).collect()] == [None, None, b"", None]


def test_decoding_needs_no_python_worker_of_its_own(spark, vocabulary):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    plan = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_memory_keeps_what_is_asked_for_again():
    memory = Memory(4)
    for key in "abcd":
        if memory.recall("a") is None:
            memory.remember("a", 1)
        memory.remember(key, 1)
    assert memory.recall("a") == 1 and len(memory) + len(memory.old) <= 4


def test_token_files_hold_every_document_in_order(spark):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    rows = [(i * 7 % 101, text) for i, text in enumerate(TEXTS * 4)] + [(3, "repeated id"), (None, "no id")]
    path = new_output_dir(spark, "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path,
                                  tokenizer_file("word_bpe_49k.json"), end_id=2)
    back = token_files.read_token_files(spark, path).orderBy("place")
    got = [(row.doc_id, row.ids) for row in back.collect()]
    want = [(doc, library.encode(text or "", add_special_tokens=False).ids + [2]) for doc, text in rows]
    order = lambda row: (row[0] is not None, row[0] or 0)
    assert [doc for doc, _ in got] == sorted((doc for doc, _ in want), key=lambda doc: order((doc,)))
    assert sorted(got, key=str) == sorted(want, key=str)
    counted = back.selectExpr("doc_id", "place", "size(ids) as n_tokens", "ids").withColumn("crc", token_files.ids_checksum("ids"))
    start = 0
    for row in token_files.with_offsets(counted).orderBy("place").collect():
        assert row.start == start and row.crc == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        start += row.n_tokens


def test_a_filter_on_the_id_reaches_the_orc_reader(spark):
    path = new_output_dir(spark, "tokens")
    token_files.write_token_files(spark.range(50).selectExpr("id as doc_id", "'some words' as text"), path,
                                  tokenizer_file("word_bpe_49k.json"), end_id=2)
    one = token_files.read_token_files(spark, path).where("doc_id = 7")
    assert "EqualTo(doc_id,7)" in one._jdf.queryExecution().toString() and one.count() == 1


def test_empty_tables(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode(none, vocabulary).count() == 0
    path = new_output_dir(spark, "tokens")
    token_files.write_token_files(none, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    assert spark.read.schema("doc_id long, place long, ids array<int>").orc(path).count() == 0
