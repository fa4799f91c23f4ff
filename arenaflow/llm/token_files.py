"""Token ids of a corpus as ORC files, in document order.

ORC stores the ids with integer run-length encoding. Every stripe carries row indexes and a Bloom filter on the
document ids, so a reader skips the stripes and row groups that cannot hold the documents it asks for, and
large files are read by several tasks, stripe by stripe.

Documents are dealt out by ranges of their id and sorted inside each file; ``place`` numbers them in that order.

Ids come from the tokenizers library. Words between white space never share a token in the vocabularies this
module is for (white space is dropped, words end in a mark), so each worker encodes a word once
and remembers its ids.

Defined results: null and empty texts hold the end id alone. Documents without an id come first. Rows that
repeat an id keep their own texts, ordered by a hash of the text.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from arenaflow.llm.common import byte_alphabet, stored, text_of, worker_memory

REMEMBERED_WORDS = 1_000_000
REMEMBERED_LENGTH = 48
TEXTS_TOGETHER = 100

# Mark at the end of a word's last token, and characters that stand apart from the word before them.
WORD_END = "</w>"
FINAL_SIGMA = "Σ"  # its lower case depends on its place, which the vocabulary ignores
TAIL_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

ORC_OPTIONS = {
    "compression": "lz4",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
}

# str.split() cuts at these as well, but the vocabulary counts them as marks.
SEPARATORS = "\x1c", "\x1d", "\x1e", "\x1f"
_words = re.compile(r"[^ \t\n\r]+").findall


def letter_encoder(tokenizer: Tokenizer):
    """Encodes lower-case words of letters, joined by spaces, like ``tokenizer`` but several times faster.

    A space after a word stands for the mark at its end. The vocabulary numbers letters with that mark before any
    longer token, so the space joins the last letter first.
    """
    byte_of = byte_alphabet()
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    ranks = {bytes(byte_of[c] for c in token.removesuffix(WORD_END)) + b" " * token.endswith(WORD_END): i
             for token, i in tokenizer.get_vocab(with_added_tokens=True).items() if token not in special}
    encode = tiktoken.Encoding("letters", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def letter_ids(words: str) -> np.ndarray:
        if unicodedata.is_normalized("NFC", words):
            return np.array(encode(words + " ") if words else [], "<u4")
        return np.array(tokenizer.encode(words, add_special_tokens=False).ids, "<u4")

    return letter_ids


class WordIds:
    """Packed little-endian ids of texts, word by word.

    Words of letters only, and what is left of others without the marks at their end, are encoded many at a
    time as one text: each gives one run of ids that closes with an end-of-word token.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.letter_ids = letter_encoder(self.tokenizer)
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocab.values()) + 1, bool)
        self.closes[[i for token, i in vocab.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of new words and of their cores."""
        known, learnt, cores, tailed = self.known, {}, set(), []
        for word in words:
            core = word.rstrip(TAIL_MARKS)
            tail = word[len(core):]
            lowered = core.lower()
            if lowered.isalpha() and FINAL_SIGMA not in core:
                cores.add(lowered)
                if lowered != word:
                    tailed.append((word, lowered, tail))
            else:
                learnt[word] = self._ids(word).tobytes()
        new = []
        for core in cores:
            if (packed := known.get(core)) is None:
                new.append(core)
            else:
                learnt[core] = packed
        ids = self.letter_ids(" ".join(new))
        stops = np.flatnonzero(self.closes[ids]) + 1
        if len(stops) == len(new):
            packed, at = ids.tobytes(), 0
            for core, stop in zip(new, (4 * stops).tolist()):
                learnt[core] = packed[at:stop]
                at = stop
        else:  # a character that the vocabulary does not count as a letter
            return learnt | {word: self._ids(word).tobytes() for word in words}
        for word, core, tail in tailed:
            if tail and tail not in learnt:
                learnt[tail] = self._ids(tail).tobytes()
            learnt[word] = learnt[core] + learnt[tail] if tail else learnt[core]
        return learnt

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of some texts; their new words are encoded together."""
        known = self.known
        words = [_words(text) if any(mark in text for mark in SEPARATORS) else text.split() for text in texts]
        if new := set().union(*words).difference(known):
            if len(known) + len(new) > REMEMBERED_WORDS:
                known.clear()
                new = set().union(*words)
            known.update(self._learn(new))
        packed = [b"".join(map(known.__getitem__, own)) for own in words]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                known.pop(word, None)
                known.pop(word.rstrip(TAIL_MARKS).lower(), None)
        return packed


def _encoder(vocabulary: str, end_id: int):
    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, end = worker_memory(WordIds, vocabulary).encode, np.array([end_id], "<u4").tobytes()
        for texts in batches:
            packed, ends = bytearray(), [0]
            for i in range(0, len(texts), TEXTS_TOGETHER):
                for ids in encode(texts[i:i + TEXTS_TOGETHER].to_pylist()):
                    packed += ids + end
                    ends.append(len(packed) // 4)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(packed, np.int32)))

    return encode_texts


def ids_checksum(ids: str) -> Column:
    """Unsigned CRC-32 of each list of ids as little-endian unsigned 32-bit integers."""
    @arrow_udf("long")
    def checksums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array((zlib.crc32(row.values.to_numpy().astype("<u4").tobytes()) for row in lists), pa.int64())

    return checksums(ids)


def write_token_files(docs: DataFrame, path: str, vocabulary_file: str, end_id: int) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text), each closed by ``end_id``, to ``path``."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    ordered = (docs.select("doc_id", text_of("text").alias("text"))
               .repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    coded = ordered.select("doc_id", F.monotonically_increasing_id().alias("place"),
                           _encoder(vocabulary, end_id)("text").alias("ids"))
    coded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, place, ids); filters on ``doc_id`` reach the stripe indexes and Bloom filters."""
    return spark.read.orc(path)


def with_offsets(documents: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all documents before each, to rows of (place, n_tokens)."""
    # The upper bits of a place number the file, the lower ones the document in it.
    rows = stored(documents.withColumn("_file", F.shiftright("place", 33)), "token_counts")
    files = (rows.groupBy("_file").agg(F.sum("n_tokens").alias("_ids"))
             .withColumn("_before", F.sum("_ids").over(Window.orderBy("_file")) - F.col("_ids")).drop("_ids"))
    here = F.sum("n_tokens").over(Window.partitionBy("_file").orderBy("place")) - F.col("n_tokens")
    return (rows.withColumn("_here", here).join(files, "_file")
            .withColumn("start", F.col("_before") + F.col("_here")).drop("_file", "_before", "_here"))
