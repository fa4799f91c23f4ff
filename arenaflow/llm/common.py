"""Small helpers that several corpus operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.session import new_output_dir

# The Kelvin sign is the one character outside ASCII whose lower case is an ASCII letter.
_KELVIN, _ANGSTROM = "K", "Å"


def text_of(column: str) -> Column:
    """The column as text; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_words_text(text: Column) -> Column:
    """Lower-case text whose ASCII words equal those of the text with only A-Z lowered."""
    return F.lower(F.replace(text, F.lit(_KELVIN), F.lit(_ANGSTROM)))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not the work before it.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 ones for themselves,
    the others in order for the characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Memory(dict):
    """Remembers values by key in bounded space: keys that are asked for again outlast those that are not.

    Of ``size`` entries half are young. When these are full they become the old ones, and the old ones that were
    not asked for in the meantime are forgotten.
    """

    def __init__(self, size: int) -> None:
        super().__init__()
        self.half, self.old = size // 2, {}

    def recall(self, key):
        """The value of a key that is not among the young ones, or None."""
        value = self.old.get(key)
        if value is not None:
            self.remember(key, value)
        return value

    def remember(self, key, value) -> None:
        if len(self) >= self.half:
            self.old = dict(self)
            self.clear()
        self[key] = value


_kept: dict = {}


def worker_memory(make, *args):
    """``make(*args)``, kept for the next task of this Python worker that asks for the same.

    A worker keeps one at a time, so jobs that follow each other do not pile theirs up.
    """
    if (make, args) not in _kept:
        _kept.clear()
        _kept[make, args] = make(*args)
    return _kept[make, args]


def drop_worker_memory() -> None:
    _kept.clear()
