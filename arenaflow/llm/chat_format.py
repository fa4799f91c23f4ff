"""Turns prompt, instruction and message records of many layouts into one chat format with a loss mask.

Each layout is declared as the nested field paths that its records fill, and expressions for their turns.
The paths that a record does fill are hashed, and the first layout with that hash is selected, record by record,
so one table can mix layouts. Fields outside a layout do not count for it.

A turn is written ``<turn role>``, a line feed, its text, ``</turn>`` and a line feed. Strings in a text that look
like these marks get a backslash after their ``<``, one more than they have, so reading back restores every text
exactly. ``segments`` holds the same characters in pieces, of which those with ``loss`` are assistant texts.

Defined results: null texts and roles are empty. Records that fill no declared layout have a null ``layout`` and no turns.
Rows of a conversation are ordered by turn number (null first), then role and text; repeated rows are repeated turns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

MARK_LIKE = r"<(\\*)(/?turn)"
ESCAPED_MARK = r"<\\(\\*)(/?turn)"
END = "</turn>\n"


@dataclass(frozen=True)
class Layout:
    """Field paths that records of a layout must or may fill, and their turns."""

    name: str
    filled: tuple[str, ...]
    turns: Callable[[], Column]
    optional: tuple[str, ...] = ()


def _text(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(""))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(_text(role).alias("role"), _text(text).alias("text"))


def _each(column: str, role: str, text: str) -> Callable[[], Column]:
    return lambda: F.transform(column, lambda message: _turn(message[role], message[text]))


def _speaker(message: Column) -> Column:
    names = {"human": "user", "gpt": "assistant"}
    return F.coalesce(*(F.when(message["from"] == old, new) for old, new in names.items()), message["from"])


def _pair(asked: Callable[[], Column], answer: str) -> Callable[[], Column]:
    return lambda: F.array(_turn(F.lit("user"), asked()), _turn(F.lit("assistant"), F.col(answer)))


LAYOUTS = (
    Layout("messages", ("messages[].role", "messages[].content"), _each("messages", "role", "content")),
    Layout("speakers", ("conversations[].from", "conversations[].value"),
           lambda: F.transform("conversations", lambda message: _turn(_speaker(message), message["value"]))),
    Layout("instruction with input", ("input", "instruction", "output"),
           _pair(lambda: F.concat_ws("\n\n", "instruction", F.when(F.col("input") != "", F.col("input"))), "output")),
    Layout("instruction", ("instruction", "output"), _pair(lambda: F.col("instruction"), "output")),
    Layout("completion", ("prompt", "completion"), _pair(lambda: F.col("prompt"), "completion")),
    Layout("response", ("prompt", "response"), _pair(lambda: F.col("prompt"), "response")),
    Layout("turn rows", (), lambda: F.array(_turn(F.col("role"), F.col("text"))), ("role", "text")),
)


def field_paths(schema: StructType, above: str = "") -> list[str]:
    """Paths of all leaf fields, ``[]`` standing for the elements of an array."""
    paths = []
    for field in schema:
        path, kind = above + field.name, field.dataType
        while isinstance(kind, ArrayType):
            path, kind = path + "[]", kind.elementType
        paths += field_paths(kind, path + ".") if isinstance(kind, StructType) else [path]
    return paths


def _fingerprint(paths: list[Column]) -> Column:
    return F.xxhash64(F.concat_ws("|", *paths))


def _selects(layout: Layout, schema_paths: set[str]) -> Column | None:
    """Whether the paths that a record fills have a hash of the layout; None if the schema lacks them."""
    own = {*layout.filled, *layout.optional}
    if not own <= schema_paths:
        return None
    filled = _fingerprint([F.when(F.col(path.split("[")[0]).isNotNull(), path) for path in sorted(own)])
    subsets = chain.from_iterable(combinations(layout.optional, n) for n in range(len(layout.optional) + 1))
    return filled.isin(*(_fingerprint([F.lit(path) for path in sorted({*layout.filled, *subset})]) for subset in subsets))


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add ``layout`` and ``turns`` (array of role and text) to each record."""
    paths = set(field_paths(records.schema))
    name, turns = F.lit(None).cast("string"), F.array().cast("array<struct<role: string, text: string>>")
    for layout in reversed(LAYOUTS):
        if (selected := _selects(layout, paths)) is not None:
            name = F.when(selected, layout.name).otherwise(name)
            turns = F.when(selected, layout.turns()).otherwise(turns)
    return records.select("*", name.alias("_layout"), turns.alias("_turns")).drop("layout", "turns").withColumnsRenamed(
        {"_layout": "layout", "_turns": "turns"})


def gather_turns(records: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """One row (key, turns) for each conversation whose turns come in several records."""
    parts = F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), "turns")))
    return (canonical_turns(records).groupBy(key).agg(parts.alias("parts"))
            .select(key, F.flatten("parts.turns").alias("turns")))


def format_turns(conversations: DataFrame) -> DataFrame:
    """Add ``segments`` (text, loss) and ``formatted``, their texts joined, from ``turns``."""
    def pieces(turn: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(F.concat(F.lit("<turn "), F.url_encode(turn.role), F.lit(">\n")), F.lit(False)),
                       piece(F.regexp_replace(turn.text, MARK_LIKE, r"<\\$1$2"), turn.role == "assistant"),
                       piece(F.lit(END), F.lit(False)))

    return (conversations.withColumn("segments", F.flatten(F.transform("turns", pieces)))
            .withColumn("formatted", F.array_join("segments.text", "")))


def _restored(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED_MARK, "<$1$2")


def read_turns(formatted: str) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    def turn(written: Column) -> Column:
        head = F.instr(written, ">\n")
        return F.struct(F.url_decode(F.substr(written, F.lit(7), head - 7)).alias("role"),
                        _restored(F.substr(written, head + 2)).alias("text"))

    written = F.split(F.col(formatted), END)
    return F.transform(F.slice(written, F.lit(1), F.size(written) - 1), turn)


def loss_text(segments: str) -> Column:
    """All text that counts for the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda piece: piece.loss), lambda piece: _restored(piece.text)), "")
