"""Chat formatting: conversations written as training text, with shared turns once.

Conversations with the same first turns form a prefix tree. Their turns are written
depth first, each shared one once, into packs of bounded length: a pack is one
training sequence. A turn's tokens have positions as if its conversation stood alone,
and attend to their ancestors only, given as intervals of the pack. Lengths and
places count characters, so that they hold for any tokenizer that encodes turn by turn.

``<|`` begins a control string. In a text, one more backslash stands between the two,
so that no text can end its turn, and every text can be read back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm.tables import stored
from comarca.llm.turns import in_path_order, ordered_turns, paths

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|n|>"
#: Characters after which a pack takes no further conversation, and how many it lists.
PACK_CHARS, PACK_CONVERSATIONS = 1 << 18, 4096


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def header(role: Column) -> Column:
    return F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(LINE)), F.lit("\n"))


def format_turn(role: Column, text: Column) -> Column:
    return F.concat(header(role), escape(text), F.lit(END))


def read_turn(turn: Column) -> tuple[Column, Column]:
    """Role and text of a formatted turn."""
    line = F.instr(turn, F.lit("\n"))
    role = F.substring(turn, F.lit(len(START) + 1), line - len(START) - 1)
    text = F.substring(turn, line + 1, F.length(turn) - line - len(END))
    return unescape(F.replace(role, F.lit(LINE), F.lit("\n"))), unescape(text)


_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_NEW = pa.list_(pa.struct({"at": pa.int64(), "turn": pa.int64(), "start": pa.int64(), "position": pa.int64(), "attends": _SPANS}))
_LAYOUT = (
    "pack long, conv_id long, turns array<struct<start: long, end: long>>, "
    "new array<struct<at: long, turn: long, start: long, position: long, attends: array<struct<start: long, end: long>>>>"
)


def _joined(spans: list[tuple[int, int]], start: int, end: int) -> list[tuple[int, int]]:
    """``spans`` with one more, as part of the last if it goes on from there."""
    return [*spans[:-1], (spans[-1][0], end)] if spans and spans[-1][1] == start else [*spans, (start, end)]


def _layout(most_chars: int, most_conversations: int) -> Callable:
    """Deal sorted conversations to packs and place the turns that are new there."""

    def layout(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, held, chars, turn = None, most_conversations, 0, 0
        # for each turn of the last conversation: its number in the pack, where it
        # ends on its own path, and what stands on the path up to it
        line, last = [], None
        for batch in batches:
            out = []
            if pack is None and len(batch):
                pack = batch.column("first_pack")[0].as_py() - 1
            for conv, path, sizes, ats in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes", "ats")), strict=True):
                same = 0
                if last is not None:
                    while same < min(len(path), len(last)) // 2 and path[2 * same : 2 * same + 2] == last[2 * same : 2 * same + 2]:
                        same += 1
                if held >= most_conversations or chars + sum(sizes[same:]) > most_chars:
                    pack, held, chars, turn, same = pack + 1, 0, 0, 0, 0
                del line[same:]
                new = []
                for size, at in zip(sizes[same:], ats[same:], strict=True):
                    position, turns, spans = line[-1] if line else (0, [], [])
                    spans = _joined(spans, chars, chars + size)
                    new.append((at, turn, chars, position, spans))
                    line.append((position + size, _joined(turns, turn, turn + 1), spans))
                    chars, turn = chars + size, turn + 1
                last, held = path, held + 1
                out.append((pack, conv, line[-1][1], new))
            columns = zip(*out, strict=True) if out else [[]] * 4
            types = [pa.int64(), pa.int64(), _SPANS, _NEW]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["pack", "conv_id", "turns", "new"])

    return layout


class Formatted(NamedTuple):
    """``turns`` has the text of all packs, ``conversations`` tells where each stands."""

    turns: DataFrame
    conversations: DataFrame


def format_conversations(rows: DataFrame, most_chars: int = PACK_CHARS, most_conversations: int = PACK_CONVERSATIONS) -> Formatted:
    """Write all conversations in ``rows`` (conv_id, turn, role, text) into packs.

    Turns: pack, turn (its number there), start (its place in the pack's text),
    position (its place in a conversation of its own), attends (intervals of the pack
    that its tokens can see, up to their own place), text, and learn, the interval of
    an assistant's text, on which a model is trained, else null. Conversations:
    conv_id, pack and turns, the intervals of turn numbers that make it up.

    A pack takes conversations up to ``most_chars`` characters, or a single longer
    one, and lists ``most_conversations`` at most; the next pack begins with all turns
    of its first conversation again. Turns stand by number (missing ones first), role
    and text, and equal conversations share all turns. A null role or text counts as
    empty. Rows with a null conv_id are left out and other columns are ignored. No rows
    give no packs.
    """
    turns = ordered_turns(rows)
    listed = in_path_order(paths(turns, F.length(format_turn(F.col("role"), F.col("text")))))
    listed = listed.withColumn("first_pack", F.shiftleft(F.spark_partition_id().cast("long"), 32))
    packs = stored(listed.mapInArrow(_layout(most_chars, most_conversations), _LAYOUT), "conversation-packs")

    text = format_turn(F.col("role"), F.col("text"))
    begin = F.col("start") + F.length(header(F.col("role")))
    learn = F.when(F.col("role") == "assistant", F.struct(begin.alias("start"), (F.col("start") + F.length(text) - len(END)).alias("end")))
    written = packs.select("pack", F.explode("new").alias("n")).select("pack", "n.*").join(turns.drop("turn"), "at")
    return Formatted(written.select("pack", "turn", "start", "position", "attends", text.alias("text"), learn.alias("learn")), packs.drop("new"))
