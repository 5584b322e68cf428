"""Chat formatting with shared beginnings written once.

Conversations that start with the same turns form a prefix tree.  The tree is
written depth first, so the text of a shared turn occurs once per sequence.
Every turn carries the position its first character has in its own
conversation and the intervals of the sequence that it may attend to: its
ancestors' and its own.  A loss mask covers the assistants' words.

A turn is ``<s>role``, a line break, the text and ``</s>``.  Strings in a text that
look like control strings get a backslash after their first character, one
more than they had, which reading back removes.

Conversations are sorted by the hashes of their turns, which brings those with
a common beginning together; whether turns are equal is decided on the turns
themselves.  Sequences are bounded in characters and conversations, so a
beginning shared by very many conversations is repeated once per sequence.
A conversation of very many or very long turns is written in parts, which may lie in different
sequences.  A turn of a later part also attends to all earlier parts, and says so
by ``earlier``: a conversation and its part before this one.  That part's last turn
has the intervals there, and its own ``earlier`` leads on.  Later parts share turns
only if all turns before them are equal too, by 128 bits of checksums.

Turns are ordered by number, role and text, repeated rows kept.  Null roles and
texts count as empty; rows without a conversation id belong to one conversation
whose id is null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

OPEN, CLOSE = "<s>", "</s>"
#: What follows < or [ in control strings, those of common chat vocabularies included.
CONTROL_REST = r"(?=/?(?:s>|INST\]))"
PART_TURNS, PART_CHARS = 1024, 1 << 20
SEQUENCE_CHARS = 1 << 19
SEQUENCE_CONVERSATIONS = 2048


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)" + CONTROL_REST, r"$1\\")


def unescape(text: str) -> str:
    return re.sub(r"([<\[]\\*)\\" + CONTROL_REST, r"\1", text)


def _role_back(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


SEQUENCE = """text string,
    turns array<struct<start:int,end:int,parent:int,position:long,loss_start:int,loss_end:int,attends:array<struct<start:int,end:int>>,
        earlier:struct<conv_id:long,part:int>>>,
    conversations array<struct<conv_id:long,part:int,last_turn:int>>"""


def format_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Sequences of prefix trees: ``text``, its ``turns`` and the ``conversations`` with their last turn.

    ``parent`` and ``last_turn`` are places in ``turns``; the parent of a part's first
    turn is -1.  ``earlier`` is null in first parts.
    """
    role = F.regexp_replace(F.regexp_replace(F.coalesce(role_col, F.lit("")), r"\\", r"\\\\"), "\n", r"\\n")
    turns = rows.select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
        F.concat(F.lit(OPEN), escaped(role), F.lit("\n")).alias("head"), escaped(F.coalesce(text_col, F.lit(""))).alias("body"),
    ).withColumn("chars", F.length("head") + F.length("body") + len(CLOSE))
    order = Window.partitionBy("conv_id").orderBy("turn", "head", "body")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = turns.withColumn("n", F.row_number().over(order) - 1).withColumns({
        "position": F.sum("chars").over(so_far) - F.col("chars"),
        **{f"sum{i}": F.bit_xor(F.xxhash64(F.lit(i), "n", "head", "body")).over(so_far) for i in (0, 1)}})
    stretch = F.floor(F.col("n") / PART_TURNS) + F.floor(F.col("position") / PART_CHARS)
    starts = stretch != F.lag(stretch).over(order)
    numbered = numbered.withColumn("starts", F.coalesce(starts, F.lit(False)).cast("int")).withColumn("part", F.sum("starts").over(so_far).cast("int"))
    parts = numbered.groupBy("conv_id", "part").agg(
        F.min("position").alias("position"), F.min_by(F.array("sum0", "sum1"), "n").alias("sums"), F.sort_array(F.collect_list(F.struct("n", "head", "body"))).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["head"], t["body"]))
    ordered = parts.withColumn("path", path).repartitionByRange("path", "conv_id", "part").sortWithinPartitions("path", "conv_id", "part")
    return ordered.select("conv_id", "part", "position", "sums", F.col("turns.head").alias("heads"), F.col("turns.body").alias("bodies")).mapInPandas(
        _sequences, SEQUENCE)


def _sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    text: list[str] = []
    turns: list[tuple] = []
    conversations: list[tuple] = []
    open_turns: list[tuple[str, str, int]] = []  # the latest conversation's turns and their places
    length, before = 0, None
    for batch in batches:
        for conv_id, part, position, sums, heads, bodies in batch.itertuples(index=False):
            if length > SEQUENCE_CHARS or len(conversations) >= SEQUENCE_CONVERSATIONS:
                yield pd.DataFrame({"text": ["".join(text)], "turns": [turns], "conversations": [conversations]})
                text, turns, conversations, open_turns, length = [], [], [], [], 0
            conv_id = None if pd.isna(conv_id) else int(conv_id)
            earlier = (conv_id, part - 1) if part else None
            shared, here = 0, (part, position, *sums) if part else None  # the sums include the part's first turn
            if here == before:
                for (head, body, _), new in zip(open_turns, zip(heads, bodies)):
                    if (head, body) != new:
                        break
                    shared += 1
            del open_turns[shared:]
            before = here
            for head, body in zip(heads[shared:], bodies[shared:]):
                end = length + len(head) + len(body) + len(CLOSE)
                parent = open_turns[-1][2] if open_turns else -1
                if parent < 0:
                    at, attends = position, [(length, end)]
                else:
                    above = turns[parent]
                    at = above[3] + above[1] - above[0]
                    seen = above[6]
                    attends = [*seen[:-1], (seen[-1][0], end)] if seen[-1][1] == length else [*seen, (length, end)]
                spoken = head == f"{OPEN}assistant\n"
                start = length + len(head)
                turns.append((length, end, parent, at, start, start + len(body) if spoken else start, attends, earlier))
                open_turns.append((head, body, len(turns) - 1))
                text += [head, body, CLOSE]
                length = end
            conversations.append((conv_id, part, open_turns[-1][2]))
    if conversations:
        yield pd.DataFrame({"text": ["".join(text)], "turns": [turns], "conversations": [conversations]})


def read_conversations(sequences: DataFrame) -> DataFrame:
    """Conversations read back from sequences: ``conv_id``, ``part``, ``formatted`` turns, and ``loss``, the text under each turn's mask."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, turns, conversations in batch[["text", "turns", "conversations"]].itertuples(index=False):
                rows = []
                for c in conversations:
                    path, at = [], c["last_turn"]
                    while at >= 0:
                        path.append(turns[at])
                        at = turns[at]["parent"]
                    rows.append((c["conv_id"], c["part"], [text[t["start"] : t["end"]] for t in reversed(path)],
                                 [text[t["loss_start"] : t["loss_end"]] for t in reversed(path)]))
                    if len(rows) == 64:
                        yield _read(rows)
                        rows = []
                yield _read(rows)

    return sequences.mapInPandas(run, "conv_id long, part int, formatted array<string>, loss array<string>")


def _read(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["conv_id", "part", "formatted", "loss"])
    return out.astype({"conv_id": "Int64"})


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, text = formatted[len(OPEN) : -len(CLOSE)].split("\n", 1)
    return _role_back(role), unescape(text)
