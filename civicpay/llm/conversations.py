"""Repair of chat transcripts whose messages are missing, repeated, cut off or wrongly attributed.

A sound transcript is empty, or has an optional system message and then turns of user and
assistant in pairs. Keeping, reattributing, deleting and inserting messages are the steps through a
lattice of (messages read, last role written). The cheapest way through it is found by Dijkstra's
search from both ends at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicpay.llm.texts import quoted

WHITE = " \t\n\x0b\x0c\r"
SYSTEM, USER, ASSISTANT, OTHER = range(4)  # a message's role, by its initial
SOUND, TRUNCATED, BLANK, DUPLICATE = range(0, 16, 4)  # its fault; added to the role
ROLES = {USER: "user", ASSISTANT: "assistant"}

# What has been written so far is told by the last role; OTHER stands for nothing.
START = OTHER
COMPLETE = (START, ASSISTANT)
FOLLOWER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICE = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
LEFT_TRUNCATED = 1

# Longer transcripts are searched in blocks of so many messages, joined at their edges.
BLOCK = 512

Node = tuple[int, int]
Label = tuple[int, str]
Step = tuple[str, int, Node]


def _kept(role: int, last: int) -> bool:
    return FOLLOWER[last] == role or (role == SYSTEM and last == START)


def _onward(messages: bytes, node: Node) -> Iterator[Step]:
    """Edit, price and next node of every step from a node. An edit leads to one node only."""
    read, last = node
    yield INSERT, PRICE[INSERT], (read, FOLLOWER[last])
    if read < len(messages):
        fault, role = messages[read] & ~3, messages[read] & 3
        yield DELETE, PRICE[DELETE], (read + 1, last)
        if fault in (SOUND, TRUNCATED):
            extra = LEFT_TRUNCATED if fault == TRUNCATED else 0
            yield REROLE, PRICE[REROLE] + extra, (read + 1, FOLLOWER[last])
            if _kept(role, last):
                yield KEEP, PRICE[KEEP] + extra, (read + 1, role)


def _backward(messages: bytes, node: Node) -> Iterator[Step]:
    """Edit, price and previous node of every step that leads to a node."""
    for read in (node[0], node[0] - 1):
        for last in FOLLOWER if read >= 0 else ():
            for edit, price, target in _onward(messages, (read, last)):
                if target == node:
                    yield edit, price, (read, last)


def cheapest_path(messages: bytes, start: int, ends: tuple[int, ...]) -> Label | None:
    """Price and edits of the cheapest way from `start` to one of `ends`, the least edits of equal ones.

    Labels of a node are compared by price, then edits. Neither of two equally cheap ways to a node
    can begin with the other, as the rest would be insertions for nothing, so the lesser way to a
    node stays the lesser whatever follows. Nodes of one price are taken by messages read: free
    steps read a message, so a node's label is final when its turn comes.
    """
    size = len(messages)
    labels: tuple[dict[Node, Label], ...] = ({(0, start): (0, "")}, {(size, end): (0, "") for end in ends})
    heaps: tuple[list, ...] = ([(0, 0, "", start)], [(0, 0, "", end) for end in ends])
    best = 0 if labels[0].keys() & labels[1].keys() else float("inf")
    # The searches have met when no cheaper crossing can follow; equally cheap ones are all finished.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        price, done, edits, last = heappop(heaps[side])
        node = (size - done if side else done, last)
        if labels[side][node] != (price, edits):
            continue
        for edit, more, other in (_backward if side else _onward)(messages, node):
            label = (price + more, edit + edits if side else edits + edit)
            if other not in labels[side] or label < labels[side][other]:
                labels[side][other] = label
                heappush(heaps[side], (label[0], size - other[0] if side else other[0], label[1], other[1]))
                if other in labels[1 - side]:
                    best = min(best, label[0] + labels[1 - side][other][0])
    ahead, back = labels
    return min(((ahead[n][0] + back[n][0], ahead[n][1] + back[n][1]) for n in ahead.keys() & back.keys()), default=None)


@lru_cache(maxsize=100_000)
def _block_path(messages: bytes, start: int, ends: tuple[int, ...]) -> Label | None:
    return cheapest_path(messages, start, ends)


def cheapest_repair(messages: bytes, block: int = BLOCK) -> Label:
    """Price and edits that make a transcript sound; a byte per message holds its fault and role."""
    reached = {START: (0, "")}
    for begin in range(0, max(len(messages), 1), block):
        final = begin + block >= len(messages)
        ways: dict[int, Label] = {}
        for start, (price, edits) in reached.items():
            for ends in [COMPLETE] if final else [(end,) for end in FOLLOWER]:
                path = _block_path(messages[begin : begin + block], start, ends)
                if path is not None:
                    label = (price + path[0], edits + path[1])
                    ways[ends[0]] = min(ways.get(ends[0], label), label)
        reached = ways
    return reached[COMPLETE[0]]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Cut batches where the first column's value changes; True marks the first part of a new value."""
    previous: object = _runs  # unequal to any value
    for batch in batches:
        if not batch.num_rows:
            continue
        encoded = pc.run_end_encode(batch.column(0))
        begin = 0
        for end, value in zip(encoded.run_ends.to_pylist(), encoded.values.to_pylist(), strict=True):
            yield value != previous, batch.slice(begin, end - begin)
            begin, previous = end, value


REPAIR_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its messages in order: conv_id, turn, has_turn, message."""

    def finish(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        turn, known, message = (np.concatenate([p.column(i).to_numpy(zero_copy_only=False) for p in parts]) for i in (1, 2, 3))
        turn, message = turn[known], message.astype(np.uint8)
        gaps = int(turn[-1]) - int(turn[0]) + 1 - len(np.unique(turn)) if len(turn) else 0
        fault, role = message & ~np.uint8(3), message & 3
        legal = np.isin(role[:-1] * 4 + role[1:], [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
        cost, audit = cheapest_repair(np.where(fault > TRUNCATED, BLANK, message).astype(np.uint8).tobytes())
        counts = [gaps, *(int((fault == f).sum()) for f in (BLANK, DUPLICATE, TRUNCATED)), int((~legal).sum()), cost]
        return pa.RecordBatch.from_arrays([parts[0].column(0)[:1], *(pa.array([c], pa.int64()) for c in counts), pa.array([audit])], names=["conv_id", *REPAIR_COLUMNS, "audit"])

    parts: list[pa.RecordBatch] = []
    for new, part in _runs(batches):
        if new and parts:
            yield finish(parts)
            parts = []
        parts.append(part.drop_columns(["text"]) if "text" in part.schema.names else part)
    if parts:
        yield finish(parts)


def _told(messages: DataFrame) -> DataFrame:
    """The four columns that are used, without nulls in role and text, and a digest of the text."""
    filled = [F.coalesce(quoted(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return messages.select(quoted("conv_id").alias("conv_id"), quoted("turn").cast("long").alias("turn"), *filled).withColumn("digest", F.unhex(F.md5("text")))


def plan_repairs(messages: DataFrame) -> DataFrame:
    """The faults of each conversation and the cheapest edits that repair it.

    `messages` has conv_id, turn, role and text; other columns are ignored. A conversation's
    messages are taken by turn, nulls first; those of one turn by role and by a digest of their text.
    A null role or text is one space. A message is blank if it has nothing but ASCII white space, a
    duplicate if the conversation had the same role and text before, and truncated if it doesn't
    end in a full stop, exclamation or question mark; only the first of these counts.

    Returns conv_id, gaps (turn numbers missing between the first and the last), the numbers of
    `blank`, `duplicate`, `truncated` messages and of `illegal` neighbours by role, the `cost` of the
    repair, and `audit`: K, R, D or I for each message kept, given another role, deleted or inserted.
    Rows with a null conv_id are one conversation. An empty table gives no rows.

    Only a few bytes of each message are shuffled, and a conversation of any length passes through
    its task as a stream.
    """
    bare = F.rtrim("text", F.lit(WHITE))
    role = F.coalesce(*(F.when(F.substring("role", 1, 1) == initial, code) for initial, code in (("s", SYSTEM), ("u", USER), ("a", ASSISTANT))), F.lit(OTHER))
    blank, cut = bare == "", ~F.substring(bare, -1, 1).isin(".", "!", "?")
    # One shuffle by conversation also serves the window, which needs a finer grouping.
    told = _told(messages).select("conv_id", "turn", "role", "digest", role.alias("code"), blank.alias("blank"), cut.alias("cut")).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    fault = F.when(F.col("blank"), BLANK).when(F.row_number().over(copies) > 1, DUPLICATE).when(F.col("cut"), TRUNCATED).otherwise(SOUND)
    rows = told.withColumn("message", (F.col("code") + fault).cast("short")).sortWithinPartitions("conv_id", "turn", "role", "digest", "message")
    schema = f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in REPAIR_COLUMNS)}, audit string"
    return rows.select("conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("known"), "message").mapInArrow(_plan, schema)


def _apply(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written: list[tuple] = []
        conversation, audit, at, place, last = None, "", 0, 0, START

        def write(edit: str, turn: int | None, role: str, text: str) -> None:
            nonlocal place, last
            last = FOLLOWER[last] if edit != KEEP else SYSTEM if role[:1] == "s" else FOLLOWER[last]
            written.append((conversation, place, turn, role if edit == KEEP else ROLES[last], text, edit))
            place += 1

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == INSERT:
                write(INSERT, None, "", "")
                at += 1

        for _, part in _runs(batches):
            for value, edits, turn, role, text in zip(*(c.to_pylist() for c in part.columns[:5]), strict=True):
                if edits is not None:
                    conversation, audit, at, place, last = value, edits, 0, 0, START
                    insert()
                    continue
                if audit[at] != DELETE:
                    write(audit[at], turn, role, text)
                at += 1
                insert()
            if written:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*written, strict=True), schema.types, strict=True)], schema=schema)
                written = []

    return run


def apply_repairs(messages: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired messages: conv_id, place (from 0), turn, role, text and edit (K, R or I).

    `repairs` is what `plan_repairs` returned for the same messages. An inserted message has no turn
    and an empty text. A conversation's messages lie in one partition, in order.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    edits = repairs.select("conv_id", "audit", *(F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"), ("digest", "binary"))))
    told = _told(messages).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text", "digest")
    rows = edits.union(told).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
    schema = messages.select(quoted("conv_id").alias("conv_id")).schema.add("place", "long").add("turn", "long").add("role", "string").add("text", "string").add("edit", "string")
    return rows.drop("digest").mapInArrow(_apply(to_arrow_schema(schema)), schema)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: list[tuple[pa.Array, str]] = []
    value, state = None, None
    for new, part in _runs(batches):
        if new:
            if state is not None:
                found.append((value, state.hexdigest()))
            value, state = part.column(0)[:1], hashlib.sha256()
        lines = "\n".join(f"{role}:{text}" for role, text in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True))
        state.update((lines if new else "\n" + lines).encode())
    if state is not None:
        found.append((value, state.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.concat_arrays([v for v, _ in found]), pa.array([d for _, d in found])], names=["conv_id", "sha256"])


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines `role:text` as `apply_repairs` returned them, in order.

    A transcript is hashed as it streams by, so its length doesn't matter. A conversation without
    messages has no row.
    """
    schema = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string"
    return repaired.select("conv_id", "role", "text").mapInArrow(_digest, schema)
