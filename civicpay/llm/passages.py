"""Removing passages that occur more than once in a corpus (substring deduplication).

A window is a fixed number of consecutive words of one text. Every word covered by a window
whose word sequence also starts anywhere else, in the same text or another, is removed.

The windows are compared in suffix trees, partitioned by prefix:

1. Each window has an anchor: the run of PREFIX_WORDS words inside it with the smallest hash.
   Equal windows have equal anchors at equal distances, so it is enough to index the suffixes
   that start at anchors, about one word in fourteen.
2. Anchored suffixes are split by their prefix. A prefix that occurs once has no repeated
   window and is dropped before any text moves.
3. The suffixes of the remaining prefixes are gathered, with the words on either side of the
   anchor, into groups that fit in a task's memory. Sorting a group's suffixes gives its tree:
   suffixes that share at least d words are one internal node of depth d. A window that starts
   `o` words before its anchor is repeated if another suffix under the same node of depth
   `window - o` has the same `o` words before it.
4. A prefix with more than GROUP_SUFFIXES suffixes does not fit one task. It is lengthened to
   the whole window, whose occurrences are then counted with partial aggregation.

Exact copies of a text are worked on once, so thousands of copies cost one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpay.llm.texts import KEY, attach, distinct_texts, quoted
from civicpay.llm.words import Words, grams, mix, pieces, split_words

WINDOW_WORDS = 35
PREFIX_WORDS = 8
GROUP_SUFFIXES = 20_000

Batches = Iterator[pa.RecordBatch]


def _anchor_positions(gram: np.ndarray, width: int) -> np.ndarray:
    """For each i, the position of the smallest of gram[i : i + width], the first one if tied."""
    best = np.arange(len(gram))
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        a, b = best[: len(best) - step], best[step:]
        best = np.where(gram[b] < gram[a], b, a)
        reach += step
    return best


def _anchors(words: Words, window: int, prefix: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows: prefix hash, text, position, and its windows' first and last start."""
    gram = grams(words.hashes, prefix)
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), np.maximum(counts - window + 1, 0))
    if not len(text):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, none, none
    run = np.arange(len(text)) - np.repeat(np.cumsum(np.maximum(counts - window + 1, 0)) - np.maximum(counts - window + 1, 0), np.maximum(counts - window + 1, 0))
    start = words.first[text] + run
    at = _anchor_positions(gram, window - prefix + 1)[start]
    new = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(new[1:], len(at)) - 1
    text, base = text[new], words.first[text[new]]
    return gram[at[new]], text, at[new] - base, start[new] - base, start[last] - base


def _find_anchors(window: int, prefix: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in pieces(batches):
            gram, text, at, low, high = _anchors(split_words(batch.column("text")), window, prefix)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(gram.view(np.int64)),
                    batch.column(KEY).take(pa.array(text)),
                    pa.array(at.astype(np.int32)),
                    pa.array((at - high).astype(np.int16)),
                    pa.array((at - low).astype(np.int16)),
                ],
                names=["prefix", KEY, "at", "nearest", "farthest"],
            )

    return run


def _gather(window: int, prefix: int) -> Callable[[Batches], Batches]:
    """The words around every wanted anchor, as 32-bit codes; 0 beyond the text's ends."""
    before = window - prefix

    def run(batches: Batches) -> Batches:
        for batch in pieces(batches):
            words = split_words(batch.column("text"))
            codes = (words.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
            wanted = batch.column("anchors")
            text = np.repeat(np.arange(len(wanted)), pc.list_value_length(wanted).to_numpy(zero_copy_only=False))
            anchors = wanted.flatten()
            at = anchors.field("at").to_numpy().astype(np.int64)
            for a in range(0, len(at), 50_000):
                part = slice(a, a + 50_000)
                place = (words.first[text[part]] + at[part])[:, None] + np.arange(-before, window)
                within = (place >= words.first[text[part]][:, None]) & (place < words.first[text[part] + 1][:, None])
                around = np.where(within, codes[np.clip(place, 0, len(codes) - 1)], np.uint32(0)).astype(">u4")
                offsets = np.arange(len(around) + 1, dtype=np.int32) * (4 * (before + window))
                chosen = anchors.slice(a, len(around))
                yield pa.RecordBatch.from_arrays(
                    [
                        chosen.field("prefix"),
                        batch.column(KEY).take(pa.array(text[part])),
                        chosen.field("at"),
                        chosen.field("nearest"),
                        chosen.field("farthest"),
                        pa.Array.from_buffers(pa.binary(), len(around), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(around))]),
                    ],
                    names=["prefix", KEY, "at", "nearest", "farthest", "around"],
                )

    return run


def repeated_windows(around: np.ndarray, nearest: np.ndarray, farthest: np.ndarray, window: int) -> np.ndarray:
    """Which windows of each anchored suffix also start elsewhere: bit o is set for the window
    that starts o words before the anchor. `around` holds each anchor's words, the anchor's own
    first word at column `shape[1] - window`.
    """
    before = around.shape[1] - window
    suffixes = np.ascontiguousarray(around[:, before:])
    order = np.argsort(suffixes.view(f"V{4 * window}").ravel(), kind="stable")
    differs = suffixes[order[1:]] != suffixes[order[:-1]]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), window)  # words shared with the suffix before
    around, nearest, farthest = around[order].astype(np.uint64), nearest[order], farthest[order]
    found = np.zeros(len(order), np.int64)
    left = np.zeros(len(order), np.uint64)
    for o in range(before + 1):
        if o:
            left = mix(left * np.uint64(0x9E3779B97F4A7C15) + around[:, before - o])
        rows = np.flatnonzero((nearest <= o) & (o <= farthest))
        if len(rows) < 2:
            continue
        node = np.concatenate([[0], np.cumsum(shared < window - o)]).astype(np.uint64)
        window_id = mix(node * np.uint64(0xC2B2AE3D27D4EB4F) + left)[rows]
        by_id = np.argsort(window_id, kind="stable")
        same = window_id[by_id[1:]] == window_id[by_id[:-1]]
        hit = np.zeros(len(rows), bool)
        hit[by_id[1:][same]] = True
        hit[by_id[:-1][same]] = True
        found[rows[hit]] |= np.int64(1) << np.int64(o)
    out = np.empty_like(found)
    out[order] = found
    return out


def _search_trees(window: int, group: int) -> Callable[[Batches], Batches]:
    """Build the trees of rows that arrive sorted by prefix, in groups of whole prefixes."""

    def search(rows: pa.Table) -> pa.RecordBatch:
        around = rows.column("around").combine_chunks()
        around = around.chunk(0) if isinstance(around, pa.ChunkedArray) else around
        width = len(around[0].as_py())
        start = np.frombuffer(around.buffers()[1], np.int32)[around.offset]
        codes = np.frombuffer(around.buffers()[2], np.uint8)[start : start + width * len(around)].view(">u4").reshape(len(around), -1)
        found = repeated_windows(codes, rows.column("nearest").to_numpy(), rows.column("farthest").to_numpy(), window)
        hit = pa.array(np.flatnonzero(found))
        out = pa.table({KEY: rows.column(KEY).take(hit), "at": rows.column("at").take(hit), "windows": pa.array(found[found != 0])})
        return out.combine_chunks().to_batches()

    def run(batches: Batches) -> Batches:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            if held.num_rows >= group:
                prefix = held.column("prefix").to_numpy()
                cut = int(np.searchsorted(prefix, prefix[-1]))  # the last prefix may go on
                if cut:
                    yield from search(held.slice(0, cut))
                    held = held.slice(cut)
        if held is not None and held.num_rows:
            yield from search(held)

    return run


def _whole_windows(window: int) -> Callable[[Batches], Batches]:
    """Every window of the wanted anchors, by a 128-bit fingerprint of its words."""

    def run(batches: Batches) -> Batches:
        for batch in pieces(batches):
            words = split_words(batch.column("text"))
            first, second = grams(words.hashes, window), grams(mix(words.hashes ^ np.uint64(0x5BD1E995)), window)
            for row, anchors in enumerate(batch.column("anchors").to_pylist()):
                starts = np.concatenate([np.arange(a["at"] - a["farthest"], a["at"] - a["nearest"] + 1) for a in anchors])
                place = words.first[row] + starts
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(first[place].view(np.int64)),
                        pa.array(second[place].view(np.int64)),
                        pa.array([batch.column(KEY)[row].as_py()] * len(starts), pa.binary()),
                        pa.array(starts.astype(np.int32)),
                    ],
                    names=["first", "second", KEY, "at"],
                )

    return run


def _remove(window: int) -> Callable[[Batches], Batches]:
    """Cut the covered words out of each text; what is kept stays as it was written."""

    def run(batches: Batches) -> Batches:
        for batch in pieces(batches):
            words = split_words(batch.column("text"))
            copies, wanted = batch.column("copies").to_numpy(), batch.column("found").to_pylist()
            texts, n_words, n_removed = [], np.diff(words.first), []
            for row, found in enumerate(wanted):
                n = int(n_words[row])
                text = batch.column("text")[row]
                if copies[row] > 1 and n >= window:
                    texts.append("")
                    n_removed.append(n)
                    continue
                if not found:
                    texts.append(text.as_py())
                    n_removed.append(0)
                    continue
                change = np.zeros(n + 1, np.int64)
                at = np.array([x["at"] for x in found], np.int64)
                bits = np.array([x["windows"] for x in found], np.int64)
                for o in range(window):
                    start = at[(bits >> o) & 1 == 1] - o
                    np.add.at(change, start, 1)
                    np.add.at(change, start + window, -1)
                covered = np.cumsum(change[:-1]) > 0
                data = text.as_buffer().to_pybytes()
                base = int(words.starts[words.first[row]]) - (len(data) - len(data.lstrip(b" \t\n\r\x0b\x0c")))
                edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
                kept, at_byte = [], 0
                for a, b in zip(edges[::2], edges[1::2], strict=True):
                    kept.append(data[at_byte : int(words.starts[words.first[row] + a]) - base])
                    at_byte = int(words.starts[words.first[row] + b]) - base if b < n else len(data)
                texts.append(b"".join([*kept, data[at_byte:]]).decode())
                n_removed.append(int(covered.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(KEY), pa.array(texts, pa.string()), pa.array(n_words.astype(np.int64)), pa.array(n_removed, pa.int64())],
                names=[KEY, "text", "n_words", "n_removed"],
            )

    return run


def cut_texts(
    docs: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    prefix: int = PREFIX_WORDS,
    group: int = GROUP_SUFFIXES,
) -> DataFrame:
    """What `remove_repeated_passages` leaves of each distinct text: KEY, `text`, `n_words`, `n_removed`."""
    # Every use below reads all columns of the distinct texts, so that they are shuffled once.
    distinct = distinct_texts(docs, text)
    anchors = distinct.mapInArrow(_find_anchors(window, prefix), f"prefix long, {KEY} binary, at int, nearest short, farthest short")
    shared = anchors.groupBy("prefix").agg(F.count(F.lit(1)).alias("suffixes")).where("suffixes > 1")
    wanted = anchors.join(shared, "prefix")

    def with_anchors(rows: DataFrame) -> DataFrame:
        per_text = rows.groupBy(KEY).agg(F.collect_list(F.struct("prefix", "at", "nearest", "farthest")).alias("anchors"))
        return distinct.join(per_text.hint("shuffle_hash"), KEY)

    suffixes = with_anchors(wanted.where(F.col("suffixes") <= group)).mapInArrow(
        _gather(window, prefix), f"prefix long, {KEY} binary, at int, nearest short, farthest short, around binary"
    )
    in_trees = (
        suffixes.repartition("prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(_search_trees(window, group), f"{KEY} binary, at int, windows long")
    )
    windows = with_anchors(wanted.where(F.col("suffixes") > group)).mapInArrow(_whole_windows(window), f"first long, second long, {KEY} binary, at int")
    repeated = windows.groupBy("first", "second").count().where("count > 1")
    counted = windows.join(repeated, ["first", "second"]).select(KEY, "at", F.lit(1).cast("long").alias("windows"))
    found = in_trees.unionByName(counted).groupBy(KEY).agg(F.collect_list(F.struct("at", "windows")).alias("found"))
    return distinct.join(found.hint("shuffle_hash"), KEY, "left").mapInArrow(_remove(window), f"{KEY} binary, text string, n_words long, n_removed long")


def remove_repeated_passages(
    docs: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    prefix: int = PREFIX_WORDS,
    group: int = GROUP_SUFFIXES,
) -> DataFrame:
    """Cut every repeated passage of at least `window` words out of the texts.

    Returns the rows of `docs` with what is left of each text, and `n_words` and `n_removed`
    (words before, and of them removed). All copies of a repeated passage go, the first
    included. The white space before a removed passage stays. A null text stays null with 0
    words; texts under `window` words are never cut, however often they occur. Columns of
    `docs` named `n_words` or `n_removed` are replaced. An empty table gives an empty table.

    `window` is at most 63 words more than `prefix`; `group` bounds the suffixes of a prefix
    that are compared in one tree.
    """
    cut = cut_texts(docs, text, window, prefix, group).withColumnRenamed("text", "_text_kept")
    out = attach(docs, cut, text).withColumnRenamed("_text_kept", text)
    return out.select(
        *(quoted(c) for c in docs.columns if c.lower() not in ("n_words", "n_removed")),
        F.coalesce("n_words", F.lit(0)).alias("n_words"),
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in passages of 35 words that occur more than once,
    and the SHA-256 digest of the words left, joined by one space.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    cut = cut_texts(docs).select(KEY, "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
    return attach(docs, cut).select(
        "doc_id",
        F.coalesce("n_words", F.lit(0)).alias("n_words"),
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("kept_sha256", F.sha2(F.lit(""), 256)).alias("kept_sha256"),
    )
