"""Near-duplicate documents: an exact join of shingle sets under the Jaccard distance.

The Jaccard distance of two sets, 1 - common / all shingles, is a metric, so distances to a
pivot document bound the distance of two others. Unrelated documents all lie at nearly the same
distance, close to 1, from any pivot; pivots can only tell related documents apart. The join
therefore has two parts:

1. Neighbourhoods. The shingle space is cut into parts by hash. Sets that differ in at most H
   shingles agree in all but H parts, so with more than H parts, two sets that are to be linked
   agree in a whole part (SPARE_PARTS more parts than that leave room for parts where both are
   empty). Documents with an equal part form a neighbourhood; no link is missed and documents
   that merely share common phrases do not meet.
2. Pivots. Each neighbourhood has a pivot. The distance of every member to its pivot is
   computed, and members close enough are linked. This joins thousands of near copies with as
   many comparisons. Only where a neighbourhood still holds separate components are documents
   of different components compared, and of those only pairs whose distances to the pivot
   differ by no more than the allowed distance (the triangle inequality). A large
   neighbourhood is cut into blocks of members; any two blocks meet in some task. Of the pairs
   that distances and sketches leave, it returns each member's nearest; once those are compared
   and linked, most others are within one component. Where a member had more, it returns more in
   the next round, until all that are left have been compared.

Before two texts are brought together, their parity sketches are: bit i tells whether an odd
number of shingles hash to i, so two sketches never differ in more bits than their sets in
shingles. Pairs whose sketches differ too much are dropped without loss.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpay.llm.graph import components
from civicpay.llm.texts import quoted
from civicpay.llm.words import Words, grams, mix, pieces, split_words
from civicpay.sources.staging import materialize, temporary_stages

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
SPARE_PARTS = 3  # and `_spare_percent` of the parts
SCREEN_BYTES = 128  # of a sketch that go with each place of a member
BLOCK_MEMBERS = 4096  # of a neighbourhood that one step compares with as many others

PARTNERS_GROWTH = 64  # how many more partners a member may have in the next round

Batches = Iterator[pa.RecordBatch]


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a shorter text is one shingle."""
    all_grams = grams(words.hashes, size)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(all_grams[a : b - size + 1]))
        else:
            sets.append(grams(words.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return sets


def _size_classes(percent: int, largest: int) -> np.ndarray:
    """Lower bounds of size classes; sets similar enough are in the same or the next class.

    They go on to the end of the class after that of `largest`, and do not depend on it otherwise.
    """
    bounds = [1]
    while len(bounds) < 2 or bounds[-2] <= largest:
        bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 100 // percent)))
    return np.array(bounds, np.int64)


def _spare_percent(percent: int) -> int:
    """How many more parts, in hundredths, so that few sets have more empty parts than spare ones.

    Empty parts of a set that has too many must count as equal, which brings unrelated sets together.
    """
    parts_per_shingle = 2 * (100 - percent) / (100 + percent) / (percent / 100) ** 2  # of the smallest set of a class
    for spare in range(100):
        empty = math.exp(-1 / (parts_per_shingle * (1 + spare / 100))) if percent < 100 else 0
        if spare / 100 >= 1.5 * (1 + spare / 100) * empty + 0.02:
            return spare
    return 100


def part_hashes(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set number, hash of one part) for every part of every set, in its own size class and the next."""
    sizes = np.array([len(s) for s in sets], np.int64)
    if not sizes.sum():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    bounds = _size_classes(percent, int(sizes.max()))
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    scrambled = mix(values ^ np.uint64(0x165667B19E3779F9))
    owners, hashes = [], []
    for step in (0, 1):
        size_class = np.searchsorted(bounds, sizes, side="right") - 1 + step
        most = bounds[np.minimum(size_class + 1, len(bounds) - 1)] - 1
        needed = (100 - percent) * 2 * most // (100 + percent) + 1
        spare = SPARE_PARTS + needed * _spare_percent(percent) // 100
        parts = needed + spare
        part = ((values >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)
        starts = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(part.astype(np.int64), prepend=-1) != 0))
        who, which = owner[starts], part[starts]
        content = np.add.reduceat(scrambled, starts)
        empty = parts - np.bincount(who, minlength=len(sets))
        for s in np.flatnonzero((empty > spare) & (sizes > 0)):  # too many empty parts: they count as well
            missing = np.setdiff1d(np.arange(parts[s], dtype=np.uint64), which[who == s])
            who, which = np.append(who, np.full(len(missing), s)), np.append(which, missing)
            content = np.append(content, np.zeros(len(missing), np.uint64))
        place = size_class[who].astype(np.uint64) * np.uint64(1 << 32) + which
        owners.append(who)
        hashes.append(mix(content ^ mix(place + np.uint64(1))))
    return np.concatenate(owners), np.concatenate(hashes)


def _parts(size: int, percent: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in pieces(batches):
            owner, part = part_hashes(shingle_sets(split_words(batch.column("text"), lower=True), size), percent)
            yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), batch.column("node").take(pa.array(owner))], names=["part", "node"])

    return run


def _neighbourhoods(batches: Batches) -> Batches:
    """Rows of parts that several nodes have, with the first node as pivot; input sorted by part and node."""
    last_part, last_node, pivot, told = None, None, None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        part, node = batch.column("part").to_numpy(), batch.column("node").to_numpy()
        if last_part is not None:  # the row before may belong to this batch's first part
            part, node = np.append(last_part, part), np.append(last_node, node)
        new = np.diff(part, prepend=~part[0]) != 0
        start = np.maximum.accumulate(np.where(new, np.arange(len(part)), 0))
        pivots = node[start]
        if last_part is not None:
            pivots[start == 0] = pivot
        shared = ~new
        shared[:-1] |= ~new[1:]
        if last_part is not None:
            shared[0] = not told and len(part) > 1 and not new[1]
        rows = np.flatnonzero(shared)
        yield pa.RecordBatch.from_arrays([pa.array(part[rows]), pa.array(node[rows]), pa.array(pivots[rows])], names=["part", "node", "pivot"])
        told = bool(shared[-1]) or (last_part is not None and len(part) == 1 and told)
        last_part, last_node, pivot = part[-1], node[-1], pivots[-1]


def _sketch(shingles: np.ndarray) -> bytes:
    """Parity of the shingles that hash to each bit, with one bit per shingle at least; small sets have more."""
    bits = max(8 * SCREEN_BYTES, 1 << int(len(shingles) - 1).bit_length())
    place = (mix(shingles ^ np.uint64(0x27D4EB2F165667C5)) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=bits) & 1).astype(np.uint8), bitorder="little").tobytes()


def _fold(sketch: bytes, length: int) -> bytes:
    """The sketch of `length` bytes, or of its own length if that is less, of the same set."""
    if len(sketch) <= length:
        return sketch
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint8).reshape(-1, length)).tobytes()


def _describe(size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in pieces(batches):
            sets = shingle_sets(split_words(batch.column("text"), lower=True), size)
            sketches = [_sketch(s) for s in sets]
            folded = [_fold(s, SCREEN_BYTES) for s in sketches]
            added = [pa.array([len(s) for s in sets], pa.int64()), pa.array(sketches, pa.binary()), pa.array(folded, pa.binary())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "text", "places")), *added], names=["node", "text", "places", "shingles", "sketch", "screen"])

    return run


def sketches_allow(n_a: int, a: bytes, n_b: int, b: bytes, percent: int) -> bool:
    """False only if two sets of these sizes and sketches cannot be similar enough."""
    x, y, bits = int.from_bytes(a, "little"), int.from_bytes(b, "little"), 8 * min(len(a), len(b))
    for _ in range(8 * max(len(a), len(b)) // bits - 1):  # fold the longer one
        longer = x if len(a) > len(b) else y
        longer = (longer & ((1 << bits) - 1)) ^ (longer >> bits)
        x, y = (longer, y) if len(a) > len(b) else (x, longer)
    return (x ^ y).bit_count() * (100 + percent) <= (100 - percent) * (n_a + n_b)


def _screen(percent: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("n_a", "sketch_a", "n_b", "sketch_b")]
            may = pa.array([sketches_allow(*row, percent) for row in zip(*columns, strict=True)], pa.bool_())
            yield batch.select(["a", "b"]).filter(may)

    return run


def block_pairs(members: dict[str, np.ndarray], percent: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of nodes of different components, one from each of two blocks, that may be similar.

    `members` has the rows of both blocks; `low`, `high` and `block` tell the blocks apart. A member of
    the first block has its `most` nearest partners by sketch; the third array marks pairs of those
    that had more.
    """
    left, right = (np.flatnonzero(members["block"] == members[end][0]) for end in ("low", "high"))
    same_block = members["low"][0] == members["high"][0]
    width = min(map(len, members["screen"]))
    sketch = np.frombuffer(b"".join(_fold(s, width) for s in members["screen"]), np.uint64).reshape(-1, width // 8)
    node, component, distance, size = (members[c] for c in ("node", "component", "distance", "shingles"))
    pivot = node == members["pivot"]
    for rows in np.split(left, range(256, len(left), 256)):
        differing = np.zeros((len(rows), len(right)), np.int64)
        for word in sketch.T:
            differing += np.bitwise_count(word[rows, None] ^ word[right])
        may = differing * (100 + percent) <= (100 - percent) * (size[rows, None] + size[right])
        may &= component[rows, None] != component[right]
        may &= ~(pivot[rows, None] | pivot[right])  # compared with the pivot before
        # The distance to a pivot is unknown, and excludes nothing, where the sketches ruled it out.
        may &= ~(np.abs(distance[rows, None] - distance[right]) > (100 - percent) / 100 + 1e-9)
        if same_block:
            may &= rows[:, None] < right
        crowded = may.sum(axis=1) > most
        if crowded.any():
            ranked = np.where(may[crowded], differing[crowded], np.iinfo(np.int64).max)
            nearest = np.zeros(ranked.shape, bool)
            np.put_along_axis(nearest, np.argpartition(ranked, most - 1, axis=1)[:, :most], True, axis=1)
            may[crowded] = nearest
        x, y = np.nonzero(may)
        more = crowded[x]
        x, y = node[rows[x]], node[right[y]]
        yield np.minimum(x, y), np.maximum(x, y), more


def _meet(percent: int, most: int) -> Callable[[Batches], Batches]:
    """`block_pairs` of each two blocks; input sorted by part, low and high."""

    def batch_of(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["part", "a", "b", "crowded"])

    def compare(table: pa.Table, edges: list[int]) -> Batches:
        columns = {c: table[c].to_numpy() for c in table.column_names if c != "screen"}
        columns["screen"] = np.array([*table["screen"].to_pylist(), None], object)[:-1]
        found, pairs = [], 0
        for begin, end in zip(edges, edges[1:], strict=False):
            if end - begin < 2:
                continue
            for a, b, crowded in block_pairs({c: v[begin:end] for c, v in columns.items()}, percent, most):
                found.append((np.full(len(a), columns["part"][begin]), a, b, crowded))
                pairs += len(a)
                if pairs > 100_000:
                    yield batch_of(found)
                    found, pairs = [], 0
        if pairs:
            yield batch_of(found)

    def run(batches: Batches) -> Batches:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            new = np.zeros(len(table) - 1, bool)
            for key in ("part", "low", "high"):
                new |= np.diff(table[key].to_numpy()) != 0
            edges = [0, *(np.flatnonzero(new) + 1).tolist()]
            yield from compare(table, edges)
            held = table.slice(edges[-1])  # the next batch may go on with these blocks
        if held is not None:
            yield from compare(held, [0, len(held)])

    return run


def _compare(size: int) -> Callable[[Batches], Batches]:
    """Common and all shingles of each pair of texts."""

    def run(batches: Batches) -> Batches:
        for batch in pieces(batches, "text_a"):
            first = shingle_sets(split_words(batch.column("text_a"), lower=True), size)
            second = shingle_sets(split_words(batch.column("text_b"), lower=True), size)
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(first, second, strict=True)], np.int64)
            union = np.array([len(x) + len(y) for x, y in zip(first, second, strict=True)], np.int64) - common
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(common), pa.array(union)], names=["a", "b", "common", "union"])

    return run


def _text_node(text: Column) -> Column:
    """A text's 64-bit identity; texts that differ in case only are linked like near copies."""
    return F.xxhash64(text)


def near_duplicate_links(texts: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Links `a`, `b` between the nodes of similar texts, enough to connect all that any chain
    of links connects. `texts` has one row per `node` with its `text`.
    """
    parts = texts.mapInArrow(_parts(size, percent), "part long, node long")
    shared = parts.repartition("part").sortWithinPartitions("part", "node").mapInArrow(_neighbourhoods, "part long, node long, pivot long")
    per_node = shared.groupBy("node").agg(F.collect_list(F.struct("part", "pivot")).alias("places"))
    described = "node long, text string, places array<struct<part: long, pivot: long>>, shingles long, sketch binary, screen binary"
    members = materialize(texts.join(per_node.hint("shuffle_hash"), "node").select("node", "text", "places").mapInArrow(_describe(size), described))
    places = members.select("node", F.explode("places").alias("place")).select("node", "place.*")

    def compare(pairs: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            own = members.select(F.col("node").alias(end), F.col("shingles").alias(f"n_{end}"), F.col("sketch").alias(f"sketch_{end}"))
            pairs = pairs.join(own, end)
        pairs = materialize(pairs.mapInArrow(_screen(percent), "a long, b long"))
        with_a = pairs.join(members.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        with_b = with_a.join(members.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        return materialize(with_b.select("a", "b", "text_a", "text_b").mapInArrow(_compare(size), "a long, b long, common long, union long"))

    similar = F.expr(f"100 * common >= {percent} * union")
    to_pivots = compare(places.where("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct())
    found = to_pivots.where(similar).select("a", "b")
    distance = to_pivots.select(F.col("a").alias("node"), F.col("b").alias("pivot"), (1 - F.col("common") / F.col("union")).alias("distance"))
    most = 1
    while True:
        met = materialize(_meetings(places, found, distance, members).mapInArrow(_meet(percent, most), "part long, a long, b long, crowded boolean"))
        found = found.union(compare(met.select("a", "b").distinct()).where(similar).select("a", "b"))
        crowded = met.where("crowded").select("part").distinct()
        if crowded.isEmpty():
            return found
        places, most = materialize(places.join(crowded, "part", "left_semi")), most * PARTNERS_GROWTH


def _meetings(places: DataFrame, found: DataFrame, distance: DataFrame, members: DataFrame) -> DataFrame:
    """The members of every two blocks of the neighbourhoods that still hold several components."""
    placed = places.join(components(found), "node", "left").withColumn("component", F.coalesce("component", "node"))
    divided = (
        placed.groupBy("part")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count(F.lit(1)).alias("members"))
        .where("least < most")
        .select("part", F.ceil(F.col("members") / BLOCK_MEMBERS).alias("blocks"))
    )
    open_places = (
        placed.join(divided, "part")
        .join(distance, ["node", "pivot"], "left")
        .withColumn("distance", F.when(F.col("node") == F.col("pivot"), 0.0).otherwise(F.coalesce("distance", F.lit(float("nan")))))
        .join(members.select("node", "shingles", "screen"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("part", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "pivot", "component", "distance", "shingles", "screen")
    )
    blocks = ["part", "low", "high"]
    return open_places.repartition(*blocks).sortWithinPartitions(*blocks)


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Group documents that are connected by near-duplicate links.

    Words are compared without regard to upper and lower case A to Z. A document's set holds its
    distinct runs of `size` words; a shorter text is one run. Two documents are linked when
    their common shingles are at least `percent` hundredths of all their shingles.

    Returns the rows of `docs` with `n_shingles` and `component_id`, the smallest `doc_id`
    reachable by links; columns of those names are replaced. A null text or one without words
    has no shingles, is linked with nothing and keeps its own id. Rows with a null id get the
    smallest id of their component, null if it has none. An empty table gives an empty table.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        table = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.array([len(s) for piece in pieces(iter([table])) for s in shingle_sets(split_words(piece.column("text"), lower=True), size)], pa.int64())

    own = [quoted(c) for c in docs.columns if c.lower() not in ("n_shingles", "component_id")]
    word = quoted(text).rlike(r"[^\x20\x09-\x0D]")
    texts = docs.where(word).select(_text_node(quoted(text)).alias("node"), quoted(text).alias("text")).groupBy("node").agg(F.max("text").alias("text"))
    nodes = docs.where(word).select(_text_node(quoted(text)).alias("node"), quoted(doc_id).alias("id"))
    with temporary_stages(docs.sparkSession):
        regions = components(near_duplicate_links(texts, size, percent))
        least = nodes.groupBy("node").agg(F.min("id").alias("id")).join(regions, "node", "left").withColumn("component", F.coalesce("component", "node"))
        least = materialize(least, keep=True)
    smallest = least.groupBy("component").agg(F.min("id").alias("_text_component"))
    by_node = least.join(smallest, "component").select(F.col("node").alias("_text_node"), "_text_component")
    return (
        docs.select(*own, F.coalesce(count(quoted(text)), F.lit(0)).alias("n_shingles"), F.when(word, _text_node(quoted(text))).alias("_text_node"))
        .join(by_node, "_text_node", "left")
        .withColumn("component_id", F.when(F.col("_text_node").isNull(), quoted(doc_id)).otherwise(F.col("_text_component")))
        .drop("_text_node", "_text_component")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles, directly or in a chain."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, size=4, percent=85).select("doc_id", "n_shingles", "component_id")
