"""Dropping lines that recur across documents, found as log templates.

Recurring lines such as notices and headers differ in dates, names and numbers, as log messages
do, and are generalised the same way. A tree of fixed depth sorts lines by their number of words
and then by their leading words; words with a digit count as variable. Within a leaf, a word
stays in the template if enough documents have it at that place, and is a variable field
otherwise. Templates that enough unrelated documents share are dropped.

A place that has digits in every line belongs to the template like a constant word: 'Page 3 of 10'
recurs as 'Page # of #'. Lines in which more than two fifths of the words vary otherwise are
prose that begins alike, and stay. So do rows of numbers, which have no constant word.

Near copies of one document share all their lines, so a group of near copies counts as one
document, however large it is. Texts meet if several min-hashes of their word runs agree, are linked
if at least half of all their min-hashes do, and links are followed to whole groups. Only counts
are grouped, with partial aggregation, so a line that a third of all documents have is never
gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpay.llm.graph import components
from civicpay.llm.texts import KEY, attach, distinct_texts, quoted
from civicpay.llm.words import Words, grams, mix, pieces, split_words
from civicpay.sources.staging import materialize, temporary_stages

LEADING_WORDS = 3
MIN_DOCUMENTS = 10
MIN_FIXED = 0.6  # of a template's places: constant words and fields of digits
BANDS, BAND_HASHES = 12, 3  # texts meet if all min-hashes of a band are equal
MIN_ALIKE = 0.5  # of two near copies' min-hashes

VARIABLE = 0
LETTERS = 2  # this bit of a masked word tells that it has letters
_KIND = np.zeros(256, np.int64)  # digits are counted in the lower half, letters in the upper half
_KIND[ord("0") : ord("9") + 1] = 1
_KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 1 << 32

Batches = Iterator[pa.RecordBatch]


def _line_table(words: Words, leading: int) -> tuple[np.ndarray, ...]:
    """Lines that have words: text, line number, first and last word (exclusive), leaf; and the masked words."""
    kinds = np.concatenate([[0], np.cumsum(_KIND[words.data])])
    kinds = kinds[words.ends] - kinds[words.starts]
    letters = np.where(kinds >> 32, np.uint64(LETTERS), np.uint64(0))
    masked = np.where(kinds & 0xFFFFFFFF, np.uint64(VARIABLE), words.hashes & ~np.uint64(LETTERS) | letters | np.uint64(1))
    breaks = np.concatenate([[0], np.cumsum(words.data == 0x0A)])
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    line = breaks[words.starts] - breaks[words.begins[text]]
    first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(line, prepend=-1) != 0))
    last = np.append(first[1:], len(text)) if len(first) else first
    leaf = mix((last - first).astype(np.uint64))
    for i in range(leading):
        word = np.where(first + i < last, masked[np.minimum(first + i, len(masked) - 1)], np.uint64(VARIABLE)) if len(first) else leaf
        leaf = mix(leaf * np.uint64(0x9E3779B97F4A7C15) + word)
    return text[first], line[first], first, last, leaf, masked


_FACTORS = np.random.default_rng(7).integers(1, 2**63, BANDS * BAND_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def min_hashes(words: Words) -> np.ndarray:
    """A row of min-hashes of its three-word runs for each text that has words; a shorter text is one run."""
    size = np.diff(words.first)
    start, end = words.first[:-1][size > 0], words.first[1:][size > 0]
    if not len(start):
        return np.zeros((0, len(_FACTORS)), np.uint64)
    runs = np.zeros(len(words.hashes), np.uint64)
    runs[: max(0, len(runs) - 2)] = grams(words.hashes, 3)
    short = end - start < 3
    for k in (1, 2):  # runs that would go on into the next text
        runs[end[~short] - k] = runs[end[~short] - 3]
    runs[start[short]] = runs[end[short] - 1] = mix(np.add.reduceat(words.hashes, start))[short]
    return np.stack([np.minimum.reduceat(runs * factor, start) for factor in _FACTORS], axis=1)


def _find_leaves(leading: int) -> Callable[[Batches], Batches]:
    """The leaf and number of each line, the bands and a byte of each min-hash, for texts that have words."""

    def run(batches: Batches) -> Batches:
        for batch in pieces(batches):
            words = split_words(batch.column("text"))
            text, line, _, _, leaf, _ = _line_table(words, leading)
            present = np.flatnonzero(np.diff(words.first))
            edges = pa.array(np.searchsorted(text, np.append(present, len(words.first))).astype(np.int32))
            hashes = min_hashes(words)
            bands = np.zeros((len(present), BANDS), np.uint64)
            for k in range(BAND_HASHES):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + hashes[:, k::BAND_HASHES])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(KEY).take(pa.array(present)),
                    pa.ListArray.from_arrays(edges, pa.array(leaf.view(np.int64))),
                    pa.ListArray.from_arrays(edges, pa.array(line.astype(np.int32))),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(present) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64))),
                    pa.array([row.tobytes() for row in mix(hashes).astype(np.uint8)], pa.binary()),
                ],
                names=[KEY, "leaves", "lines", "bands", "sketch"],
            )

    return run


def _link(batches: Batches) -> Batches:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, len(_FACTORS)) for c in ("sketch_a", "sketch_b"))
        yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= MIN_ALIKE))


def _near_copies(texts: DataFrame) -> DataFrame:
    """`node`, `component` of every text that has near copies; `texts` has `node`, `bands` and `sketch`."""
    bands = texts.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last").select("band", "a")
    pairs = bands.join(shared, "band").where("node != a").select("a", F.col("node").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(end), F.col("sketch").alias(f"sketch_{end}")), end)
    return components(pairs.select("a", "b", "sketch_a", "sketch_b").mapInArrow(_link, "a long, b long"))


def _read_lines(leading: int) -> Callable[[Batches], Batches]:
    """The masked words of the wanted lines of each text, and whether its group may have more lines in the leaf."""

    def run(batches: Batches) -> Batches:
        for batch in pieces(batches):
            words = split_words(batch.column("text"))
            text, line, first, last, leaf, masked = _line_table(words, leading)
            wanted = batch.column("lines").to_pylist()
            chosen = np.flatnonzero(np.isin(text * (1 << 40) + line, [t * (1 << 40) + n for t, lines in enumerate(wanted) for n in lines]))
            _, of_leaf, size = np.unique(np.stack([text[chosen].astype(np.uint64), leaf[chosen]]), axis=1, return_inverse=True, return_counts=True)[:3]
            several = (size[of_leaf.ravel()] > 1) | batch.column("copied").to_numpy(zero_copy_only=False)[text[chosen]]
            tokens = [masked[first[i] : last[i]].view(np.int64) for i in chosen]
            variant = [int(mix((t.view(np.uint64) * np.arange(1, 2 * len(t), 2, dtype=np.uint64)).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]) for t in tokens]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(leaf[chosen].view(np.int64)),
                    pa.array(variant, pa.int64()),
                    pa.array(tokens, pa.list_(pa.int64())),
                    batch.column(KEY).take(pa.array(text[chosen])),
                    pa.array(line[chosen].astype(np.int32)),
                    batch.column("group").take(pa.array(text[chosen])),
                    pa.array(several),
                ],
                names=["leaf", "variant", "tokens", KEY, "line", "group", "several"],
            )

    return run


def _drop_lines(batches: Batches) -> Batches:
    for batch in batches:
        texts, dropped = [], []
        for text, lines in zip(batch.column("text").to_pylist(), batch.column("dropped").to_pylist(), strict=True):
            gone = set(lines or ())
            texts.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone) if gone else text)
            dropped.append(len(gone))
        yield pa.RecordBatch.from_arrays([batch.column(KEY), pa.array(texts, pa.string()), pa.array(dropped, pa.int64())], names=[KEY, "_text_kept", "n_dropped_lines"])


def drop_recurring_lines(docs: DataFrame, text: str = "text", leading: int = LEADING_WORDS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop every line whose template recurs in at least `min_documents` unrelated documents.

    Returns the rows of `docs` with the remaining lines of each text, and `n_dropped_lines`; a
    column of that name is replaced. Every occurrence goes, the first included, so a text of
    recurring lines only becomes empty. Blank lines stay. Copies and near copies of a text count
    as one document, and so do all lines of one text. A null text stays null with 0 lines dropped; an empty table gives an empty table.
    """
    distinct = distinct_texts(docs, text)
    with temporary_stages(docs.sparkSession):
        dropped = materialize(_recurring_lines(distinct, leading, min_documents), keep=True)
    kept = distinct.join(dropped.hint("shuffle_hash"), KEY, "left").mapInArrow(_drop_lines, f"{KEY} binary, _text_kept string, n_dropped_lines long")
    out = attach(docs, kept, text).withColumnRenamed("_text_kept", text)
    own = [quoted(c) for c in docs.columns if c.lower() != "n_dropped_lines"]
    return out.select(*own, F.coalesce("n_dropped_lines", F.lit(0)).alias("n_dropped_lines"))


def _recurring_lines(distinct: DataFrame, leading: int, min_documents: int) -> DataFrame:
    """The numbers of the lines that each text loses, as `dropped`, for texts that lose any."""
    found = f"{KEY} binary, leaves array<long>, lines array<int>, bands array<long>, sketch binary"
    texts = materialize(distinct.mapInArrow(_find_leaves(leading), found).withColumn("node", F.xxhash64(KEY)))
    grouped = texts.join(_near_copies(texts), "node", "left").select(KEY, F.coalesce("component", "node").alias("group"), F.col("component").isNotNull().alias("copied"), "leaves", "lines")
    lines = grouped.select(KEY, "group", "copied", F.explode(F.arrays_zip("leaves", "lines")).alias("at")).select(KEY, "group", "copied", F.col("at.leaves").alias("leaf"), F.col("at.lines").alias("line"))
    per_leaf = lines.groupBy("leaf", "group").agg(F.lit(1).alias("one")).groupBy("leaf").count()
    leaves = materialize(per_leaf.where(F.col("count") >= min_documents).select("leaf"))
    wanted = lines.join(leaves, "leaf").groupBy(KEY, "group", "copied").agg(F.collect_list("line").alias("lines"))
    read = materialize(
        distinct.join(wanted.hint("shuffle_hash"), KEY).mapInArrow(
            _read_lines(leading), f"leaf long, variant long, tokens array<long>, {KEY} binary, line int, group long, several boolean"
        )
    )

    # Lines alike in all but variable words are one variant of their leaf, however many there are.
    per_group = materialize(read.groupBy("leaf", "variant", "group").agg(F.max("tokens").alias("tokens"), F.max("several").alias("several")))
    variants = per_group.groupBy("leaf", "variant").agg(F.max("tokens").alias("tokens"), F.count_if(~F.col("several")).alias("having"))
    # The leading words are the same in a whole leaf, and digits stay digits: only the other words are looked up.
    open_word = (F.col("place") >= leading) & (F.col("word") != VARIABLE)
    words = variants.select("leaf", "variant", "having", F.posexplode("tokens").alias("place", "word")).where(open_word)

    # A group with several variants in a leaf counts once for each word at a place.
    once = per_group.where("several").select("leaf", "group", F.posexplode("tokens").alias("place", "word")).where(open_word).distinct().withColumn("having", F.lit(1).cast("long"))
    counted = words.select("leaf", "place", "word", "having").union(once.select("leaf", "place", "word", "having"))
    constant = counted.groupBy("leaf", "place", "word").agg(F.sum("having").alias("having")).where(F.col("having") >= min_documents)
    kept = words.drop("having").join(constant.drop("having"), ["leaf", "place", "word"])
    found = kept.groupBy("leaf", "variant").agg(
        F.sum(F.xxhash64("place", "word").cast("decimal(20,0)")).alias("words"),
        F.count(F.lit(1)).alias("n_words"),
        F.max(F.col("word").bitwiseAND(LETTERS) != 0).alias("letters"),
    )
    digits = F.transform("tokens", lambda word: word == VARIABLE)
    given = F.size(F.filter("tokens", lambda word, place: (place < leading) | (word == VARIABLE)))  # constant without a look
    named = F.exists(F.slice("tokens", 1, leading), lambda word: word.bitwiseAND(LETTERS) != 0) | F.coalesce("letters", F.lit(False))
    fixed = given + F.coalesce("n_words", F.lit(0))
    templates = materialize(
        variants.join(found, ["leaf", "variant"], "left")
        .where((fixed / F.size("tokens") >= MIN_FIXED) & (named | ((fixed == F.size("tokens")) & ~F.exists(digits, lambda digit: digit))))
        .select("leaf", "variant", F.struct(F.xxhash64(digits).alias("digits"), F.coalesce("words", F.lit(0).cast("decimal(30,0)")).alias("words")).alias("template"))
    )
    recurring = (
        per_group.select("leaf", "variant", "group")
        .join(templates, ["leaf", "variant"])
        .select("leaf", "template", "group")
        .distinct()
        .groupBy("leaf", "template")
        .count()
        .where(F.col("count") >= min_documents)
        .select("leaf", "template")
    )
    chosen = templates.join(recurring, ["leaf", "template"]).select("leaf", "variant")
    # The lines of a frequent variant are many rows with one key, which adaptive execution splits here.
    return read.select(KEY, "line", "leaf", "variant").join(chosen, ["leaf", "variant"]).groupBy(KEY).agg(F.collect_list("line").alias("dropped"))


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(docs)
