"""Packing tokenized documents into fixed-length training sequences with a set source mixture.

Every source is a queue of documents. Sequences are filled by deficit round-robin: each new
sequence credits every source with its share of the tokens, the source that is owed most gives
the rest of its first document as far as there is room, and what is still owed, or was given too
much, is carried to the next sequence.

To run in parallel, the queues are dealt at random into blocks of about BLOCK_TOKENS tokens, each
with its part of every source, and a block is packed by one task. A block starts with the
deficits that all blocks before it have left, which follow from token counts per block and
source; so no block waits for another.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections import deque
from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpay.llm.texts import quoted
from civicpay.llm.words import pieces
from civicpay.sources.staging import materialize

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
BLOCK_TOKENS = 4_000_000
CACHED_WORDS = 600_000
GROUPED_WORDS = 500

# Words in Latin letters up to U+017F, digits and signs, but without "<", with which special tokens begin. They are
# in composed form already, and lower-casing them does not depend on the letters around.
_LATIN = re.compile(rb"(?:[!-;=-~]|\xc2[\xa1-\xbf]|[\xc3-\xc5][\x80-\xbf])+")
_LOWER_CASING = ({"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"})

Batches = Iterator[pa.RecordBatch]

# Words already encoded, by tokenizer; a Python worker keeps them from one task to the next. The second
# dictionary has those of some time before; words that are met again return to the first.
_known: dict[str, tuple[dict[bytes, bytes], dict[bytes, bytes]]] = {}


def _encode_words(encoder: Tokenizer, words: list[bytes]) -> Iterator[bytes]:
    """Each word's token ids. Words are encoded as texts of GROUPED_WORDS, since each text costs more than
    a word's encoding, and tokens are told apart by where they start.
    """
    groups = [[w.decode() for w in words[i : i + GROUPED_WORDS]] for i in range(0, len(words), GROUPED_WORDS)]
    for group, found in zip(groups, encoder.encode_batch([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
        ids = np.array(found.ids, "<u4").tobytes()
        starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
        next_words = np.cumsum([len(word) + 1 for word in group])
        start = 0
        for stop in (4 * np.searchsorted(starts, next_words)).tolist():
            yield ids[start:stop]
            start = stop


@functools.lru_cache(1)
def _encoder(tokenizer: str) -> Tokenizer:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer)


@functools.lru_cache(1)
def _lower_case_encoder(tokenizer: str) -> Tokenizer | None:
    """The tokenizer for _LATIN words that are in lower case already, without the cost of its normalizer;
    None if that does more to such words than to lower-case them.
    """
    parts = json.loads(tokenizer)
    steps = (parts.get("normalizer") or {}).get("normalizers", [])
    if {"type": "Lowercase"} not in steps or any(step not in _LOWER_CASING for step in steps):
        return None
    if parts.get("post_processor") or not all(token["content"].startswith("<") for token in parts.get("added_tokens", [])):
        return None
    whole = _encoder(tokenizer)
    encoder = type(whole)(whole.model)
    encoder.pre_tokenizer = whole.pre_tokenizer
    return encoder


def _encode_new(tokenizer: str, words: set[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Words with their token ids."""
    encoder = _lower_case_encoder(tokenizer)
    latin = [word for word in words if _LATIN.fullmatch(word)] if encoder else []
    if encoder:
        yield from zip(latin, _encode_words(encoder, [word.decode().lower().encode() for word in latin]), strict=True)
    others = list(words.difference(latin))
    yield from zip(others, _encode_words(_encoder(tokenizer), others), strict=True)


def _tokenize(tokenizer: str, end: int) -> Callable[[Batches], Batches]:
    """Token ids of whole texts with `end` appended. The tokenizer drops white space, so words
    are encoded on their own and remembered, about CACHED_WORDS of them.
    """

    def run(batches: Batches) -> Batches:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from civicpay.llm import packing

        known, before = packing._known.get(tokenizer, ({}, {}))
        last = np.array([end], "<u4").tobytes()
        for batch in pieces(batches):
            texts = [(t or "").encode().split() for t in batch.column("text").to_pylist()]
            if len(known) > CACHED_WORDS // 2:
                known, before = {}, known
            packing._known[tokenizer] = known, before
            missing = set().union(*texts).difference(known)
            again = missing & before.keys()
            known.update((word, before[word]) for word in again)
            known.update(_encode_new(tokenizer, missing - again))
            ids = [b"".join([*map(known.__getitem__, words), last]) for words in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([_narrow(x) for x in ids], pa.binary())],
                names=["doc_id", "source", "doc_tokens", "ids"],
            )

    return run


def _narrow(ids: bytes) -> bytes:
    """Two bytes an id where all ids fit, else four; the first byte says which."""
    wide = np.frombuffer(ids, "<u4")
    return b"\x02" + wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else b"\x04" + ids


def _wide(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, "<u2" if ids[0] == 2 else "<u4", offset=1).astype("<u4")


def fill_sequences(lengths: dict, shares: dict, owed: dict, size: int) -> Iterator[tuple]:
    """Deal the documents of each source into sequences of `size` tokens.

    `lengths` has each source's document lengths in order, `shares` its part of the tokens and
    `owed` the tokens it is owed at the start. Yields source, document, start, length, sequence
    and offset; all documents are used up, and only the last sequence may not be full.
    """
    queues = {s: deque(enumerate(n)) for s, n in lengths.items() if len(n)}
    deficit = {s: float(owed.get(s, 0)) for s in queues}
    start = dict.fromkeys(queues, 0)
    sequence = 0
    while queues:
        for s in queues:
            deficit[s] += shares[s] * size
        offset = 0
        while offset < size and queues:
            s = max(queues, key=deficit.__getitem__)
            document, tokens = queues[s][0]
            length = min(tokens - start[s], size - offset)
            yield s, document, start[s], length, sequence, offset
            offset += length
            deficit[s] -= length
            start[s] += length
            if start[s] == tokens:
                queues[s].popleft()
                start[s] = 0
                if not queues[s]:
                    del queues[s]
        sequence += 1


def _pack_block(size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def pack(documents: pa.Table, credits: pa.Table) -> pa.Table:
        shares = dict(zip(credits["credited"].to_pylist(), credits["credit_share"].to_pylist(), strict=True))
        owed = dict(zip(credits["credited"].to_pylist(), credits["owed"].to_pylist(), strict=True))
        rows: dict = {}
        for row, source in enumerate(documents["source"].to_pylist()):
            rows.setdefault(source, []).append(row)
        tokens = documents["doc_tokens"].to_numpy()
        dealt = list(fill_sequences({s: tokens[r] for s, r in rows.items()}, shares, owed, size))
        row = np.array([rows[s][d] for s, d, *_ in dealt], np.int64)
        start, length, sequence, offset = (np.array([int(x[k]) for x in dealt], np.int64) for k in (2, 3, 4, 5))
        block = int(documents["block"][0].as_py()) if len(documents) else 0
        ids = [b""] * len(dealt)
        column = documents["ids"]
        held, at = None, -1
        for k in np.argsort(row, kind="stable"):
            if row[k] != at:
                held, at = _wide(column[int(row[k])].as_py()), row[k]
            ids[k] = held[start[k] : start[k] + length[k]].tobytes()
        return pa.table(
            {
                "doc_id": documents["doc_id"].take(pa.array(row)),
                "source": documents["source"].take(pa.array(row)),
                "start": start,
                "length": length,
                "doc_tokens": tokens[row],
                "sequence_id": (block << 32) + sequence,
                "offset": offset,
                "ids": pa.array(ids, pa.binary()),
            }
        )

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    shares: dict[str, float] | None = None,
    end: int = 1,
    size: int = SEQUENCE_TOKENS,
    block: int = BLOCK_TOKENS,
) -> DataFrame:
    """Pack the `text` of all documents into sequences of at most `size` tokens.

    `docs` has columns doc_id, source and text; others are ignored. `tokenizer_file` is a
    tokenizer file of the `tokenizers` library whose tokenizer drops white space. `end` follows
    every document. `shares` gives sources their part of each sequence, by default their part of
    all tokens; a source that it leaves out shares what is left over. Sources that run out leave
    their part to the others.

    Returns one row per piece of a document: doc_id, source, start (its document's tokens before
    it), length, doc_tokens, sequence_id, offset (tokens before it in the sequence) and ids
    (unsigned little-endian 32-bit token ids). Each token is in exactly one piece. Only the last
    sequence of a block is not full. A null text is an empty document: just `end`. Null sources
    are a source of their own; repeated rows are packed each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    plain = docs.select(quoted("doc_id"), F.coalesce(quoted("source").cast("string"), F.lit("")).alias("source"), quoted("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    encoded = plain.mapInArrow(_tokenize(tokenizer, end), f"doc_id {kind}, source string, doc_tokens long, ids binary")
    encoded = materialize(encoded.withColumn("row", F.monotonically_increasing_id()))
    total = encoded.agg(F.sum("doc_tokens")).first()[0] or 0

    # A document's place in its source's queue is random; a queue with a small share for its
    # size is spread over more blocks, one with a large share over the first ones.
    place = (F.pmod(F.xxhash64("row"), F.lit(1 << 40)) / float(1 << 40)) * total
    part = F.lit(None).cast("double")
    if shares:
        counts = encoded.where(F.col("source").isin(list(shares))).groupBy("source").agg(F.sum("doc_tokens"))
        tokens = dict(map(tuple, counts.collect()))  # one row for each source named by the caller
        named = sum(tokens.values())
        left = max(1 - sum(shares[s] for s in tokens), 1e-6)
        stretch = F.lit((total - named) / total / left if total else 1.0)
        for s, n in tokens.items():
            stretch = F.when(F.col("source") == s, F.lit(n / total / max(shares[s], 1e-6))).otherwise(stretch)
            part = F.when(F.col("source") == s, F.lit(float(shares[s]))).otherwise(part)
        place = place * stretch
    dealt = encoded.withColumn("block", (place / block).cast("long"))

    counts = dealt.groupBy("block", "source").agg(F.sum("doc_tokens").alias("tokens"))
    whole = encoded.groupBy("source").agg((F.sum("doc_tokens") / float(total or 1)).alias("natural"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("tokens").alias("in_block")).withColumn("all_before", F.coalesce(F.sum("in_block").over(before), F.lit(0)))
    own_before = F.coalesce(F.sum("tokens").over(before.partitionBy("source")), F.lit(0))
    credits = (
        counts.withColumn("own_before", own_before)
        .join(blocks, "block")
        .join(whole, "source")
        .withColumn("share", F.coalesce(part, F.col("natural")))
        .select(
            F.col("block").alias("credit_block"),
            F.col("source").alias("credited"),
            F.col("share").alias("credit_share"),
            (F.col("share") * F.col("all_before") - F.col("own_before")).alias("owed"),
        )
    )
    out = f"doc_id {kind}, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return (
        dealt.select("doc_id", "source", "doc_tokens", "ids", "block").groupBy("block").cogroup(credits.groupBy("credit_block")).applyInArrow(_pack_block(size), out)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with its ids' checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
