"""Text quality by the votes of the most similar labelled texts.

A text is described by its terms: runs of three character kinds (letters, digits, sorts of
punctuation), which tell prose from debris in any alphabet, and words that repeat the one before.
Singular vectors of the labelled texts' terms span a latent space of a few dimensions, in which
every text is compared with every labelled one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpay.llm.texts import quoted
from civicpay.llm.words import pieces, split_words

SAMPLE = 4000  # labelled texts that vote, drawn by hash
LATENT = 32
NEIGHBOURS = 7
BLOCK = 512  # texts compared with the labelled ones at a time
LEAST_SIMILARITY = 1e-6

# Kinds of characters; whatever is not listed, and every byte above ASCII, counts as a small letter.
KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\v\f\r", ".", ",;:", "!?", "#*$%&<>@^~=+", "|/\\_-", "()[]{}\"'`"]
_KIND = np.zeros(256, np.int32)
for _number, _characters in enumerate(KINDS, 1):
    _KIND[list(_characters.encode())] = _number
RUNS = (len(KINDS) + 1) ** 3
TERMS = RUNS + 2  # words unlike and like the word before come last

Batches = Iterator[pa.RecordBatch]


def term_weights(texts: pa.Array) -> np.ndarray:
    """Unit vectors of the square roots of each text's term shares; zero for a text without words."""
    words = split_words(texts)
    n, sizes = len(texts), np.diff(words.begins)
    counts = np.zeros((n, TERMS), np.float32)
    if not len(words.data):
        return counts
    kind, step = _KIND[words.data], len(KINDS) + 1
    run = (kind[:-2] * step + kind[1:-1]) * step + kind[2:]
    place = np.repeat(np.arange(n) * RUNS, sizes)
    inside = place[:-2] == place[2:]
    counts[:, :RUNS] = np.bincount((place[:-2] + run)[inside], minlength=n * RUNS).reshape(n, RUNS)
    text = np.repeat(np.arange(n), np.diff(words.first))
    like = np.zeros(len(text), bool)
    like[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    # A word weighs as much as five characters, about its length.
    counts[:, RUNS] = 5 * np.bincount(text[~like], minlength=n)
    counts[:, RUNS + 1] = 5 * np.bincount(text[like], minlength=n)
    counts[np.diff(words.first) == 0] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


@dataclass
class Voters:
    """Latent directions, and the labelled texts' unit vectors and labels."""

    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, weights: np.ndarray) -> np.ndarray:
        vectors = weights @ self.directions
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def scores(self, weights: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """The share of label 1 among each text's nearest labelled texts, weighted by cosine."""
        k = min(neighbours, len(self.labels))
        found = []
        for begin in range(0, len(weights), BLOCK):
            cosines = self.latent(weights[begin : begin + BLOCK]) @ self.vectors.T
            nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            votes = np.take_along_axis(cosines, nearest, axis=1).clip(0)
            total = votes.sum(axis=1)
            share = (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, LEAST_SIMILARITY)
            found.append(np.where(total > LEAST_SIMILARITY, share, self.labels.mean()))
        return np.concatenate(found).clip(0, 1) if found else np.zeros(0)


def _weigh(batches: Batches) -> Batches:
    for batch in pieces(batches):
        weights = term_weights(batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in weights], pa.binary()), batch.column(1), batch.column(2)], names=["terms", "label", "draw"])


def fit_voters(labelled: DataFrame, text: str = "text", label: str = "label", sample: int = SAMPLE) -> Voters | None:
    """Learn from at most `sample` labelled texts (label 0 or 1), drawn by hash; None without any.

    Rows with a null text or label are left out. The sample's terms, a few kilobytes a text, are all
    that reaches the driver.
    """
    rows = labelled.where(quoted(text).isNotNull() & quoted(label).isNotNull())
    rows = rows.select(quoted(text).alias("text"), quoted(label).cast("double").alias("label"), F.xxhash64(quoted(text)).alias("draw"))
    drawn = rows.mapInArrow(_weigh, "terms binary, label double, draw long").orderBy("draw", "label").limit(sample).collect()
    if not drawn:
        return None
    weights = np.array([np.frombuffer(r.terms, np.float32) for r in drawn])
    directions = np.linalg.eigh(weights.T.astype(float) @ weights)[1][:, ::-1][:, :LATENT].astype(np.float32)
    voters = Voters(directions, weights[:0], np.array([r.label for r in drawn]))
    voters.vectors = voters.latent(weights)
    return voters


def _score(voters: Voters | None) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in pieces(batches, "_text"):
            texts = batch.column(batch.num_columns - 1)
            scores = np.full(len(texts), 0.5) if voters is None else voters.scores(term_weights(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names=[*batch.schema.names[:-1], "score"])

    return run


def score_quality(docs: DataFrame, voters: Voters | None, text: str = "text") -> DataFrame:
    """The likelihood of label 1 for every whole text, as its nearest labelled texts vote.

    Returns the rows of `docs` without the text, and `score` (0 to 1), which replaces a column of
    this name. A null text, or one without words, is like no labelled text and has the share of
    label 1 among them all; without labelled texts every score is 0.5. Repeated rows score alike.
    """
    own = [c for c in docs.columns if c != text and c.lower() not in ("score", "_text")]
    rows = docs.select(*(quoted(c) for c in own), quoted(text).alias("_text"))
    return rows.mapInArrow(_score(voters), rows.drop("_text").schema.add("score", "double"))


KEPT_SCORE = 0.3


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality, learned from the labels of four fifths of the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    # Drawn before the join, so that it broadcasts SAMPLE labels and moves no text.
    drawn = labels.where(~held_out & F.col("label").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    voters = fit_voters(docs.join(F.broadcast(drawn), "doc_id").select("text", "label"))
    scored = score_quality(docs.withColumn("held_out", F.coalesce(held_out, F.lit(False))), voters)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= KEPT_SCORE).cast("int").alias("predicted"))
