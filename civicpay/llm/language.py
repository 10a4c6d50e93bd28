"""Language identification with a small byte convolutional network, written in numpy.

Texts are cut into windows of WINDOW_BYTES bytes. Filters of several widths run over a window's
embedded bytes, their largest responses are the window's features, and a softmax layer gives the
probability of each language. A text's prediction is the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpay.llm.texts import quoted
from civicpay.llm.words import pieces

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 12  # of each width
EMBEDDING = 8
SAMPLE_TEXTS = 400  # labelled texts per language that the network is fitted on
SAMPLE_WINDOWS = 16  # of each of these texts, at even distances over the whole text
STEPS = 600
BATCH = 64
UNDETERMINED = "und"

Batches = Iterator[pa.RecordBatch]


def windows_of(text: bytes) -> np.ndarray:
    """The text's bytes in rows of WINDOW_BYTES, padded with spaces."""
    padded = text + b" " * (-len(text) % WINDOW_BYTES or (0 if text else WINDOW_BYTES))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)


class ByteNetwork:
    """Embedding, convolutions with max pooling, softmax; fitted with Adam."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"bytes": rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32)}
        for w in WIDTHS:
            self.weights[f"filter{w}"] = rng.normal(0, (w * EMBEDDING) ** -0.5, (w, EMBEDDING, FILTERS)).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.weights["bias"] = np.zeros(len(languages), np.float32)

    def _pool(self, windows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter and where it is. A byte's response is looked up."""
        table = np.einsum("be,wef->wbf", self.weights["bytes"], self.weights[f"filter{width}"])
        last = windows.shape[1] - width + 1
        response = table[0][windows[:, :last]]
        for i in range(1, width):
            response += table[i][windows[:, i : last + i]]
        return response.max(axis=1), response

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([self._pool(windows, w)[0] for w in WIDTHS], axis=1)
        return self._softmax(np.tanh(pooled))

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        score = features @ self.weights["out"] + self.weights["bias"]
        odds = np.exp(score - score.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        pooled = [self._pool(windows, w) for w in WIDTHS]
        features = np.tanh(np.concatenate([p[0] for p in pooled], axis=1))
        error = self._softmax(features)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.weights["out"].T) * (1 - features**2)
        gradients = {"out": features.T @ error, "bias": error.sum(axis=0), "bytes": np.zeros_like(self.weights["bytes"])}
        rows = np.arange(len(windows))[:, None]
        for k, w in enumerate(WIDTHS):
            at = pooled[k][1].argmax(axis=1)
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            kernel = self.weights[f"filter{w}"]
            gradient = np.zeros_like(kernel)
            for i in range(w):
                read = windows[rows, at + i]
                gradient[i] = np.einsum("nfe,nf->ef", self.weights["bytes"][read], own)
                np.add.at(gradients["bytes"], read, own[:, :, None] * kernel[i].T)
            gradients[f"filter{w}"] = gradient
        return gradients

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 0) -> None:
        """Each batch draws as many windows of every language."""
        rng = np.random.default_rng(seed)
        members = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = np.concatenate([rng.choice(m, -(-BATCH // len(members))) for m in members])
            for name, g in self._gradients(windows[chosen], labels[chosen]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g**2
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] -= (0.01 * change).astype(np.float32)


def spread_windows(text: bytes, most: int) -> np.ndarray:
    """At most `most` of the text's windows, the first and the last among them, at even distances."""
    windows = windows_of(text)
    return windows[np.linspace(0, len(windows) - 1, min(most, len(windows))).astype(np.int64)]


def _draw_windows(most: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in pieces(batches):
            drawn = [spread_windows(t.encode(), most).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("place"), pa.array(drawn, pa.binary())], names=["lang", "place", "windows"])

    return run


def fit_language_model(
    labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE_TEXTS, windows: int = SAMPLE_WINDOWS
) -> ByteNetwork | None:
    """Fit a network on `windows` windows each of at most `sample` texts per language, drawn by hash; None without any."""
    rows = labelled.where(quoted(lang).isNotNull() & quoted(text).rlike(r"\p{L}")).select(quoted(lang).cast("string").alias("lang"), quoted(text).alias("text"))
    drawn = rows.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text")))).where(F.col("place") <= sample)
    texts = drawn.select("lang", "place", "text").mapInArrow(_draw_windows(windows), "lang string, place int, windows binary").orderBy("lang", "place").collect()
    if not texts:
        return None
    languages = sorted({r.lang for r in texts})
    cut = [windows_of(bytes(r.windows)) for r in texts]
    labels = np.repeat([languages.index(r.lang) for r in texts], [len(c) for c in cut])
    network = ByteNetwork(languages)
    network.fit(np.concatenate(cut), labels)
    return network


def _predict(network: ByteNetwork | None) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in pieces(batches, "_text"):
            known = np.array([bool(x) for x in batch.column("_text_letters").to_pylist()])
            texts = [(t or "").encode() if k else b"" for t, k in zip(batch.column("_text").to_pylist(), known, strict=True)]
            languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if network is not None and known.any():
                cut = [windows_of(t) for t, k in zip(texts, known, strict=True) if k]
                windows = np.concatenate(cut)
                odds = np.concatenate([network.probabilities(windows[i : i + 256]) for i in range(0, len(windows), 256)])
                sizes = np.array([len(c) for c in cut])
                mean = np.add.reduceat(odds, np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
                for row, odd in zip(np.flatnonzero(known), mean, strict=True):
                    languages[row], scores[row] = network.languages[int(odd.argmax())], min(1.0, float(odd.max()))
            own = [batch.column(i) for i in range(batch.num_columns - 2)]
            yield pa.RecordBatch.from_arrays([*own, pa.array(languages, pa.string()), pa.array(scores)], names=[*batch.schema.names[:-2], "lang_pred", "score"])

    return run


def predict_languages(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns the rows of `docs` without the text, and `lang_pred` and `score` (0 to 1); columns of
    these names are replaced. A text that is null or has no letter is `und` with score 0, and so
    is every text if the network was fitted on nothing.
    """
    own = [c for c in docs.columns if c != text and c.lower() not in ("lang_pred", "score", "_text", "_text_letters")]
    rows = docs.select(*(quoted(c) for c in own), quoted(text).alias("_text"), quoted(text).rlike(r"\p{L}").alias("_text_letters"))
    schema = rows.drop("_text", "_text_letters").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(_predict(network), schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = fit_language_model(docs.where(~held_out).select("text", "lang"))
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    return predict_languages(rows, network).select("doc_id", "held_out", "lang_pred", "score")
