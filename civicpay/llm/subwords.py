"""Subword encoding with seeded merge-dropout, and exact decoding.

The vocabulary is a byte-pair SentencePiece model with byte fallback. Encoding merges the best
adjacent pair first, from an agenda; each candidate merge is skipped with a set probability, so
that a model sees a word in several segmentations. Whether one is skipped depends only on the
seed, the text, the word's place in it and the candidate, so encoding is repeatable. Many texts
are encoded side by side, and only the words with a skipped candidate are merged anew.
"""

from __future__ import annotations

import bisect
import collections
import functools
import heapq
import itertools
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from os import environ, path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from civicpay.llm.merging import Pairs, Rows, merge_plainly
from civicpay.llm.texts import quoted
from civicpay.llm.words import pieces

DROPOUT = 0.1
CACHED_WORDS = 500_000  # segmentations that are remembered
LONG_WORD = 100  # characters from which none are
GROUP_BYTES = 10_000_000  # of texts that are encoded side by side
FEW_TEXTS = 30  # fewer are faster one by one
STEPS = 4  # candidates of each text before finished words are collected
_ENDLESS = 1 << 40  # more candidates than any word has
_NEVER = 1 << 39  # more than any text has
_FACTOR, _STEP = 6364136223846793005, 1442695040888963407
# No piece of the vocabulary has a space after another character, so these never merge.
_CHUNK = re.compile(r" +[^ ]*|[^ ]+")

Batches = Iterator[pa.RecordBatch]


def _draw(state: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """What `Gaps` draws next from each state, and the states after it."""
    state = state * np.uint64(_FACTOR) + np.uint64(_STEP)
    if dropout <= 0:
        return state, np.full(len(state), _NEVER)
    scale = 1 / math.log1p(-dropout) if dropout < 1 else 0.0
    return state, (np.log(((state >> np.uint64(11)) + np.uint64(1)) / 2**53) * scale).astype(np.int64)


class Gaps:
    """How many candidates are kept before each skipped one, so that each is skipped with the set probability."""

    def __init__(self, state: int, dropout: float):
        self.state, self.never = state, dropout <= 0
        self.scale = 1 / math.log1p(-dropout) if 0 < dropout < 1 else 0.0

    def __iter__(self) -> Gaps:
        return self

    def __next__(self) -> int:
        self.state = (self.state * _FACTOR + _STEP) & 0xFFFFFFFFFFFFFFFF
        return _NEVER if self.never else int(math.log(((self.state >> 11) + 1) / 2**53) * self.scale)


class MergeDropoutEncoder:
    """Encodes and decodes texts; `model` is the content of a SentencePiece model file."""

    def __init__(self, model: bytes, dropout: float = DROPOUT, seed: int = 0):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces: dict[str, tuple[float, int]] = {}
        self.bytes: list[int] = [0] * 256
        self.content: list[bytes] = []
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.content.append(bytes([int(piece[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                self.content.append(b"")
            else:
                text = piece.replace("▁", " ")
                self.pieces[text] = (-processor.get_score(i), i)
                self.content.append(text.encode())
        self.dropout, self.seed = dropout, seed
        self.costs = {text: cost for text, (cost, _) in self.pieces.items()}
        self.pairs = Pairs(self.pieces, len(self.content))
        self.known: dict[tuple[str, tuple[int, ...]], tuple[list[int], int]] = {}

    def _merge(self, chunk: str, skips: Iterator[int]) -> tuple[list[int], int, int]:
        """Ids of a word whose candidate merges numbered in `skips` are skipped, the number of
        candidates, and the first of `skips` beyond them (-1 if there is none).
        """
        symbols = list(chunk)
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        agenda: list[tuple[float, int, str]] = []
        candidates, skip = -1, next(skips, -1)

        def propose(left: int) -> None:
            if left >= 0 and after[left] >= 0:
                merged = symbols[left] + symbols[after[left]]
                if merged in self.pieces:
                    heapq.heappush(agenda, (self.pieces[merged][0], left, merged))

        for i in range(len(symbols) - 1):
            propose(i)
        while agenda:
            _, left, merged = heapq.heappop(agenda)
            right = after[left]
            if not symbols[left] or right < 0 or symbols[left] + symbols[right] != merged:
                continue
            candidates += 1
            if candidates == skip:
                skip = next(skips, -1)
                continue
            symbols[left], symbols[right] = merged, ""
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            propose(before[left])
            propose(left)
        return self._ids(filter(None, symbols)), candidates + 1, skip

    def _merge_short(self, chunk: str, skips: Sequence[int], gaps: Iterator[int] | None = None) -> tuple[list[int], int]:
        """The same ids and number of candidates as from `_merge`; a search of all pairs is faster than
        an agenda where there are few. Given `gaps`, more skips are drawn when the last of the list
        `skips` is reached, and appended; so the last one lies beyond the word.
        """
        symbols, costs = list(chunk), self.costs
        pairs = [costs.get(a + b, math.inf) for a, b in itertools.pairwise(chunk)]
        pairs.append(math.inf)
        candidates = 0
        while (best := min(pairs)) < math.inf:
            left = pairs.index(best)
            if candidates in skips:
                pairs[left] = math.inf
                if gaps and candidates == skips[-1]:
                    skips.append(candidates + 1 + next(gaps))
            else:
                symbols[left] += symbols.pop(left + 1)
                del pairs[left]
                if left + 1 < len(symbols):
                    pairs[left] = costs.get(symbols[left] + symbols[left + 1], math.inf)
                if left:
                    pairs[left - 1] = costs.get(symbols[left - 1] + symbols[left], math.inf)
            candidates += 1
        return self._ids(symbols), candidates

    def _ids(self, symbols: Iterable[str]) -> list[int]:
        ids: list[int] = []
        for symbol in symbols:
            found = self.pieces.get(symbol)
            ids.extend([found[1]] if found else [self.bytes[b] for b in symbol.encode()])
        return ids

    def _remember(self, key: str | tuple[str, tuple[int, ...]], found: tuple[list[int], int]) -> tuple[list[int], int]:
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        self.known[key] = found
        return found

    def _plain(self, chunk: str) -> tuple[list[int], int]:
        """Ids and number of candidates if none is skipped; a long word is left to `_varied`."""
        if len(chunk) >= LONG_WORD:
            return [], _ENDLESS
        return self.known.get(chunk) or self._remember(chunk, self._merge_short(chunk, ()))

    def _varied(self, chunk: str, skip: int, gaps: Iterator[int]) -> tuple[list[int], int, int]:
        """Ids and number of candidates if `skip` is the first skipped one, and the first skip beyond the word."""
        if len(chunk) >= LONG_WORD:
            return self._merge(chunk, itertools.accumulate(gaps, lambda at, gap: at + 1 + gap, initial=skip))
        skips: tuple[int, ...] = (skip,)
        while found := self.known.get((chunk, skips)):
            skip += 1 + next(gaps)
            if skip >= found[1]:
                return *found, skip
            skips += (skip,)
        drawn = list(skips)
        found = self._merge_short(chunk, drawn, gaps)
        skip = drawn.pop()
        return *self._remember((chunk, tuple(drawn)), found), skip

    def encode(self, text: str) -> list[int]:
        """Ids of the text after a leading space; an empty text has none."""
        if not text:
            return []
        gaps = Gaps(xxhash.xxh64_intdigest(text.encode(), self.seed), self.dropout)
        chunks = _CHUNK.findall(" " + text)
        found = [self._plain(c) for c in chunks]
        ids = [x for x, _ in found]
        for word, varied in self._skipping(chunks, list(itertools.accumulate(n for _, n in found)), next(gaps), gaps)[0]:
            ids[word] = varied
        return list(itertools.chain.from_iterable(ids))

    def _skipping(self, chunks: list[str], ends: list[int], skip: int, gaps: Iterator[int], start: int = 0) -> tuple[list[tuple[int, list[int]]], int]:
        """Each word with a skipped candidate and its ids, and the first skip beyond the words. `ends` has the
        number of candidates up to each word's end if none were skipped, from `start`; skips are counted likewise.
        """
        found, word = [], 0
        while (word := bisect.bisect_right(ends, skip, word)) < len(ends):
            first = ends[word - 1] if word else start
            ids, candidates, skip = self._varied(chunks[word], skip - first, gaps)
            found.append((word, ids))
            skip += ends[word] - candidates
            word += 1
        return found, skip

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids that `encode` gives for each text, one text after another, and where each begins and ends.

        The texts are worked on side by side: the next word with a skip is only known when the
        candidates of the last one are counted.
        """
        numbers: dict[str, int] = collections.defaultdict(itertools.count().__next__)
        chunks = [np.fromiter(map(numbers.__getitem__, _CHUNK.findall(" " + t) if t else ()), np.int32) for t in texts]
        first = np.cumsum([0, *map(len, chunks)])
        words = np.concatenate([np.zeros(0, np.int32), *chunks])
        names = list(numbers)

        none = self.pairs.none
        symbols, long = self.pairs.symbols(names)
        merged = np.full_like(symbols, none)
        merged[:, :-1] = self.pairs.merge(symbols[:, :-1], symbols[:, 1:])
        plain, candidates = merge_plainly(self.pairs, symbols, merged)
        lengths = (plain != none).sum(1)
        begins = np.cumsum(lengths) - lengths
        pool, used = [plain[plain != none]], int(lengths.sum())
        for i in np.flatnonzero(long).tolist():
            ids, candidates[i] = self._plain(names[i])
            pool.append(np.array(ids, np.int32))
            begins[i], lengths[i] = used, len(ids)
            used += len(ids)
        begins, lengths = begins[words], lengths[words]  # of each word's ids in the pool

        ends = np.cumsum(candidates[words])
        state = np.array([xxhash.xxh64_intdigest(t.encode(), self.seed) for t in texts], np.uint64)
        state, skips = _draw(state, self.dropout)
        skips += np.concatenate([[0], ends])[first[:-1]]
        rows = Rows(self.pairs, len(texts))
        word = np.zeros(len(texts), np.int64)
        count = np.zeros(len(texts), np.int64)  # candidates up to now, numbered as in `ends`
        waiting, active = np.arange(len(texts)), np.zeros(0, np.int64)
        while len(waiting) or len(active):
            if len(waiting):
                word[waiting] = np.searchsorted(ends, skips[waiting], "right")
                waiting = waiting[word[waiting] < first[waiting + 1]]
                few = len(waiting) + len(active) < FEW_TEXTS
                alone = np.ones(len(waiting), bool) if few else long[words[word[waiting]]]
                for t in waiting[alone].tolist():
                    a = int(word[t])
                    b = int(first[t + 1]) if few else a + 1
                    gaps = Gaps(int(state[t]), self.dropout)
                    found, skips[t] = self._skipping([names[i] for i in words[a:b].tolist()], ends[a:b].tolist(), int(skips[t]), gaps, int(ends[a - 1]) if a else 0)
                    state[t] = gaps.state
                    for i, ids in found:
                        pool.append(np.array(ids, np.int32))
                        begins[a + i], lengths[a + i] = used, len(ids)
                        used += len(ids)
                again = waiting[alone]
                waiting = waiting[~alone]
                new = words[word[waiting]]
                rows.put(waiting, symbols[new], merged[new])
                count[waiting] = ends[word[waiting]] - candidates[new]
                active = np.concatenate([active, waiting])
                waiting = again
            found = np.ones(len(active), bool)
            for _ in range(STEPS):
                places, found = rows.best(active)
                places, merging = places[found], active[found]
                at = count.take(merging)
                skipped = at == skips.take(merging)
                count[merging] = at + 1
                rows.merge(places[~skipped])
                rows.skip(places[skipped])
                drawn = merging[skipped]
                state[drawn], gap = _draw(state[drawn], self.dropout)
                skips[drawn] += 1 + gap
            done, active = active[~found], active[found]
            if len(done):
                ids = rows.symbols[done]
                kept = ids != none
                sizes, at = kept.sum(1), word[done]
                pool.append(ids[kept])
                begins[at], lengths[at] = used + np.cumsum(sizes) - sizes, sizes
                used += len(pool[-1])
                skips[done] += ends[at] - count[done]
                waiting = np.sort(np.concatenate([waiting, done]))

        bounds = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.concatenate(pool)[np.repeat(begins - bounds[:-1], lengths) + np.arange(bounds[-1])]
        return self._spell(ids, bounds[first])

    def _spell(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no piece by their bytes' ids, and move the bounds accordingly."""
        none = self.pairs.none
        at = np.flatnonzero(symbols > none)
        if not len(at):
            return symbols, bounds
        characters, which = np.unique(symbols[at], return_inverse=True)
        spelled = [self._ids([chr(c)]) for c in (characters - none - 1).tolist()]
        sizes = np.ones(len(symbols), np.int8)
        sizes[at] = np.array([len(x) for x in spelled], np.int8)[which]
        ends = np.cumsum(np.append(np.int8(0), sizes), dtype=np.int64)
        ids = np.repeat(symbols, sizes)
        for i in range(4):
            longer = sizes[at] > i
            ids[ends[at[longer]] + i] = np.array([x[i] if i < len(x) else 0 for x in spelled], np.int32)[which[longer]]
        return ids, ends[bounds]

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.content[i] for i in ids])[1:].decode()

    def decode_all(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts that `decode` gives for the ids between each two bounds."""
        content = pa.array(self.content, pa.large_binary()).take(pa.array(ids))
        ends = np.frombuffer(content.buffers()[1], np.int64, len(ids) + 1)[bounds]
        data = np.frombuffer(content.buffers()[2] or b"", np.uint8)[: ends[-1]]
        filled = ends[1:] > ends[:-1]  # these begin with the added space
        text = np.delete(data, ends[:-1][filled])
        ends = ends - np.concatenate([[0], np.cumsum(filled)])
        return pa.LargeStringArray.from_buffers(len(filled), pa.py_buffer(ends), pa.py_buffer(text)).cast(pa.string())


@functools.lru_cache(1)
def _encoder(model: bytes, dropout: float, seed: int) -> MergeDropoutEncoder:
    """A Python worker keeps it from one task to the next."""
    return MergeDropoutEncoder(model, dropout, seed)


def _encode(model: bytes, dropout: float, seed: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        encoder = _encoder(model, dropout, seed)
        for batch in pieces(batches, "_text", GROUP_BYTES):
            texts = batch.column("_text")
            ids, bounds = encoder.encode_all(texts.fill_null("").to_pylist())
            nulls = texts.is_null()
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()), mask=nulls)
            columns = [*(batch.column(i) for i in range(batch.num_columns - 1)), lists]
            yield pa.RecordBatch.from_arrays([*columns, pc.if_else(nulls, None, encoder.decode_all(ids, bounds))], names=[*batch.schema.names[:-1], "token_ids", "decoded"])

    return run


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """Encode each text and decode it again.

    Returns the rows of `docs` without the text, and `token_ids` and `decoded`, which equals the
    text; columns of these names are replaced. A null text gives nulls, an empty one no ids. The
    same seed gives the same ids; `dropout` 0 gives the model's own segmentation.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    own = [c for c in docs.columns if c != text and c.lower() not in ("token_ids", "decoded", "_text")]
    rows = docs.select(*(quoted(c) for c in own), quoted(text).alias("_text"))
    schema = rows.drop("_text").schema.add("token_ids", ArrayType(IntegerType())).add("decoded", StringType())
    return rows.mapInArrow(_encode(model, dropout, seed), schema)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids under merge-dropout, and the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, path.join(environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).withColumn("n_tokens", F.size("token_ids"))
