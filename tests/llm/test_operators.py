"""The corpus operators on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from civicpay.llm import language, near, packing, passages, quality, search, sharding, subwords, templates, warc

SCHEMA = "doc_id long, text string, source string, n_words string, kept string, component_id string"


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(1)
    passage = prose(2, 40)
    rows = {1: base, 2: base, 3: base.replace(" ", "  ", 1) + " end", 4: f"{prose(3)} {passage} {prose(4)}", 5: f"{passage}\n{prose(5)}"}
    rows |= {6: None, 7: "", 8: " \n\t ", 9: "one", 10: "one", 11: "the cat " * 60, 12: prose(6, 3000), 13: "é ß 漢 ▁ <s>  x"}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "a" if i % 2 else None, "own", "own", "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("group", [20_000, 1])
def test_repeated_passages_equal_a_search_of_all_windows(docs, texts, group):
    starts = collections.Counter(tuple(words(t)[i : i + 35]) for t in texts.values() for i in range(len(words(t)) - 34))
    got = {r.doc_id: r for r in passages.remove_repeated_passages(docs, group=group).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        own = words(text)
        gone = {p + k for p in range(len(own) - 34) if starts[tuple(own[p : p + 35])] > 1 for k in range(35)}
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(gone))
        assert words(got[i].text) == [w for k, w in enumerate(own) if k not in gone]
    assert got[6].text is None


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, texts):
    def shingles(text):
        own = words((text or "").lower())
        return {tuple(own[i : i + 5]) for i in range(len(own) - 4)} or ({tuple(own)} if own else set())

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for i, x in sets.items():
            for j, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_sets_always_share_a_part_and_pass_the_sketch():
    rng = np.random.default_rng(5)
    for size in (1, 2, 5, 9, 40, 300, 5000):
        x = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        changed = int(len(x) * 0.1)  # that many of each set are not in the other
        y = np.unique(np.concatenate([x[changed:], rng.integers(0, 2**63, changed, dtype=np.uint64)]))
        owner, part = near.part_hashes([x, y], 80)
        assert set(part[owner == 0]) & set(part[owner == 1])
        assert near.sketches_allow(len(x), near._sketch(x), len(y), near._sketch(y), 80)


def test_parts_of_a_set_do_not_depend_on_the_sets_beside_it():
    rng = np.random.default_rng(6)
    for size in range(1, 400, 7):
        x, larger = (np.unique(rng.integers(0, 2**63, n, dtype=np.uint64)) for n in (size, 900))
        owner, part = near.part_hashes([x, larger], 85)
        assert set(near.part_hashes([x], 85)[1]) == set(part[owner == 0])


def test_quality_counts_and_verdicts(spark, docs):
    got = {r.doc_id: r for r in quality.clean_lines(docs).collect()}
    assert got[1].kept and not got[1].base_failed and got[1].n_words == 80
    assert got[11].base_failed and got[11].n_repeat_words == 120
    assert [got[i].n_words for i in (6, 7, 8, 9)] == [0, 0, 0, 1] and got[6].cleaned_text is None
    menu = "home | news | about | contact | help | shop\n" * 12
    symbols = " ".join(w + "###" for w in words(prose(8)))
    rows = spark.createDataFrame([(1, menu), (2, symbols), (3, prose(9) + "\nAll rights reserved.")], "doc_id long, text string")
    judged = {r.doc_id: r for r in quality.clean_lines(rows).where("kept").collect()}
    assert set(judged) == {3} and judged[3].cleaned_text == prose(9)


def test_chains_of_near_copies_are_found_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_MEMBERS", 16)
    base, rng = prose(20, 60).split(), random.Random(4)
    rows = []
    for i in range(150):
        text = list(base)
        for k in rng.sample(range(60), rng.randint(0, 4)):
            text[k] = f"edit{rng.randint(0, 2)}"
        rows.append((i, " ".join(text)))
    sets = {i: {tuple(w[k : k + 4]) for k in range(len(w) - 3)} for i, t in rows for w in [t.split()]}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=4, percent=85).collect()
    assert len(set(group.values())) > 10 and {r.doc_id: r.component_id for r in got} == group


def test_sketches_of_short_texts_tell_those_apart_that_are_not_similar():
    rng = np.random.default_rng(7)
    texts = [np.unique(rng.integers(0, 2**63, 100, dtype=np.uint64))]
    texts += [np.concatenate([texts[0][12:], rng.integers(0, 2**63, 12, dtype=np.uint64)]) for _ in range(200)]  # 79 % alike with the first
    sketches = [near._sketch(x) for x in texts]
    passed = sum(near.sketches_allow(100, sketches[0], 100, y, 85) for y in sketches[1:])
    assert passed < 10


def test_recurring_lines_go_and_near_copies_keep_theirs(spark):
    rows = [(i, f"Published on day {i} by the news desk.\n{prose(100 + i)}") for i in range(30)]
    rows += [(100 + i, f"{prose(7)}\n{prose(8)}\nCopy {i}") for i in range(30)] + [(200, None), (201, "")]
    got = {r.doc_id: r for r in templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].text == prose(100 + i) for i in range(30))
    assert all(got[100 + i].text.startswith(prose(7)) for i in range(30))
    assert got[200].text is None and got[201].text == "" and len(got) == len(rows)


def test_lines_that_recur_only_within_near_copies_or_one_text_stay(spark):
    base = prose(9, 120).split()
    edited = [(i, " ".join([*base[:k], f"edit{'abcdefghij'[i % 10]}", *base[k + 1 :]])) for i in range(60) for k in [20 + i % 3]]
    listed = (100, "\n".join(f"the colour of {prose(300 + i, 1)[:-1]} is blue today." for i in range(40)) + "\n" + prose(10))
    notices = [(200 + i, f"{prose(400 + i)}\n" + "Reply to this message by post now.\n" * 6) for i in range(20)]
    rows = [*edited, listed, *notices]
    got = {r.doc_id: r for r in templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].text == text for i, text in [*edited, listed])
    assert all(got[i].n_dropped_lines == 6 for i, _ in notices)


def near_copies(line: str, n: int) -> list[str]:
    """Copies of one made-up text with `line` in it, each with a few words edited."""
    rng, base = random.Random(n), prose(30, 150).split()
    return ["\n".join([" ".join(f"edit{rng.choice('abcdefgh')}{prose(rng.randrange(10**6), 1)}" if rng.random() < 0.03 else w for w in base), line]) for _ in range(n)]


def test_a_large_group_of_near_copies_does_not_save_a_recurring_line(spark):
    notice, own = "Write to the editor of this page.", "Only these copies have this line."
    copies = near_copies(f"{own}\n{notice}", 600)
    rows = list(enumerate([*copies, *(f"{prose(500 + i)}\n{notice}" for i in range(15))]))
    got = templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.text == rows[r.doc_id][1].removesuffix(f"\n{notice}") for r in got) and len(got) == len(rows)


def test_each_near_copy_has_the_verdict_of_its_own_line(spark):
    notice = "Write to the editor of this page about any error."
    edited = [notice.replace("error", prose(900 + i, 1)[:-1]).replace("page", prose(950 + i, 1)[:-1]).replace("this", prose(990 + i, 1)[:-1]).replace("of", "on").replace("any", "an") for i in range(5)]
    copies = near_copies(notice, 60)
    copies[:5] = [c.replace(notice, e) for c, e in zip(copies, edited, strict=False)]
    rows = list(enumerate([*copies, *(f"{prose(500 + i)}\n{notice}" for i in range(40))]))
    got = templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_dropped_lines for r in got} == {i: int(i >= 5) for i, _ in rows}


def test_lines_of_few_words_and_many_numbers_recur(spark):
    rows = [(i, f"Page {i} of {i + 7}\n{prose(600 + i)}\nPosted {i % 28 + 1} May 20{i + 10} at 10:{i + 10}\n{i} {i * 7} {i * 9}\nIn the end {prose(700 + i, 6)}") for i in range(30)]
    got = templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.text.split("\n") == [rows[r.doc_id][1].split("\n")[k] for k in (1, 3, 4)] for r in got)


def test_packing_encodes_new_words_in_groups():
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Words made up for the test: a combining accent, special tokens, a no-break space, control characters.
    odd = ["it's", "'s", "\u0301e", "caf\u00e9", "\u00a0", "x\u00a0y", "\x00", "\x1c", "<|endoftext|>", "a<|endoftext|>b", "\u65e5\u672c", "\U0001f600", "A" * 3000]
    words = [*odd, *(f"word{i}" for i in range(2 * packing.GROUPED_WORDS)), *odd]
    texts = []

    class Counting:
        def encode_batch(self, batch, **options):
            texts.extend(batch)
            return encoder.encode_batch(batch, **options)

    found = [np.frombuffer(ids, "<u4").tolist() for ids in packing._encode_words(Counting(), [w.encode() for w in words])]
    assert found == [encoder.encode(w, add_special_tokens=False).ids for w in words]
    assert len(texts) == 3


def test_packing_remembers_words_that_are_met_again(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(packing, "CACHED_WORDS", 40)
    monkeypatch.setattr(packing, "_known", {})
    encode, encoded = packing._encode_words, []
    monkeypatch.setattr(packing, "_encode_words", lambda encoder, new: encoded.extend(new) or encode(encoder, new))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        run = packing._tokenize(file.read(), 1)
    texts = [" ".join(["often", *(f"word{i}x{k}" for k in range(15))]) for i in range(20)]
    batches = [pa.RecordBatch.from_pydict({"doc_id": [1], "source": [""], "text": [t]}) for t in texts]
    assert len(list(run(iter(batches)))) == 20 and encoded.count(b"often") == 1


def test_packing_loads_a_tokenizer_once_for_several_tasks(monkeypatch):
    import pyarrow as pa
    import tokenizers

    loaded = []

    class Counting:
        @staticmethod
        def from_str(text):
            loaded.append(text)
            return tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read() + "\n"
    tokenizer = tokenizers.Tokenizer.from_str(content)
    monkeypatch.setattr(tokenizers, "Tokenizer", Counting)
    for text in ("one two", "two three"):
        batch = pa.RecordBatch.from_pydict({"doc_id": [1], "source": [""], "text": [text]})
        ids = next(packing._tokenize(content, 1)(iter([batch]))).column("ids")[0].as_py()
        assert packing._wide(ids).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert len(loaded) == 1


def test_packing_encodes_latin_words_without_the_normalizer(monkeypatch):
    import pyarrow as pa
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "_known", {})
    encode, plain = packing._encode_words, []
    monkeypatch.setattr(packing, "_encode_words", lambda encoder, new: plain.extend(new if encoder.normalizer is None else []) or encode(encoder, new))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    words = "Town TOWN's \u00c9COLE, \u0130zmir Stra\u00dfe \u017fo x\u00ad1 \u039f\u03a3 e\u0301t\u00e9 a\u00a0b \x1c1 <|endoftext|> <|ENDOFTEXT|> a<b \u212b \u4e2d"
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "source": [""], "text": [words]})
    ids = next(packing._tokenize(content, 1)(iter([batch]))).column("ids")[0].as_py()
    assert packing._wide(ids).tolist() == [*Tokenizer.from_str(content).encode(words, add_special_tokens=False).ids, 1]
    assert {b"town", b"town's", "\u00e9cole,".encode()} <= set(plain) and b"<|endoftext|>" not in plain


def test_packing_places_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    for shares in (None, {"a": 0.9}):
        pieces = packing.pack_documents(docs, file, shares, size=64, block=2000).collect()
        for i, text in texts.items():
            own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
            ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        sequences = collections.defaultdict(list)
        for p in pieces:
            sequences[p.sequence_id].append((p.offset, p.length))
        for own in sequences.values():
            assert sum(n for _, n in own) <= 64
            assert all(a + n == b for (a, n), (b, _) in zip(sorted(own), sorted(own)[1:], strict=False))


def test_names_of_special_tokens_are_read_as_the_tokenizer_reads_them(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "one <|endoftext|> two<|startoftext|>three <|endoftext|"  # made up for the test
    packed = packing.pack_documents(spark.createDataFrame([(1, "web", text)], "doc_id long, source string, text string"), path).first()
    assert np.frombuffer(packed.ids, "<u4").tolist() == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1]


def test_deficits_keep_the_mixture():
    dealt = list(packing.fill_sequences({"x": [700] * 300, "y": [300] * 233}, {"x": 0.75, "y": 0.25}, {}, 2048))
    first = sum(n for s, _, _, n, q, _ in dealt if s == "x" and q < 100)
    assert abs(first / (100 * 2048) - 0.75) < 0.01


def test_merge_dropout_is_lossless_repeatable_and_varied(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r.doc_id: r for r in subwords.encode_texts(docs, file).collect()}
    assert {i: r.decoded for i, r in got.items()} == texts
    model = open(file, "rb").read()
    plain, varied = subwords.MergeDropoutEncoder(model, 0), subwords.MergeDropoutEncoder(model, 0.3)
    assert varied.encode(texts[1]) == subwords.MergeDropoutEncoder(model, 0.3).encode(texts[1]) != plain.encode(texts[1])


def test_short_words_merge_as_long_ones_do():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoder, rng = subwords.MergeDropoutEncoder(file.read()), random.Random(8)
    for word in (" international", " é漢ß", " aaaaaaaa", "x", *(" " + "".join(rng.choices("abcdeinorst", k=12)) for _ in range(200))):
        for skips in ((), (0,), (1, 2), (3, 7)):
            assert encoder._merge_short(word, skips) == encoder._merge(word, iter(skips))[:2]


def test_texts_encoded_side_by_side_have_the_ids_they_have_alone(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    # Texts made up for the test: characters outside the vocabulary, long words, no words.
    odd = ["", " ", "\n\n", "x", "é ß 漢 ▁ <s>  x\U0001f600", "a" * 500 + " b" + "x" * 130, "unbelievably" * 2 + " end", "aaaaaaaa " * 9]
    own = [*odd, *(prose(seed, 40 + 5 * seed) for seed in range(50)), *(f"international {i} readings" for i in range(30))]
    merged = []
    merge = subwords.MergeDropoutEncoder._merge_short
    monkeypatch.setattr(subwords.MergeDropoutEncoder, "_merge_short", lambda self, chunk, *rest: merged.append(chunk) or merge(self, chunk, *rest))
    for dropout in (0, 0.1, 0.4, 1.0):
        encoder = subwords.MergeDropoutEncoder(model, dropout, 5)
        merged.clear()
        ids, bounds = encoder.encode_all(own)
        together = len(merged)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [encoder.encode(t) for t in own]
        assert together < len(merged) / 2  # most words are not merged one by one
        assert encoder.decode_all(ids, bounds).to_pylist() == own
    ids, bounds = encoder.encode_all([])
    assert len(ids) == 0 and bounds.tolist() == [0]


def test_a_frequent_word_takes_many_segmentations_and_seeds_add_more():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    text, seen = " ".join(["international"] * 3000), []
    for seed in (0, 1):
        encoder = subwords.MergeDropoutEncoder(model, 0.3, seed)
        ids = encoder.encode(text)
        assert encoder.decode(ids) == text
        seen.append(set(b"\0".join(encoder.content[i] for i in ids).split(b"\0 ")))  # by word
    assert len(seen[0]) > 30 and seen[0] != seen[1]
    long = "international" * 300
    assert encoder.decode(encoder.encode(long)) == long
    assert len(subwords.MergeDropoutEncoder(model, 1.0).encode("international")) == len(" international")


def test_top_k_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (400, 20))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [1, None]), (1020, [])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = collections.defaultdict(list)
    for r in search.top_k(table.where("vec_id % 20 = 0"), table, 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 400, 20):
        best = sorted((-int(s), i) for i, s in enumerate(vectors @ vectors[q]) if i != q)[:5]
        assert got[q] == [(i, -s) for s, i in best]


def test_shards_fit_and_only_full_ones_split(docs, texts):
    rows = sharding.assign_shards(docs, limit=2000).collect()
    sizes = collections.Counter()
    for r in rows:
        sizes[r.shard] += r.n_bytes
    assert len(rows) == len(texts) and all(sizes[r.shard] == r.shard_bytes for r in rows)
    assert all(n <= 2000 or sum(r.shard == s for r in rows if r.n_bytes) == 1 for s, n in sizes.items())


def test_sharded_documents_have_their_text(spark, docs, texts, scratch):
    folder = os.path.join(scratch, "sharded")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    assert {r.doc_id: r.text for r in sharding.sharded_documents(spark, folder).collect()} == texts


def test_language_of_held_out_texts(spark):
    letters = {"p": "abcdef", "q": "uvwxyz"}
    rows = [(i, " ".join("".join(random.Random(i * 99 + k).choices(letters[x], k=5)) for k in range(60)), x) for i in range(60) for x in letters]
    table = spark.createDataFrame([*rows, (900, None, "p"), (901, "12 34", "q"), (902, "", None)], "doc_id long, text string, lang string")
    network = language.fit_language_model(table.where("doc_id < 40"))
    got = language.predict_languages(table, network).where("doc_id >= 40").collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in got)


def test_language_is_learned_from_whole_texts():
    text = bytes(range(256)) * 3 + b"x" * 256 * 100 + b"end"
    drawn = language.spread_windows(text, 16)
    assert len(drawn) == 16 and bytes(drawn[0]) == text[:256] and bytes(drawn[-1]).rstrip() == b"end"
    assert (language.spread_windows(b"short", 16) == language.windows_of(b"short")).all()


def test_archives_return_what_was_written(spark, scratch):
    pages = spark.createDataFrame([(1, "u\r\nv", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "w", None), (4, "x", "WARC/1.1\r\n\r\n")], "page_id long, url string, html string")
    folder = os.path.join(scratch, "archives")
    warc.write_pages(pages, folder)
    got = {r.record_id: r for r in warc.read_archive(spark, folder).collect()}
    assert got["<urn:page:1>"].record_type == "revisit" and got["<urn:page:1>"].refers_to == "<urn:page:2>"
    assert bytes(got["<urn:page:2>"].payload).decode() == "<p>é</p>" and got["<urn:page:1>"].payload_bytes == 9
    assert bytes(got["<urn:page:3>"].payload) == b"" and bytes(got["<urn:page:4>"].payload) == b"WARC/1.1\r\n\r\n"
    assert warc.read_archive(spark, folder).where(F.col("record_type") == "revisit").count() == 1


def test_empty_tables(docs):
    none = docs.limit(0)
    assert passages.remove_repeated_passages(none).count() == 0
    assert near.near_duplicates(none).count() == 0
    assert quality.clean_lines(none).count() == 0
    assert templates.drop_recurring_lines(none).count() == 0
    assert sharding.assign_shards(none).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
