"""Quality votes: brute-force neighbours and held-out accuracy on texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from civicpay.llm import votes

SCHEMA = "doc_id long, text string, label int, score string"


def prose(rng: random.Random, words: int = 60) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)).capitalize() + "."


def debris(rng: random.Random) -> str:
    text = prose(rng)
    return rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", "### "), " ".join([text.split()[0]] * 60), text.replace(" ", " | ")])


def rows(count: int) -> list[tuple]:
    rng = random.Random(5)
    return [(i, prose(rng) if i % 3 else debris(rng), int(i % 3 > 0), "own") for i in range(count)]


def test_held_out_texts_are_told_apart(spark):
    table = spark.createDataFrame([*rows(300), (900, None, 1, ""), (901, "", 0, ""), (902, " \n", None, ""), (903, "word " * 300_000, None, "")], SCHEMA)
    voters = votes.fit_voters(table.where("doc_id < 200"))
    got = {r.doc_id: r for r in votes.score_quality(table, voters).collect()}
    assert len(got) == 304 and all(0 <= r.score <= 1 for r in got.values())
    assert all((got[i].score >= 0.5) == bool(i % 3) for i in range(200, 300))
    assert all(abs(got[i].score - voters.labels.mean()) < 1e-6 for i in (900, 901, 902)) and got[903].score < 0.5


def test_votes_equal_a_comparison_with_every_labelled_text():
    texts = pa.array([r[1] for r in rows(120)])
    weights = votes.term_weights(texts)
    basis = np.linalg.svd(weights[:80], full_matrices=False)[2][: votes.LATENT].T
    voters = votes.Voters(basis, weights[:0], np.array([r[2] for r in rows(80)], float))
    voters.vectors = voters.latent(weights[:80])
    got = voters.scores(weights, 5)
    for i, w in enumerate(weights):
        own = w @ basis
        others = [v @ basis for v in weights[:80]]
        cosine = sorted(((float(o @ own / np.linalg.norm(o) / np.linalg.norm(own)), k) for k, o in enumerate(others)), reverse=True)
        if cosine[4][0] - cosine[5][0] > 1e-5:
            share = sum(c * voters.labels[k] for c, k in cosine[:5]) / sum(c for c, _ in cosine[:5])
            assert abs(share - got[i]) < 1e-4


def test_a_text_has_the_same_terms_beside_any_others():
    texts = ["", None, "a", "ab", "One word.", "same same same", "é ß"]
    together = votes.term_weights(pa.array(texts))
    assert all((votes.term_weights(pa.array([t], pa.string())) == together[i]).all() for i, t in enumerate(texts))
    assert np.allclose(np.linalg.norm(together, axis=1), [0, 0, 1, 1, 1, 1, 1])


def test_nothing_labelled_and_nothing_to_score(spark):
    table = spark.createDataFrame(rows(3), SCHEMA)
    assert votes.fit_voters(table.limit(0)) is None
    assert {r.score for r in votes.score_quality(table, None).collect()} == {0.5}
    assert votes.score_quality(table.limit(0), votes.fit_voters(table)).count() == 0
