"""Title matching against a comparison of all pairs, on titles made up for these tests."""

from __future__ import annotations

import random
import re

from civicpay.functions.fingerprint import row_fingerprint
from civicpay.plans import cleaning
from tests.fixture_tables import nyc_frame

SCHEMA = "Department string, Title string, Salary int"


def words(title: str) -> set[str]:
    return set(re.findall(r"[^\W_]+", title.lower()))


def random_titles(seed: int, count: int) -> list[str]:
    """Titles of one to seven words, of which a few are very common."""
    rng = random.Random(seed)
    pool = ["of", "the", "senior"] * 8 + [f"w{i}" for i in range(40)]
    return [rng.choice([" ", "-", " / "]).join(rng.choices(pool, k=rng.randint(1, 7))) for _ in range(count)] + ["--", "Épi 2", "only here"][: seed + 1]


def test_repeats_are_rows_with_all_columns_equal(spark):
    row = ("2019", "LAW DEPARTMENT", "CLERK", "ACTIVE", "per Annum", "100")
    once = nyc_frame(spark, [row, row])  # two people
    apart = once.limit(1).fillna({"mid_init": ""})  # null and empty text differ
    other = nyc_frame(spark, [("2018", "LAW DEPARTMENT", "CLERK", "ACTIVE", "per Annum", "n/a")])
    got = {r.Year: tuple(r)[1:] for r in cleaning.repeat_impact(once.union(once).union(apart).union(other)).collect()}
    assert got == {2019: (5, 2, 500, 200, 0.4), 2018: (1, 0, 0, 0, None)}


def test_fingerprints_keep_values_in_their_columns(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("", "a"), ("a", ""), ("1:a", ""), ("", "1:a"), ("-", None), (None, "-")], "a string, b string")
    assert rows.select(row_fingerprint(rows)).distinct().count() == 8
