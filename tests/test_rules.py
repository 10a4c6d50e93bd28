"""Department recoding rules: first match wins, case-sensitive, nulls match nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicpay.operators import rules as rule_ops
from civicpay.plans.harmonize import harmonize_rows

CASES = [
    ("Chicago", "STREETS & SAN", "SANITATION"),
    ("Chicago", "MAYOR'S OFFICE", "MAYOR'S OFFICE"),
    ("Chicago", "POLICE BOARD", None),
    ("Chicago", "OEMC", "EMERGENCY"),
    ("Chicago", "AVIATION", None),
    ("NYC", "INDEPENDENT BUDGET OFFICE", "BUDGET & MGMT"),
    ("NYC", "OFFICE OF LABOR RELATIONS", "HUMAN RELATIONS"),
    ("NYC", "CAMPAIGN FINANCE BOARD", None),
    ("NYC", "HOUSING AND HEALTH SERVICES", "HEALTH"),
    ("NYC", "LAWN AND GROUNDS UNIT", "LAW"),
    ("NYC", "Police Department", None),
    ("NYC", "POLICE DEPARTMENT", "POLICE"),
    ("NYC", "NYC POLICE PENSION FUND", None),
    ("NYC", "ADMIN TRIALS AND HEARINGS", None),
    ("NYC", None, None),
    ("Chicago", None, None),
]


@pytest.fixture(scope="module")
def rules(spark, sf001):
    return spark.read.parquet(f"{sf001}/department_rules.parquet")


def recode_all(spark, rules, rule_set="as_published", keep=True, inline=True):
    out = {}
    for city in ("Chicago", "NYC"):
        names = spark.createDataFrame([(d,) for c, d, _ in CASES if c == city], "Department string")
        chosen = rule_ops.select_rules(rules, rule_set, city)
        if inline:
            named = rule_ops.apply_rules(names, chosen, keep_unmatched=keep)
        else:
            mapping = rule_ops.rule_mapping(names, chosen, "Department", "DepartmentName")
            named = names.join(mapping, "Department", "left")
        for r in named.collect():
            out[(city, r.Department)] = r.DepartmentName
    return out


def test_crosswalk_cases(spark, rules):
    got = recode_all(spark, rules)
    for city, dept, want in CASES:
        assert got[(city, dept)] == want, (city, dept)


def test_join_path_agrees_with_compiled_rules(spark, rules):
    compiled = recode_all(spark, rules, inline=True)
    joined = recode_all(spark, rules, inline=False)
    assert compiled == joined


def test_corrected_rules_map_the_hearings_agency(spark, rules):
    got = recode_all(spark, rules, rule_set="corrected")
    assert got[("NYC", "ADMIN TRIALS AND HEARINGS")] == "ADMIN HEARING"


def test_large_rule_sets_take_the_join_path(spark, rules, monkeypatch):
    monkeypatch.setattr(rule_ops, "MAX_INLINE_RULES", 3)
    rows = spark.createDataFrame(
        [("HOUSING AND HEALTH SERVICES", "T", 1), ("POLICE DEPARTMENT", "T", 2), ("ELSEWHERE", "T", 3), (None, "T", 4)],
        "Department string, Title string, Salary int",
    )
    chosen = rule_ops.select_rules(rules, "as_published", "NYC")
    assert rule_ops.collect_bounded_rules(chosen) is None
    named = rule_ops.apply_rules(rows, chosen)
    assert "Join" in named._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.Department, r.DepartmentName) for r in named.collect()) == [
        ("HOUSING AND HEALTH SERVICES", "HEALTH"),
        ("POLICE DEPARTMENT", "POLICE"),
    ]


def test_unknown_match_kind_is_rejected(spark):
    bad = [{"rule_id": 1, "rule_order": 1, "match_kind": "regex", "pattern": "X", "standard_name": "Y"}]
    with pytest.raises(ValueError):
        rule_ops.recode(F.col("Department"), bad)
    names = spark.createDataFrame([("ABC",)], "Department string")
    rules = spark.createDataFrame([(1, 1, "regex", "X", "Y")], "rule_id int, rule_order int, match_kind string, pattern string, standard_name string")
    with pytest.raises(Exception, match="unknown match_kind regex in rule 1"):
        rule_ops.rule_mapping(names, rules, "Department", "DepartmentName").collect()


def test_combined_rows_on_the_join_path_match(spark, sf001, monkeypatch):
    from civicpay.plans.harmonize import combined_rows
    from tests.oracle_support import same_rows

    inline = combined_rows(spark, sf001).toPandas()
    monkeypatch.setattr(rule_ops, "MAX_INLINE_RULES", 3)
    joined = combined_rows(spark, sf001)
    assert "Join" in joined._jdf.queryExecution().optimizedPlan().toString()
    ok, detail = same_rows(joined.toPandas(), inline)
    assert ok, detail


def test_harmonize_keeps_repeats_and_null_salaries(spark, rules):
    rows = spark.createDataFrame(
        [("POLICE", "OFFICER", None), ("POLICE", "OFFICER", None), ("AVIATION", "PILOT", 5)],
        "Department string, Title string, Salary int",
    )
    got = harmonize_rows(rows, rules, "Chicago").collect()
    assert [tuple(r) for r in got] == [("POLICE", "OFFICER", None), ("POLICE", "OFFICER", None)]


def test_sql_compiled_rules_equal_column_rules(spark):
    # Invented rules and names with quotes, backslashes and backticks.
    rules = [
        {"rule_id": 1, "rule_order": 2, "match_kind": "contains", "pattern": "O'BRIEN", "standard_name": "IT'S"},
        {"rule_id": 2, "rule_order": 1, "match_kind": "equals", "pattern": "A\\B", "standard_name": "BACK\\SLASH"},
        {"rule_id": 3, "rule_order": 3, "match_kind": "contains", "pattern": "`", "standard_name": "TICK"},
    ]
    names = spark.createDataFrame([("X O'BRIEN Y",), ("A\\B",), ("a`b",), ("none",), (None,)], "`odd name` string")
    got = rule_ops.with_rule_name(
        names.select(
            "odd name",
            rule_ops.recode_sql("odd name", rules).alias("sql"),
            rule_ops.recode(F.col("odd name"), rules).alias("col"),
        ),
        "odd name",
        "once",
        rules,
    ).collect()
    assert [r.sql for r in got] == [r.col for r in got] == [r.once for r in got]
    assert [r.col for r in got] == ["IT'S", "BACK\\SLASH", "TICK", None, None]


def test_large_and_small_rule_sets_name_alike(spark, monkeypatch):
    # Invented rules: ties in order, repeated patterns, empty, short and missing patterns, a missing name and order.
    rules = spark.createDataFrame(
        [
            (1, 5, "contains", "AB", "SHORT"),
            (2, 4, "contains", "ABCDE", "LONG"),
            (3, 4, "equals", "ABCDE", "TIE"),
            (4, 3, "contains", "XYZ", None),
            (5, 6, "contains", "ü", "UMLAUT"),
            (6, 2, "contains", None, "NOTHING"),
            (7, None, "equals", "FIRST", "NO ORDER"),
            (8, 1, "equals", "FIRST", "ORDER"),
            (9, 6, "contains", "ü", "LATER"),
            (10, 9, "equals", "", "EMPTY"),
        ],
        "rule_id int, rule_order int, match_kind string, pattern string, standard_name string",
    )
    names = ["AB", "xABx", "ABCDE", "ABCDEF", "XYZ AB", "Büro", "FIRST", "", "ab", "nothing", None, "AB", "ABDE"]
    rows = spark.createDataFrame([(n,) for n in names], "Department string")
    for more in ([], [(11, 10, "contains", "", "REST")]):
        all_rules = rules.union(spark.createDataFrame(more, rules.schema))
        for keep in (True, False):
            monkeypatch.setattr(rule_ops, "MAX_INLINE_RULES", 500)
            compiled = rule_ops.apply_rules(rows, all_rules, keep_unmatched=keep).collect()
            monkeypatch.setattr(rule_ops, "MAX_INLINE_RULES", 3)
            joined = rule_ops.apply_rules(rows, all_rules, keep_unmatched=keep).collect()
            assert sorted(map(str, compiled)) == sorted(map(str, joined))
            assert len(compiled) == len(names) if keep else all(r.DepartmentName for r in compiled)


def test_rules_are_looked_up_by_equality_only(spark, rules):
    names = spark.createDataFrame([(d,) for _, d, _ in CASES], "Department string")
    mapping = rule_ops.rule_mapping(names, rule_ops.select_rules(rules, "as_published", "NYC"), "Department", "DepartmentName")
    plan = mapping._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("seed", range(3))
def test_substrings_are_found_as_by_comparing_all_pairs(spark, seed):
    import random

    from civicpay.operators.substrings import containing_texts

    draw = random.Random(seed)
    texts = ["".join(draw.choices("abü", k=draw.randrange(12))) for _ in range(60)] + [None]
    patterns = ["".join(draw.choices("abü", k=draw.randrange(6))) for _ in range(40)] + [None, "zzz"]
    found = containing_texts(spark.createDataFrame([(t,) for t in texts], "a string"), spark.createDataFrame([(p,) for p in patterns], "b string"))
    want = {(t, p) for t in texts for p in patterns if t is not None and p is not None and p in t}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want
