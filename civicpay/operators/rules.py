"""Ordered recoding rules: map source names to standard names, first match wins.

Rules are data (`department_rules`): each row has a rule set, a city, a priority `rule_order`
(lower wins), a `match_kind` of `equals` (whole value) or `contains` (substring), a `pattern`
and the `standard_name` it gives. Both kinds are case-sensitive and a null value matches nothing.

A rule set is small and fixed, so the default path reads it once (bounded by
`MAX_INLINE_RULES`) and compiles it into one `CASE WHEN` column. Recoding then runs inside the
scan-filter-project stage of the data with no shuffle and no join. Beyond the bound, the distinct
source names are looked up among the rules: whole values by an equi-join, substrings through an
index of short substrings (`operators.substrings`). Both ways give the same names.

Of two rules with equal `rule_order`, the smaller `rule_id` wins; nulls come first in both. A rule
without a pattern matches nothing, and one without a standard name leaves what it matches unnamed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from civicpay.operators.joins import join_group_rows
from civicpay.operators.substrings import containing_texts

# Largest rule set compiled into a single expression; larger sets are joined instead.
MAX_INLINE_RULES = 500

RULE_COLUMNS = ("rule_id", "rule_order", "match_kind", "pattern", "standard_name")


def select_rules(rules: DataFrame, rule_set: str, city: str) -> DataFrame:
    """The rules of one rule set and city."""
    return rules.filter((F.col("rule_set") == F.lit(rule_set)) & (F.col("city") == F.lit(city))).select(*RULE_COLUMNS)


def _in_order(rules: Sequence[Row | dict]) -> list[Row | dict]:
    """Rules in the order they are tried, nulls first as Spark sorts them."""
    return sorted(rules, key=lambda r: [(r[k] is not None, r[k]) for k in ("rule_order", "rule_id")])


def recode(value: Column, rules: Sequence[Row | dict], default: Column | str | None = None) -> Column:
    """One CASE column: the standard name of the first matching rule, else `default` (null).

    Rules are tried by (rule_order, rule_id); alternatives sharing an order give the same name.
    """

    def get(r, k):
        return r[k]

    expr: Column | None = None
    for r in _in_order(rules):
        kind, pattern, name = get(r, "match_kind"), get(r, "pattern"), get(r, "standard_name")
        if kind == "equals":
            cond = value == F.lit(pattern)
        elif kind == "contains":
            cond = value.contains(F.lit(pattern))
        else:
            raise ValueError(f"unknown match_kind {kind!r} in rule {get(r, 'rule_id')}")
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    if default is not None:
        fallback = F.lit(default) if isinstance(default, str) else default
        return expr.otherwise(fallback) if expr is not None else fallback
    return (expr if expr is not None else F.lit(None)).cast("string")


def sql_literal(text: str | None) -> str:
    """A Spark SQL string literal for any text (backslashes and quotes escaped)."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _case_sql(ref: str, rules: Sequence[Row | dict]) -> str | None:
    branches = []
    for r in _in_order(rules):
        kind, pattern, name = r["match_kind"], r["pattern"], r["standard_name"]
        if kind == "equals":
            cond = f"{ref} = {sql_literal(pattern)}"
        elif kind == "contains":
            cond = f"contains({ref}, {sql_literal(pattern)})"
        else:
            raise ValueError(f"unknown match_kind {kind!r} in rule {r['rule_id']}")
        branches.append(f"WHEN {cond} THEN {sql_literal(name)}")
    return "CASE " + " ".join(branches) + " END" if branches else None


def _column_ref(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def recode_sql(column: str, rules: Sequence[Row | dict]) -> Column:
    """`recode` of a named column, compiled as one SQL CASE expression.

    Equivalent to `recode(F.col(column), rules)`, built in one call instead of one per clause.
    """
    case = _case_sql(_column_ref(column), rules)
    return F.expr(case) if case else F.lit(None).cast("string")


def with_rule_name(df: DataFrame, source: str, target: str, rules: Sequence[Row | dict]) -> DataFrame:
    """Add column `target`: `recode_sql(source, rules)`, evaluated once per row.

    A filter on a projected column is pushed below the projection that cleans the source name,
    and Catalyst then repeats the cleanup inside every CASE branch of the pushed filter. A
    one-row `inline` generator produces the column instead: filters on generator output stay
    above it, so the CASE runs once per row, still inside whole-stage code generation.
    """
    name = recode_sql(source, rules).alias(target)
    return df.select("*", F.inline(F.array(F.struct(name))))


def collect_bounded_rules(rules: DataFrame, limit: int | None = None) -> list[Row] | None:
    """The rule rows when there are at most `limit` (default `MAX_INLINE_RULES`), else None.

    Never reads more than limit + 1 rows.
    """
    limit = MAX_INLINE_RULES if limit is None else limit
    rows = rules.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def rule_mapping(values: DataFrame, rules: DataFrame, source: str, target: str) -> DataFrame:
    """Map each distinct non-null source value that a rule matches to its standard name.

    The distinct values are few (one per department name) and only those are looked up, never
    the rows. A rule of an unknown kind is an error.
    """
    names = values.select(F.col(source).alias("text")).where(F.col("text").isNotNull()).distinct()
    unknown = F.concat(F.lit("unknown match_kind "), F.coalesce("match_kind", F.lit("null")), F.lit(" in rule "), F.col("rule_id").cast("string"))
    known = F.when(F.col("match_kind").isin("equals", "contains"), F.col("match_kind")).otherwise(F.raise_error(unknown))
    # Of rules with the same pattern only the first can win.
    first = F.min(F.struct("rule_order", "rule_id", "standard_name")).alias("rule")
    patterns = rules.groupBy(known.alias("match_kind"), "pattern").agg(first)
    whole = patterns.where("match_kind = 'equals'").select(F.col("pattern").alias("text"), "rule")
    part = patterns.where("match_kind = 'contains'").select("pattern", "rule")
    matches = names.join(whole, "text").unionByName(containing_texts(names, part.select("pattern")).join(part, "pattern").select("text", "rule"))
    return matches.groupBy(F.col("text").alias(source)).agg(F.min("rule").getField("standard_name").alias(target))


def apply_rules(
    df: DataFrame,
    rules: DataFrame | Sequence[Row],
    source: str = "Department",
    target: str = "DepartmentName",
    keep_unmatched: bool = False,
) -> DataFrame:
    """Add the standard name of each row; rows without a match are dropped unless kept.

    `rules` is a rule DataFrame, or rule rows already read. With a bounded rule set this is a
    projection in the same stage as the scan; otherwise a join against the per-name mapping
    (which adaptive execution broadcasts when it is small).
    """
    rows = list(rules) if not isinstance(rules, DataFrame) else collect_bounded_rules(rules)
    if rows is not None:
        if keep_unmatched:
            return df.withColumn(target, recode_sql(source, rows))
        return with_rule_name(df, source, target, rows).filter(F.col(target).isNotNull())
    # One row per distinct source name: broadcast when its size allows, salted beyond, so the
    # rows of a very common name (a third of all rows) are not funnelled into one task.
    mapping = rule_mapping(df, rules, source, target)
    return join_group_rows(df, mapping if keep_unmatched else mapping.where(F.col(target).isNotNull()), [source], "left" if keep_unmatched else "inner")
