"""Harmonizing department names across the two cities, and the combined table.

Rules come from `department_rules`: the `as_published` set reproduces the original comparison,
the `corrected` set maps the administrative hearings agency to the Chicago name. The recoding
compiles into one CASE column in the cleaning stage (see `operators.rules`), so harmonized and
combined rows come out of a single scan of each raw table with no shuffle.

The set of standard names is bounded by the rule table, which is fixed; per-department
aggregates are therefore small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpay.operators.relational import sorted_domain, union_all
from civicpay.operators import rules as rule_ops
from civicpay.operators.rules import RULE_COLUMNS, apply_rules, collect_bounded_rules, select_rules
from civicpay.operators.substrings import containing_texts
from civicpay.plans import cleaning
from civicpay.plans.cleaning import CLEANED_SOURCES_SQL
from civicpay.sources import tables
from civicpay.sources.catalog import DELIVERY

AS_PUBLISHED = "as_published"
CORRECTED = "corrected"
CHICAGO = "Chicago"
NYC = "NYC"

COMBINED_COLUMNS = ("City", "DepartmentName", "Title", "Salary")


def harmonize_rows(
    cleaned: DataFrame, rules: DataFrame, city: str, rule_set: str = AS_PUBLISHED, rule_rows: list | None = None
) -> DataFrame:
    """Standard department name for each cleaned row; unmatched and null departments dropped.

    A delivery column of the cleaned rows is kept.

    `rule_rows` may carry the rule set's rows already read (see `read_rule_set`).
    """
    if rule_rows is not None:
        chosen = [r for r in rule_rows if r["city"] == city]
    else:
        chosen = select_rules(rules, rule_set, city)
    named = apply_rules(cleaned, chosen, "Department", "DepartmentName")
    return named.select("DepartmentName", "Title", "Salary", *(c for c in cleaned.columns if c == DELIVERY))


# Rule rows already read, by (fingerprint of the rule files, rule set, inline bound).
_RULE_ROWS: dict[tuple[str, str, int], list | None] = {}


def cached_rule_set(spark: SparkSession, data_dir: str, rule_set: str) -> list | None:
    """`read_rule_set` of a data folder's rule table, read again only when its files change."""
    fingerprint = tables.input_fingerprint(spark, data_dir, (tables.DEPARTMENT_RULES,))
    key = (fingerprint, rule_set, rule_ops.MAX_INLINE_RULES)
    if key not in _RULE_ROWS:
        _RULE_ROWS[key] = read_rule_set(tables.department_rules(spark, data_dir), rule_set)
    return _RULE_ROWS[key]


def read_rule_set(rules: DataFrame, rule_set: str) -> list | None:
    """All cities' rows of one rule set in one small read, or None beyond the inline bound."""
    one_set = rules.filter(F.col("rule_set") == F.lit(rule_set)).select("city", *RULE_COLUMNS)
    rows = collect_bounded_rules(one_set, 2 * rule_ops.MAX_INLINE_RULES)
    if rows is None:
        return None
    per_city: dict[str, int] = {}
    for r in rows:
        per_city[r["city"]] = per_city.get(r["city"], 0) + 1
    return rows if max(per_city.values(), default=0) <= rule_ops.MAX_INLINE_RULES else None


def combine(frames: dict[str, DataFrame]) -> DataFrame:
    """Tag each city's harmonized rows with the city and stack them, repeats and deliveries kept."""
    columns = [c for c in ("DepartmentName", "Title", "Salary", DELIVERY) if all(c in df.columns for df in frames.values())]
    tagged = [df.select(F.lit(city).alias("City"), *columns) for city, df in frames.items()]
    return union_all(*tagged)


def harmonized_chicago_rows(
    spark: SparkSession, data_dir: str, rule_set: str = AS_PUBLISHED, rule_rows: list | None = None
) -> DataFrame:
    rules = tables.department_rules(spark, data_dir)
    if rule_rows is None:
        rule_rows = cached_rule_set(spark, data_dir, rule_set)
    return harmonize_rows(cleaning.clean_chicago(spark, data_dir), rules, CHICAGO, rule_set, rule_rows)


def harmonized_nyc_rows(
    spark: SparkSession, data_dir: str, rule_set: str = AS_PUBLISHED, rule_rows: list | None = None
) -> DataFrame:
    rules = tables.department_rules(spark, data_dir)
    if rule_rows is None:
        rule_rows = cached_rule_set(spark, data_dir, rule_set)
    return harmonize_rows(cleaning.clean_nyc_2019(spark, data_dir), rules, NYC, rule_set, rule_rows)


def combined_rows(spark: SparkSession, data_dir: str, rule_set: str = AS_PUBLISHED) -> DataFrame:
    """The combined table (City, DepartmentName, Title, Salary) as a lazy plan.

    The rule set is read once for both cities. The plan stays lazy so a later `City` filter
    removes the other city's branch of the union entirely.
    """
    rule_rows = cached_rule_set(spark, data_dir, rule_set)
    return combine(
        {
            NYC: harmonized_nyc_rows(spark, data_dir, rule_set, rule_rows),
            CHICAGO: harmonized_chicago_rows(spark, data_dir, rule_set, rule_rows),
        }
    )


def shared_department_rows(combined: DataFrame) -> DataFrame:
    """Combined rows whose standard department occurs in both cities.

    The shared names are found by an aggregate (one row per standard name, bounded by the rule
    table) and applied with a broadcast semi join, so no row moves across the network.
    """
    cities = F.count_distinct(F.col("City"))
    shared = (
        combined.filter(F.col("City").isin(NYC, CHICAGO))
        .groupBy("DepartmentName")
        .agg(cities.alias("cities"))
        .filter(F.col("cities") == F.lit(2))
        .select("DepartmentName")
    )
    return combined.join(F.broadcast(shared), "DepartmentName", "left_semi").select(*COMBINED_COLUMNS)


def keyword_candidates(departments: DataFrame, keywords: DataFrame) -> DataFrame:
    """Pairs (keyword, Department) where the keyword occurs in the department name.

    Both sides are deduplicated first; names and keywords meet through an index of short
    substrings, so not every name is compared with every keyword.
    """
    found = containing_texts(departments.select("Department"), keywords.select("pattern"))
    return found.select(F.col("pattern").alias("keyword"), F.col("text").alias("Department"))


def crosswalk_rows(cleaned: DataFrame, rules: DataFrame, city: str, rule_set: str = AS_PUBLISHED) -> DataFrame:
    """Per distinct source department (null included): its standard name or null, and its rows."""
    counts = cleaned.groupBy("Department").agg(F.count(F.lit(1)).alias("rows"))
    named = apply_rules(counts, select_rules(rules, rule_set, city), "Department", "DepartmentName", keep_unmatched=True)
    return named.select(F.lit(city).alias("City"), "Department", "DepartmentName", "rows")


# Queries over a data directory -------------------------------------------------------------


def harmonize_chicago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned Chicago rows with the standard department name (as-published rules)."""
    return harmonized_chicago_rows(spark, data_dir, AS_PUBLISHED)


def harmonize_nyc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned 2019 NYC rows with the standard department name (as-published rules)."""
    return harmonized_nyc_rows(spark, data_dir, AS_PUBLISHED)


def harmonize_nyc_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned 2019 NYC rows with the standard department name (corrected rules)."""
    return harmonized_nyc_rows(spark, data_dir, CORRECTED)


def harmonized_department_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's standard department names, ascending."""
    return sorted_domain(combined_rows(spark, data_dir), "City", "DepartmentName")


def shared_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined rows of departments present in both cities."""
    return shared_department_rows(combined_rows(spark, data_dir))


def department_keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC agency names containing each NYC rule pattern, to help write crosswalk rules."""
    rules = tables.department_rules(spark, data_dir).filter(F.col("city") == F.lit(NYC))
    return keyword_candidates(cleaning.clean_nyc_2019(spark, data_dir), rules)


def department_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source department names map to which standard name, with their cleaned rows."""
    rules = tables.department_rules(spark, data_dir)
    return crosswalk_rows(cleaning.clean_chicago(spark, data_dir), rules, CHICAGO).unionByName(
        crosswalk_rows(cleaning.clean_nyc_2019(spark, data_dir), rules, NYC)
    )


# Expected answers as DuckDB SQL ---------------------------------------------------------


def _harmonize_sql(source: str, city: str, rule_set: str) -> str:
    return f"""
  SELECT m.standard_name AS DepartmentName, s.Title, s.Salary
  FROM {source} s
  JOIN (
    SELECT d.Department, first(r.standard_name ORDER BY r.rule_order, r.rule_id) AS standard_name
    FROM (SELECT DISTINCT Department FROM {source} WHERE Department IS NOT NULL) d
    JOIN department_rules r
      ON r.rule_set = '{rule_set}' AND r.city = '{city}'
     AND ((r.match_kind = 'equals' AND d.Department = r.pattern)
          OR (r.match_kind = 'contains' AND contains(d.Department, r.pattern)))
    GROUP BY d.Department
  ) m ON s.Department = m.Department
"""


COMBINED_SQL = (
    CLEANED_SOURCES_SQL
    + ", chicago_h AS ("
    + _harmonize_sql("chicago", CHICAGO, AS_PUBLISHED)
    + "), nyc_h AS ("
    + _harmonize_sql("nyc", NYC, AS_PUBLISHED)
    + "), nyc_h_corrected AS ("
    + _harmonize_sql("nyc", NYC, CORRECTED)
    + """), combined AS (
  SELECT 'NYC' AS City, DepartmentName, Title, Salary FROM nyc_h
  UNION ALL
  SELECT 'Chicago' AS City, DepartmentName, Title, Salary FROM chicago_h
)
"""
)

HARMONIZE_CHICAGO_SQL = COMBINED_SQL + "SELECT DepartmentName, Title, Salary FROM chicago_h"
HARMONIZE_NYC_SQL = COMBINED_SQL + "SELECT DepartmentName, Title, Salary FROM nyc_h"
HARMONIZE_NYC_CORRECTED_SQL = COMBINED_SQL + "SELECT DepartmentName, Title, Salary FROM nyc_h_corrected"
COMBINE_CITIES_SQL = COMBINED_SQL + "SELECT City, DepartmentName, Title, Salary FROM combined"
HARMONIZED_DEPARTMENT_LIST_SQL = (
    COMBINED_SQL + "SELECT DISTINCT City, DepartmentName FROM combined ORDER BY City, DepartmentName"
)
SHARED_DEPARTMENTS_SQL = (
    COMBINED_SQL
    + """SELECT City, DepartmentName, Title, Salary FROM combined
WHERE DepartmentName IN (SELECT DepartmentName FROM combined GROUP BY DepartmentName
                         HAVING count(DISTINCT City) = 2)"""
)
DEPARTMENT_KEYWORD_CANDIDATES_SQL = (
    COMBINED_SQL
    + """SELECT DISTINCT k.pattern AS keyword, d.Department
FROM (SELECT DISTINCT pattern FROM department_rules WHERE city = 'NYC') k
JOIN (SELECT DISTINCT Department FROM nyc WHERE Department IS NOT NULL) d
  ON contains(d.Department, k.pattern)"""
)


def _crosswalk_sql(source: str, city: str) -> str:
    return f"""
SELECT '{city}' AS City, c.Department,
       (SELECT first(r.standard_name ORDER BY r.rule_order, r.rule_id) FROM department_rules r
        WHERE r.rule_set = 'as_published' AND r.city = '{city}'
          AND ((r.match_kind = 'equals' AND c.Department = r.pattern)
               OR (r.match_kind = 'contains' AND contains(c.Department, r.pattern)))) AS DepartmentName,
       c.rows
FROM (SELECT Department, count(*) AS rows FROM {source} GROUP BY Department) c
"""


DEPARTMENT_CROSSWALK_SQL = (
    COMBINED_SQL + _crosswalk_sql("chicago", CHICAGO) + " UNION ALL " + _crosswalk_sql("nyc", NYC)
)
