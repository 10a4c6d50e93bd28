"""The end-to-end jobs: land, clean, compare, profile, refresh the dashboard, reload a year.

Each job publishes through a `Publisher` (catalog tables replaced atomically, plus CSV copies)
and returns its main published table read back. Steps report their names to an optional
`on_step` callback after they complete, which is how callers observe progress.

A rerun recomputes and republishes every output from the inputs, so a job stopped part way is
restarted by running it again: no cleanup, no partial table visible, no doubled rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpay.operators.ranking import extreme_groups
from civicpay.operators.relational import sorted_domain, union_all
from civicpay.plans import cleaning, cohorts, dashboard, harmonize
from civicpay.plans.profiling import profile_sources
from civicpay.sources import city_files, tables
from civicpay.sources.catalog import DELIVERY, Publisher
from civicpay.sources.staging import staged

StepCallback = Callable[[str], None]

# Columns the cleaning job reads from each extract; an extract missing any of them is refused.
REQUIRED_COLUMNS = {
    tables.CHICAGO_PAYROLL: ("department", "job_titles", "full_or_part_time", "salary_or_hourly", "annual_salary"),
    tables.NYC_PAYROLL: (
        "fiscal_year",
        "agency_name",
        "title_description",
        "leave_status_as_of_june_30",
        "base_salary",
        "pay_basis",
    ),
    tables.NYC_POSTINGS: (
        "posting_date",
        "agency",
        "business_title",
        "salary_range_from",
        "salary_range_to",
        "full_time_part_time_indicator",
        "salary_frequency",
    ),
}

CLEANED_DATASETS = ("chicago", "nyc", "nyc_history", "nyc_jobs")
COMPARISON_INPUTS = (tables.NYC_PAYROLL, tables.CHICAGO_PAYROLL, tables.DEPARTMENT_RULES)
ALL_SOURCES_COLUMNS = ("dataset", "Year", "Department", "Title", "Salary")


def _done(on_step: StepCallback | None, step: str) -> None:
    if on_step is not None:
        on_step(step)


def _publisher(spark: SparkSession, publisher: Publisher | None) -> Publisher:
    return publisher or Publisher.for_session(spark)


# Landing ---------------------------------------------------------------------------------------


def land_extract(
    publisher: Publisher, raw: DataFrame, name: str, required: tuple[str, ...], source: str | None = None
) -> DataFrame:
    """Land one extract unchanged if it has the required columns; one summary row either way.

    `source` identifies the extract's files (see `tables.input_fingerprint`); an extract already
    landed from the same files is not copied again.
    """
    missing = sorted(set(required) - set(raw.columns))
    target = f"raw_{name}"
    if missing:
        counted = raw
    elif source is not None and publisher.built_from(target) == source:
        counted = publisher.read(target)
    else:
        counted = publisher.publish(raw, target, csv=False, source=source)
    missing_col = F.array(*[F.lit(m) for m in missing]).cast("array<string>")
    return counted.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", missing_col.alias("missing_columns")
    )


def ingest_raw_extracts(spark: SparkSession, data_dir: str, publisher: Publisher | None = None) -> DataFrame:
    """Check and land the three raw extracts; returns (table_name, rows, missing_columns)."""
    pub = _publisher(spark, publisher)
    summaries = [
        land_extract(
            pub,
            tables.read_source(spark, data_dir, name),
            name,
            REQUIRED_COLUMNS[name],
            tables.input_fingerprint(spark, data_dir, (name,)),
        )
        for name in tables.RAW_EXTRACTS
    ]
    return union_all(*summaries)


def ingest_csv_extracts(spark: SparkSession, csv_dir: str, publisher: Publisher | None = None) -> DataFrame:
    """Check and land the cities' CSV files (`{name}.csv` files or folders) as tables.

    Returns (table_name, rows, missing_columns); a file lacking a column is not landed.
    """
    pub = _publisher(spark, publisher)
    summaries = []
    for name in tables.RAW_EXTRACTS:
        path = city_files.csv_path(csv_dir, name)
        source = tables.files_fingerprint(spark, {name: path})
        summaries.append(land_extract(pub, city_files.read_city_file(spark, path), name, REQUIRED_COLUMNS[name], source))
    return union_all(*summaries)


def clean_city_csv_files(spark: SparkSession, csv_dir: str, publisher: Publisher | None = None) -> DataFrame:
    """The cleaning job from the cities' own CSV files: land them as raw tables, clean those.

    `csv_dir` holds `chicago_payroll.csv`, `nyc_payroll.csv` and `nyc_postings.csv`, files or folders
    of parts, under the headers that the cities publish. If a file lacks a header that cleaning needs,
    nothing is landed and the error names the file and the header. A file landed before and unchanged
    since is not read again. Returns what `clean_all_sources` returns.
    """
    pub = _publisher(spark, publisher)
    paths = {name: city_files.csv_path(csv_dir, name) for name in tables.RAW_EXTRACTS}
    files = {name: city_files.read_city_file(spark, path) for name, path in paths.items()}
    city_files.refuse_missing_headers({paths[name]: (df.columns, city_files.NEEDED_HEADERS[name]) for name, df in files.items()})
    landed = {}
    for name, df in files.items():
        source = tables.files_fingerprint(spark, {name: paths[name]})
        if pub.built_from(f"raw_{name}") != source:
            pub.publish(df, f"raw_{name}", csv=False, source=source)
        landed[name] = pub.read(f"raw_{name}")
    return _all_sources(publish_cleaned(pub, landed, tables.files_fingerprint(spark, paths)))


# Cleaning job ----------------------------------------------------------------------------------


def _all_sources(frames: dict[str, DataFrame]) -> DataFrame:
    out = []
    for dataset, df in frames.items():
        year = F.col("Year") if "Year" in df.columns else F.lit(None).cast("string")
        out.append(
            df.select(
                F.lit(dataset).alias("dataset"),
                year.alias("Year"),
                "Department",
                "Title",
                F.col("Salary").cast("double").alias("Salary"),
            )
        )
    return union_all(*out)


def publish_cleaned(
    pub: Publisher, raw: Mapping[str, DataFrame], source: str | None, on_step: StepCallback | None = None, resume: bool = False
) -> dict[str, DataFrame]:
    """Clean the three raw tables and publish `chicago`, `nyc`, `nyc_history`, `nyc_jobs`.

    The NYC payroll is scanned once: its kept rows are staged as Parquet with a flag for the raw
    fiscal year, and both NYC datasets are written from that stage. The history is stored
    partitioned by Year; both NYC datasets are also partitioned by delivery, so that correction files can be
    taken in later. Every table records the `source` it was built from; with `resume`, tables already
    published from the same source are kept and only the missing ones are built (each table is
    published atomically, so a kept table is complete).
    """

    def current(name: str) -> bool:
        return resume and pub.built_from(name) == source

    if current("nyc_history") and current("nyc"):
        _done(on_step, "read_nyc_payroll")
        _done(on_step, "nyc_history")
        _done(on_step, "nyc")
    else:
        with staged(delivered_nyc_rows(raw[tables.NYC_PAYROLL])) as nyc_rows:
            _done(on_step, "read_nyc_payroll")
            if not current("nyc_history"):
                pub.publish(nyc_rows.drop("in_year"), "nyc_history", partition_by=("Year", DELIVERY), source=source)
            _done(on_step, "nyc_history")
            if not current("nyc"):
                pub.publish(nyc_rows.where("in_year").drop("in_year", "Year"), "nyc", partition_by=(DELIVERY,), source=source)
            _done(on_step, "nyc")
    if not current("chicago"):
        pub.publish(cleaning.clean_chicago_rows(raw[tables.CHICAGO_PAYROLL]), "chicago", source=source)
    _done(on_step, "chicago")
    if not current("nyc_jobs"):
        pub.publish(cleaning.clean_postings_rows(raw[tables.NYC_POSTINGS]), "nyc_jobs", source=source)
    _done(on_step, "nyc_jobs")
    columns = ("Year", "Department", "Title", "Salary")
    published = {name: pub.read(name) for name in CLEANED_DATASETS}
    return {name: df.select(*(c for c in columns if c in df.columns)) for name, df in published.items()}


def delivered_nyc_rows(raw: DataFrame) -> DataFrame:
    """The cleaned NYC history with each row's delivery, and whether its raw fiscal year is the compared one."""
    in_year = F.coalesce(F.col("fiscal_year") == F.lit(cleaning.NYC_YEAR), F.lit(False))
    return raw.filter(cleaning.nyc_keep()).select(*cleaning.nyc_columns(), cleaning.delivery_of(raw), in_year.alias("in_year"))


def run_cleaning_job(
    spark: SparkSession,
    data_dir: str,
    publisher: Publisher | None = None,
    on_step: StepCallback | None = None,
    resume: bool = False,
) -> dict[str, DataFrame]:
    """Clean the three extracts of a data folder and publish the results (see `publish_cleaned`)."""
    raw = {name: tables.read_source(spark, data_dir, name) for name in tables.RAW_EXTRACTS}
    source = tables.input_fingerprint(spark, data_dir, tables.RAW_EXTRACTS)
    return publish_cleaned(_publisher(spark, publisher), raw, source, on_step, resume)


def clean_all_sources(spark: SparkSession, data_dir: str, publisher: Publisher | None = None) -> DataFrame:
    """The cleaning job; returns the four published datasets stacked with a `dataset` column."""
    return _all_sources(run_cleaning_job(spark, data_dir, publisher))


class StopRequested(RuntimeError):
    """Raised by a step callback to stop a job between steps."""


def resume_clean_after_stop(
    spark: SparkSession, data_dir: str, publisher: Publisher | None = None, stop_after: str = "nyc"
) -> DataFrame:
    """Run the cleaning job, stop it after step `stop_after`, then restart it to completion.

    The restart resumes: tables the stopped run already published from the same extracts are
    kept, the others are built. Returns the four published datasets read back.
    """
    pub = _publisher(spark, publisher)

    def stop(step: str) -> None:
        if step == stop_after:
            raise StopRequested(step)

    try:
        run_cleaning_job(spark, data_dir, pub, on_step=stop)
    except StopRequested:
        pass
    run_cleaning_job(spark, data_dir, pub, resume=True)
    return _all_sources({d: pub.read(d) for d in CLEANED_DATASETS}).select(*ALL_SOURCES_COLUMNS)


def reload_year(publisher: Publisher, raw_nyc: DataFrame, year: str) -> DataFrame:
    """Replace one Year of the published NYC history from the raw extract.

    The raw scan is narrowed with a substring filter the Parquet reader can apply before the
    exact comparison on the trimmed text.
    """
    rows = delivered_nyc_rows(raw_nyc.filter(F.col("fiscal_year").contains(year))).filter(F.col("Year") == F.lit(year))
    rows = rows.select("Year", "Department", "Title", "Salary", *(c for c in publisher.partition_columns("nyc_history") if c == DELIVERY))
    return publisher.replace_partition(rows, "nyc_history", "Year", year).drop(DELIVERY)


def reload_payroll_year(
    spark: SparkSession, data_dir: str, publisher: Publisher | None = None, year: str = cleaning.NYC_YEAR
) -> DataFrame:
    """Publish the NYC history, then reload one fiscal year of it twice (idempotent)."""
    pub = _publisher(spark, publisher)
    raw = tables.nyc_payroll(spark, data_dir)
    pub.publish(delivered_nyc_rows(raw).drop("in_year"), "nyc_history", partition_by=("Year", DELIVERY))
    reload_year(pub, raw, year)
    return reload_year(pub, raw, year)


def reload_published_year(
    spark: SparkSession, data_dir: str, publisher: Publisher | None = None, year: str = cleaning.NYC_YEAR
) -> DataFrame:
    """Reload one fiscal year of the history that is published, leaving the other years as they are."""
    return reload_year(_publisher(spark, publisher), tables.nyc_payroll(spark, data_dir), year)


# Comparison job --------------------------------------------------------------------------------


def harmonized_deliveries(
    raw_nyc: DataFrame, rules: DataFrame, rule_rows: list | None = None, rule_set: str = harmonize.AS_PUBLISHED
) -> DataFrame:
    """Harmonized NYC rows of the compared year with each row's delivery."""
    cleaned = delivered_nyc_rows(raw_nyc.filter(F.col("fiscal_year") == F.lit(cleaning.NYC_YEAR))).drop("in_year", "Year")
    return harmonize.harmonize_rows(cleaned, rules, harmonize.NYC, rule_set, rule_rows)


def run_comparison_job(
    spark: SparkSession, data_dir: str, publisher: Publisher | None = None, on_step: StepCallback | None = None
) -> dict[str, DataFrame]:
    """Harmonize, combine, extract officer cohorts and statistics; publish each with a CSV copy."""
    raw = {name: tables.read_source(spark, data_dir, name) for name in (tables.CHICAGO_PAYROLL, tables.NYC_PAYROLL)}
    rule_rows = harmonize.cached_rule_set(spark, data_dir, harmonize.AS_PUBLISHED)
    source = tables.input_fingerprint(spark, data_dir, COMPARISON_INPUTS)
    return publish_comparison(_publisher(spark, publisher), raw, tables.department_rules(spark, data_dir), source, on_step, rule_rows)


def publish_comparison(
    pub: Publisher,
    raw: Mapping[str, DataFrame],
    rules: DataFrame,
    source: str | None,
    on_step: StepCallback | None = None,
    rule_rows: list | None = None,
) -> dict[str, DataFrame]:
    """The comparison job over raw payroll tables.

    Each step reads the table the previous step published, so the raw extracts are scanned
    once per city. The NYC and combined tables are partitioned by delivery, so that correction files can
    be taken in later.
    """
    out = {}
    chicago = harmonize.harmonize_rows(
        cleaning.clean_chicago_rows(raw[tables.CHICAGO_PAYROLL]), rules, harmonize.CHICAGO, rule_rows=rule_rows
    )
    out["chicago_departments_cleaned"] = pub.publish(chicago, "chicago_departments_cleaned")
    nyc = pub.publish(
        harmonized_deliveries(raw[tables.NYC_PAYROLL], rules, rule_rows), "nyc_departments_cleaned", partition_by=(DELIVERY,)
    )
    out["nyc_departments_cleaned"] = nyc.drop(DELIVERY)
    _done(on_step, "harmonize")
    out["combined"] = publish_combined(pub, nyc, out["chicago_departments_cleaned"], source)
    _done(on_step, "combine")
    return out | publish_from_combined(pub, on_step)


def publish_combined(pub: Publisher, nyc: DataFrame, chicago: DataFrame, source: str | None) -> DataFrame:
    """Publish both cities' harmonized rows as `combined`; those of NYC come with their delivery."""
    chicago = chicago.withColumn(DELIVERY, F.lit(cleaning.YEARLY_EXTRACTS))
    combined = harmonize.combine({harmonize.NYC: nyc, harmonize.CHICAGO: chicago})
    return pub.publish(combined, "combined", partition_by=(DELIVERY,), source=source).drop(DELIVERY)


def publish_from_combined(pub: Publisher, on_step: StepCallback | None = None) -> dict[str, DataFrame]:
    """Publish what follows from the combined table: its departments, officer cohorts and their statistics."""
    combined = pub.read("combined").drop(DELIVERY)
    departments = pub.publish(sorted_domain(combined, "City", "DepartmentName"), "departments")
    officers = cohorts.officer_rows(combined)
    cohorts.publish_officer_tables(pub, officers)
    _done(on_step, "officers")
    with staged(cohorts.officer_stats(officers)) as stats:
        cohorts.publish_officer_stats(pub, stats)
    _done(on_step, "officer_stats")
    return {"departments": departments}


def compare_cities(spark: SparkSession, data_dir: str, publisher: Publisher | None = None) -> DataFrame:
    """The comparison job; returns the published combined table."""
    return run_comparison_job(spark, data_dir, publisher)["combined"]


def combine_cities(spark: SparkSession, data_dir: str, publisher: Publisher | None = None) -> DataFrame:
    """Harmonized rows of both cities tagged with the city, published as `combined`."""
    pub = _publisher(spark, publisher)
    source = tables.input_fingerprint(spark, data_dir, COMPARISON_INPUTS)
    rules = tables.department_rules(spark, data_dir)
    rule_rows = harmonize.cached_rule_set(spark, data_dir, harmonize.AS_PUBLISHED)
    nyc = harmonized_deliveries(tables.nyc_payroll(spark, data_dir), rules, rule_rows)
    return publish_combined(pub, nyc, harmonize.harmonize_chicago(spark, data_dir), source)


# Dashboard -------------------------------------------------------------------------------------

WORKSHEET_COLUMNS = ("worksheet", "City", "DepartmentName", "Title", "Year", "value")


def _sheet(df: DataFrame, worksheet: str, value: str) -> DataFrame:
    cols = []
    for c, t in (("City", "string"), ("DepartmentName", "string"), ("Title", "string"), ("Year", "int")):
        cols.append((F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c))
    return df.select(F.lit(worksheet).alias("worksheet"), *cols, F.col(value).cast("double").alias("value"))


def title_totals(combined: DataFrame) -> DataFrame:
    """Sums, counts and extremes of salary per (City, DepartmentName, Title)."""
    return combined.groupBy("City", "DepartmentName", "Title").agg(
        F.sum(F.col("Salary").cast("bigint")).alias("s"),
        F.count("Salary").alias("n"),
        F.max("Salary").alias("hi"),
        F.min("Salary").alias("lo"),
    )


def dashboard_worksheets(titles: DataFrame, history: DataFrame, jobs: DataFrame) -> dict[str, DataFrame]:
    """The seventeen worksheets.

    `titles` is `title_totals` of the combined table, computed once: all thirteen combined
    worksheets are rolled up from that small result. The history and postings are aggregated
    once each.
    """
    depts = titles.groupBy("City", "DepartmentName").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"), F.max("hi").alias("hi"), F.min("lo").alias("lo")
    )
    cities = depts.groupBy("City").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"), F.max("hi").alias("hi"), F.min("lo").alias("lo")
    )
    mean = F.try_divide(F.col("s").cast("double"), F.nullif(F.col("n"), F.lit(0)).cast("double"))
    d = depts.withColumn("avg", mean)
    c = cities.withColumn("avg", mean)

    def extreme(city: str, highest: bool) -> DataFrame:
        rows = titles.filter(F.col("City") == F.lit(city)).select(
            "City", "DepartmentName", "Title", F.col("hi" if highest else "lo").alias("Salary")
        )
        return extreme_groups(rows, ("City",), ("DepartmentName", "Title"), "Salary", highest)

    years = dashboard.by_fiscal_year(history).groupBy("Year").agg(
        F.avg("Salary").alias("avg"), F.sum(F.col("Salary").cast("bigint")).alias("s"), F.count("Salary").alias("n")
    )
    posted = dashboard.posted_by_year(jobs)
    police_fire = d.filter(F.col("DepartmentName").isin(*dashboard.POLICE_AND_FIRE))
    return {
        "avg_salary_by_city": _sheet(c, "avg_salary_by_city", "avg"),
        "max_salary_by_city": _sheet(c, "max_salary_by_city", "hi"),
        "min_salary_by_city": _sheet(c, "min_salary_by_city", "lo"),
        "avg_salary_by_department": _sheet(d, "avg_salary_by_department", "avg"),
        "max_salary_by_department": _sheet(d, "max_salary_by_department", "hi"),
        "min_salary_by_department": _sheet(d, "min_salary_by_department", "lo"),
        "avg_salary_police_fire": _sheet(police_fire, "avg_salary_police_fire", "avg"),
        "headcount_chicago": _sheet(d.filter(F.col("City") == F.lit("Chicago")), "headcount_chicago", "n"),
        "headcount_nyc": _sheet(d.filter(F.col("City") == F.lit("NYC")), "headcount_nyc", "n"),
        "highest_paid_chicago": _sheet(extreme("Chicago", True), "highest_paid_chicago", "Salary"),
        "highest_paid_nyc": _sheet(extreme("NYC", True), "highest_paid_nyc", "Salary"),
        "lowest_paid_chicago": _sheet(extreme("Chicago", False), "lowest_paid_chicago", "Salary"),
        "lowest_paid_nyc": _sheet(extreme("NYC", False), "lowest_paid_nyc", "Salary"),
        "avg_salary_by_year": _sheet(years, "avg_salary_by_year", "avg"),
        "budget_by_year": _sheet(years, "budget_by_year", "s"),
        "headcount_by_year": _sheet(years, "headcount_by_year", "n"),
        "avg_posted_salary_by_year": _sheet(posted, "avg_posted_salary_by_year", "avg_salary"),
    }


def refresh_dashboard(spark: SparkSession, data_dir: str, publisher: Publisher | None = None) -> DataFrame:
    """Recompute all seventeen worksheets from the published tables and publish them as one.

    The cleaned and combined tables are reused when they were published from the same input
    files; otherwise the cleaning and comparison jobs republish them first.
    """
    pub = _publisher(spark, publisher)
    cleaned = tables.input_fingerprint(spark, data_dir, tables.RAW_EXTRACTS)
    if any(pub.built_from(t) != cleaned for t in ("nyc_history", "nyc_jobs")):
        run_cleaning_job(spark, data_dir, pub)
    if pub.built_from("combined") != tables.input_fingerprint(spark, data_dir, COMPARISON_INPUTS):
        run_comparison_job(spark, data_dir, pub)
    with staged(title_totals(pub.read("combined"))) as titles:
        sheets = dashboard_worksheets(titles, pub.read("nyc_history"), pub.read("nyc_jobs"))
        return pub.publish(union_all(*sheets.values()), "dashboard")


def profile_job(spark: SparkSession, data_dir: str, publisher: Publisher | None = None) -> DataFrame:
    """The profiling job (see `profiling.profile_sources`)."""
    return profile_sources(spark, data_dir, publisher)


# Quarantine ------------------------------------------------------------------------------------


def quarantine_bad_payroll_rows(spark: SparkSession, data_dir: str, publisher: Publisher | None = None) -> DataFrame:
    """Publish the NYC rows kept by cleaning whose salary text has no whole amount, with why.

    The rows stay in the cleaned history with a null Salary; this table sets them aside for
    follow-up with the extract's owners.
    """
    pub = _publisher(spark, publisher)
    return pub.publish(cleaning.quarantine_rows(tables.nyc_payroll(spark, data_dir)), "nyc_payroll_quarantine")


# Expected answers as DuckDB SQL ---------------------------------------------------------

CLEAN_ALL_SOURCES_SQL = (
    cleaning.CLEANED_SOURCES_SQL
    + """SELECT 'chicago' AS dataset, CAST(NULL AS VARCHAR) AS Year, Department, Title, CAST(Salary AS DOUBLE) AS Salary FROM chicago
UNION ALL SELECT 'nyc', NULL, Department, Title, CAST(Salary AS DOUBLE) FROM nyc
UNION ALL SELECT 'nyc_history', Year, Department, Title, CAST(Salary AS DOUBLE) FROM nyc_history
UNION ALL SELECT 'nyc_jobs', Year, Department, Title, Salary FROM nyc_jobs"""
)

INGEST_RAW_EXTRACTS_SQL = """
SELECT 'nyc_payroll' AS table_name, count(*) AS rows, CAST([] AS VARCHAR[]) AS missing_columns FROM nyc_payroll
UNION ALL SELECT 'chicago_payroll', count(*), CAST([] AS VARCHAR[]) FROM chicago_payroll
UNION ALL SELECT 'nyc_postings', count(*), CAST([] AS VARCHAR[]) FROM nyc_postings
"""
