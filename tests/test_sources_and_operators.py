"""CSV and text files, SQL over frames, landing CSV extracts, and the small operators."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from civicpay.functions import year_start
from civicpay.operators import relational
from civicpay.plans import jobs
from civicpay.sources import files
from tests.fixture_tables import chicago_frame, nyc_frame, postings_frame
from tests.oracle_support import same_rows


def test_csv_round_trip_binds_columns_by_name(spark, scratch):
    path = os.path.join(scratch, "csv_round_trip")
    df = chicago_frame(spark)
    # Written with the columns in another order and an extra one: reading binds by header name.
    files.write_csv(df.select("annual_salary", F.lit("x").alias("unused"), *[c for c in df.columns if c != "annual_salary"]), path)
    back = files.read_csv(spark, path).select(*df.columns)
    assert all(t.dataType.simpleString() == "string" for t in back.schema.fields)
    assert same_rows(back.toPandas(), df.toPandas())[0]


def test_multiline_postings_keep_one_record_per_posting(spark, scratch):
    path = os.path.join(scratch, "csv_postings")
    df = postings_frame(spark).withColumn("job_description", F.lit('Line one,\nline "two"\nline three.'))
    files.write_csv(df.drop("landed_at"), path)
    back = files.read_csv(spark, path, multiline=True)
    assert back.count() == df.count()
    assert back.first().job_description == 'Line one,\nline "two"\nline three.'


def test_text_sink_and_sql_view(spark, scratch):
    path = os.path.join(scratch, "text_sink")
    lines = spark.createDataFrame([("first line",), ("second line",)], "value string")
    files.write_text(lines, path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["first line", "second line"]
    got = files.sql_view(spark, "SELECT count(*) AS n FROM {t} WHERE value LIKE '%second%'", t=lines)
    assert got.first().n == 1


def test_ingest_csv_extracts(spark, scratch, publisher):
    root = os.path.join(scratch, "csv_extracts")
    files.write_csv(chicago_frame(spark), f"{root}/chicago_payroll.csv")
    files.write_csv(nyc_frame(spark).drop("landed_at"), f"{root}/nyc_payroll.csv")
    files.write_csv(postings_frame(spark).drop("landed_at").drop("salary_frequency"), f"{root}/nyc_postings.csv")
    summary = {r.table_name: (r.rows, list(r.missing_columns)) for r in jobs.ingest_csv_extracts(spark, root, publisher).collect()}
    assert summary["chicago_payroll"] == (13, [])
    assert summary["nyc_payroll"] == (8, [])
    assert summary["nyc_postings"] == (7, ["salary_frequency"])
    assert publisher.exists("raw_chicago_payroll") and not publisher.exists("raw_nyc_postings")


def test_relational_operators(spark):
    df = spark.createDataFrame(
        [("A", "x POLICE y", 10), ("B", "FIRE", 20), ("C", None, 30), ("null", "LAW", None)],
        "k string, name string, v int",
    )
    assert [r.k for r in relational.filter_in(df, "k", ["A", "C"]).orderBy("k").collect()] == ["A", "C"]
    assert [r.k for r in relational.filter_contains(df, "name", ["POLICE", "LAW"]).orderBy("k").collect()] == ["A", "null"]
    assert [r.k for r in relational.filter_range(df, "v", 10, 20).orderBy("k").collect()] == ["A", "B"]
    assert [r.k for r in relational.drop_sentinel(df, "k", "null").orderBy("k").collect()] == ["A", "B", "C"]
    assert relational.filter_equals(df, {"k": "B", "v": 20}).count() == 1
    tagged = relational.tag_source(df, "City", "NYC")
    assert {r.City for r in tagged.collect()} == {"NYC"}
    renamed = relational.select_rename(df, {"Key": "k", "Double": F.col("v") * 2})
    assert renamed.columns == ["Key", "Double"]
    assert relational.union_all(df, df, df).count() == 12
    assert [r.k for r in relational.sorted_domain(relational.union_all(df, df), "k").collect()] == ["A", "B", "C", "null"]
    assert relational.distinct_values(df, "name").count() == 4


def test_year_start(spark):
    df = spark.createDataFrame([("2019",), ("FY2019",), (None,), ("0000",)], "y string")
    got = [r[0] for r in df.select(year_start("y")).collect()]
    assert [str(x) if x else None for x in got] == ["2019-01-01", None, None, None]


def test_stages_live_in_the_checkpoint_folder(spark):
    from civicpay.sources.staging import checkpoint_dir, materialize, staged

    base = checkpoint_dir(spark).replace("file:", "")
    before = set(os.listdir(base)) if os.path.isdir(base) else set()
    kept = materialize(spark.range(10))
    assert kept.count() == 10
    with staged(spark.range(5)) as temporary:
        assert temporary.count() == 5
        during = set(os.listdir(base)) - before
        assert len(during) == 2
    after = set(os.listdir(base)) - before
    assert len(after) == 1 and kept.count() == 10


def test_plain_table_round_trip(spark):
    import uuid

    name = f"plain_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([("2019", "A", 1), ("2018", "B", None)], "Year string, Department string, Salary int")
    files.write_table(df, name, partition_by=("Year",))
    back = files.read_table(spark, name).select(*df.columns)
    assert same_rows(back.toPandas(), df.toPandas())[0]


def test_recode_default(spark):
    from civicpay.operators.rules import recode

    rules = [{"rule_id": 1, "rule_order": 1, "match_kind": "equals", "pattern": "OEMC", "standard_name": "EMERGENCY"}]
    df = spark.createDataFrame([("OEMC",), ("FIRE",), (None,)], "d string")
    got = [r[0] for r in df.select(recode(F.col("d"), rules, default=F.col("d"))).collect()]
    assert got == ["EMERGENCY", "FIRE", None]


def test_fingerprint_follows_the_files(spark, scratch):
    from civicpay.sources.tables import input_fingerprint

    root = os.path.join(scratch, "fingerprint")
    spark.range(10).write.parquet(f"{root}/t.parquet")
    first = input_fingerprint(spark, root, ("t",))
    assert input_fingerprint(spark, root, ("t",)) == first
    spark.range(5).write.mode("append").parquet(f"{root}/t.parquet")
    assert input_fingerprint(spark, root, ("t",)) != first
    assert input_fingerprint(spark, root, ("missing",)) != first
