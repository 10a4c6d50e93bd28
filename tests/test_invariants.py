"""Relations that must hold between queries, on real-sized data with odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from civicpay.plans import cleaning, dashboard, harmonize
from tests.oracle_support import same_rows


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_2019_slice_of_the_history(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/nyc_payroll.parquet")
    nyc = cleaning.clean_nyc_2019(spark, data_dir)
    history = cleaning.clean_nyc_history(spark, data_dir)
    exact_year = cleaning.clean_nyc_history_rows(raw.filter(F.col("fiscal_year") == "2019")).drop("Year")
    assert same_rows(nyc.toPandas(), exact_year.toPandas())[0]
    # Every 2019 row is in the history under Year '2019'; the history may hold more (' 2019').
    assert nyc.exceptAll(history.filter(F.col("Year") == "2019").drop("Year")).count() == 0


def test_combined_is_both_cities(spark, data_dir):
    combined = harmonize.combined_rows(spark, data_dir)
    assert combined.count() == harmonize.harmonize_chicago(spark, data_dir).count() + harmonize.harmonize_nyc(
        spark, data_dir
    ).count()


def test_headcounts_sum_to_salaries(spark, data_dir):
    combined = harmonize.combined_rows(spark, data_dir)
    for city, query in (("Chicago", dashboard.headcount_chicago), ("NYC", dashboard.headcount_nyc)):
        total = query(spark, data_dir).agg(F.sum("headcount")).first()[0]
        assert total == combined.filter((F.col("City") == city) & F.col("Salary").isNotNull()).count()
