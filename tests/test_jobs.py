"""Command-line jobs write their outputs and can be re-run."""

from __future__ import annotations

import glob
import os
import tempfile

from weatherlab.plans.jobs import main
from weatherlab.sources.current_table import read_current_table


def _out():
    return tempfile.mkdtemp(prefix="job-")


def test_current_observations_job_is_idempotent(spark, sf0001):
    out = _out()
    main(["current-observations", "--data", sf0001, "--out", out])
    first = sorted(map(tuple, read_current_table(spark, os.path.join(out, "current")).collect()))
    main(["current-observations", "--data", sf0001, "--out", out])
    second = sorted(map(tuple, read_current_table(spark, os.path.join(out, "current")).collect()))
    assert first == second and first


def test_saved_tables_replace_on_rerun(spark, sf0001):
    for job, table in (
        ("top-temperate-cities", "top_10_temperate_cities"),
        ("seasonal-evapotranspiration", "avg_evapotranspiration_by_season"),
    ):
        out = _out()
        main([job, "--data", sf0001, "--out", out])
        main([job, "--data", sf0001, "--out", out])
        assert spark.table(table).count() > 0
        assert glob.glob(os.path.join(out, "*.csv"))
    assert [t.name for t in spark.catalog.listTables() if "staging" in t.name] == []


def test_single_csv_and_text_reports(spark, sf0001):
    out = _out()
    main(["high-radiation-share", "--data", sf0001, "--out", os.path.join(out, "radiation")])
    parts = glob.glob(os.path.join(out, "radiation", "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "year,month,percentage"
    main(["district-report", "--data", sf0001, "--out", os.path.join(out, "report")])
    lines = spark.read.text(os.path.join(out, "report")).collect()
    assert lines and all("\tTotal Precipitation: " in r.value and r.value.endswith("°C") for r in lines)
    main(["highest-precipitation", "--data", sf0001, "--out", os.path.join(out, "highest")])
    (line,) = spark.read.text(os.path.join(out, "highest")).collect()
    assert line.value.startswith("Highest Precipitation\tMonth: ")


def test_validation_job_splits_rows(spark, sf0001):
    out = _out()
    main(["validate-observations", "--data", sf0001, "--out", out])
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    validated = spark.read.parquet(os.path.join(out, "validated"))
    total = spark.read.parquet(os.path.join(sf0001, "observations.parquet"))
    assert quarantined.count() + validated.count() <= total.count()
    assert validated.count() == validated.distinct().count()


def test_ingest_jobs(spark, sf0001):
    out = _out()
    main(["ingest-weather", "--data", sf0001, "--out", out])
    assert spark.read.parquet(os.path.join(out, "weather")).count() > 0
    assert "reason" in spark.read.parquet(os.path.join(out, "quarantine")).columns
    main(["ingest-locations", "--data", sf0001, "--out", out])
    assert spark.read.parquet(os.path.join(out, "stations")).count() > 0
