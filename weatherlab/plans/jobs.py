"""Command-line jobs: each takes input and output locations and writes its result.

Usage (through spark-submit or plain Python)::

    python -m weatherlab.plans.jobs <job> --data <tables folder> --out <output folder>
    python -m weatherlab.plans.jobs stream-current --landing <folder> --out <folder>

``--data`` names the folder holding the landed tables (``observations``,
``stations``, ``delivered_lines`` as Parquet). Streaming jobs read landed
observation files from ``--landing`` and run until stopped, or once over
what is there with ``--once``.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from weatherlab.models.run import export_reports, load_run, start_run
from weatherlab.operators import climate, quality
from weatherlab.operators.dashboard import overview_kpis_all_selections
from weatherlab.operators.stations import clean_stations
from weatherlab.plans import dashboard, ingest, models, refresh
from weatherlab.plans.base import current, stations
from weatherlab.session import job_session
from weatherlab.sources import delivered, files
from weatherlab.sources.catalog import register_weather_catalog
from weatherlab.sources.current_table import upsert_current
from weatherlab.sources.csv_files import load_csv_folders
from weatherlab.sources.tables import read_delivered_lines, read_observations, read_stations
from weatherlab.streaming import jobs as streams


#: What reports can sum up, and its unit.
MEASURES = {climate.PRECIPITATION_HOURS: "hours", climate.PRECIPITATION_MM: "mm"}


def _current_observations(spark: SparkSession, a) -> None:
    """Upsert landed observations into the current table at ``out/current``."""
    upsert_current(spark, read_observations(spark, a.data), os.path.join(a.out, "current"), a.granularity)


def _dashboard_summary(spark: SparkSession, a) -> None:
    m = dashboard.summary(spark, a.data)
    files.save_table(m, "monthly_summary", fmt="parquet", path=os.path.join(a.out, "monthly_summary_table"))
    files.write_monthly_summary_csv(spark.table("monthly_summary"), os.path.join(a.out, "monthly_summary_csv"))


def _district_report(spark: SparkSession, a) -> None:
    report = climate.district_monthly_report(current(spark, a.data, [a.measure, "temp_mean"]), stations(spark, a.data), a.measure)
    files.write_text(files.district_report_lines(report, MEASURES[a.measure]), a.out)


def _highest_precipitation(spark: SparkSession, a) -> None:
    top = climate.highest_precipitation_month(current(spark, a.data, ["precipitation_hours"]))
    files.write_text(files.highest_precipitation_lines(top).coalesce(1), a.out)


def _top_temperate_cities(spark: SparkSession, a) -> None:
    top = climate.top_temperate_cities(current(spark, a.data, ["temp_max"]), stations(spark, a.data))
    files.save_table(top, "top_10_temperate_cities", fmt="csv", path=a.out)


def _seasonal_evapotranspiration(spark: SparkSession, a) -> None:
    out = climate.seasonal_evapotranspiration(current(spark, a.data, ["evapotranspiration"]), stations(spark, a.data))
    files.save_table(out, "avg_evapotranspiration_by_season", fmt="csv", path=a.out)


def _high_radiation_share(spark: SparkSession, a) -> None:
    out = climate.high_radiation_share(current(spark, a.data, ["shortwave_radiation"]))
    files.write_csv(out, a.out, single_file=True)


def _hottest_month_weekly_max(spark: SparkSession, a) -> None:
    files.write_csv(climate.hottest_month_weekly_max(current(spark, a.data, ["temp_max"])), a.out, single_file=True)


def _enrich_observations(spark: SparkSession, a) -> None:
    out = climate.enrich_observations(current(spark, a.data), stations(spark, a.data))
    out.write.mode("overwrite").partitionBy("year").parquet(a.out)


def _ingest_weather(spark: SparkSession, a) -> None:
    lines = read_delivered_lines(spark, a.data)
    delivered.ingest_weather_files(lines).write.mode("overwrite").parquet(os.path.join(a.out, "weather"))
    delivered.rejected_weather_lines(lines).write.mode("overwrite").parquet(os.path.join(a.out, "quarantine"))


def _ingest_locations(spark: SparkSession, a) -> None:
    lines = read_delivered_lines(spark, a.data)
    delivered.ingest_location_files(lines).write.mode("overwrite").parquet(os.path.join(a.out, "stations"))
    files.write_csv(delivered.dropped_location_lines(lines), os.path.join(a.out, "dropped_lines"))


def _clean_stations(spark: SparkSession, a) -> None:
    clean_stations(read_stations(spark, a.data)).write.mode("overwrite").parquet(a.out)


def _validate_observations(spark: SparkSession, a) -> None:
    flagged = quality.flag_observations(read_observations(spark, a.data), read_stations(spark, a.data))
    files.write_csv(quality.validation_counts(flagged), os.path.join(a.out, "rule_counts"), single_file=True)
    quality.quarantined_rows(flagged).write.mode("overwrite").parquet(os.path.join(a.out, "quarantine"))
    quality.validated_rows(flagged).write.mode("overwrite").parquet(os.path.join(a.out, "validated"))


def _register_catalog(spark: SparkSession, a) -> None:
    """Register the delivered CSV folders ``--locations`` and ``--weather``."""
    register_weather_catalog(spark, a.locations, a.weather).show(truncate=False)


def _et_models(spark: SparkSession, a) -> None:
    """Split, fit and save the three models under ``out``; write the comparison."""
    run = start_run(spark, models.feature_rows(spark, a.data), a.out)
    files.write_csv(run.comparison(), os.path.join(a.out, "model_performance_comparison"), single_file=True)


def _et_reports(spark: SparkSession, a) -> None:
    """Fit a run under ``out`` and write its ten report tables to ``out/reports``."""
    run = start_run(spark, models.feature_rows(spark, a.data), a.out)
    export_reports(run, os.path.join(a.out, "reports")).show(truncate=False)


def _et_scenarios(spark: SparkSession, a) -> None:
    """Write the report tables of the run that ``et-models`` saved under ``--data``, without fitting."""
    export_reports(load_run(spark, a.data), os.path.join(a.out, "reports")).show(truncate=False)


def _load_csv(spark: SparkSession, a) -> None:
    """Load the CSV folders ``--weather`` and ``--locations`` as tables under ``out``, ready for ``--data``."""
    load_csv_folders(spark, a.weather, a.locations, a.out)


def _csv_report(spark: SparkSession, a) -> None:
    """Load the CSV folders ``--weather`` and ``--locations`` and write the monthly station report."""
    ingest.csv_folders_to_district_report(spark, a.weather, a.locations, a.out, a.measure)


def _fill_evapotranspiration(spark: SparkSession, a) -> None:
    """Complete the May record of ``--data`` by the best model that ``et-models`` saved under ``--models``."""
    models.fill_missing_evapotranspiration(spark, a.data, a.models).write.mode("overwrite").parquet(a.out)


def _refresh_summary(spark: SparkSession, a) -> None:
    """Merge the observations of ``--data`` into the current table and the monthly summary under ``out``."""
    refresh.refresh_monthly_summary(spark, read_observations(spark, a.data), read_stations(spark, a.data), a.out)


def _all_selections(spark: SparkSession, a) -> None:
    """Headline figures of every selection, from the summary that ``refresh-summary`` keeps under ``--data``."""
    summary = refresh.read_monthly_summary(spark, a.data)
    overview_kpis_all_selections(summary, a.district, a.year, a.month).write.mode("overwrite").parquet(a.out)


BATCH_JOBS = {
    "load-csv": _load_csv,
    "csv-report": _csv_report,
    "fill-evapotranspiration": _fill_evapotranspiration,
    "refresh-summary": _refresh_summary,
    "overview-selections": _all_selections,
    "et-scenarios": _et_scenarios,
    "current-observations": _current_observations,
    "dashboard-summary": _dashboard_summary,
    "district-report": _district_report,
    "highest-precipitation": _highest_precipitation,
    "top-temperate-cities": _top_temperate_cities,
    "seasonal-evapotranspiration": _seasonal_evapotranspiration,
    "high-radiation-share": _high_radiation_share,
    "hottest-month-weekly-max": _hottest_month_weekly_max,
    "enrich-observations": _enrich_observations,
    "ingest-weather": _ingest_weather,
    "ingest-locations": _ingest_locations,
    "clean-stations": _clean_stations,
    "validate-observations": _validate_observations,
    "register-catalog": _register_catalog,
    "et-models": _et_models,
    "et-reports": _et_reports,
}

STREAM_JOBS = {
    "stream-current": lambda spark, a: streams.current_observations_stream(
        spark, a.landing, a.out, a.once, a.files_per_batch, a.granularity
    ),
    "stream-monthly-summary": lambda spark, a: streams.monthly_summary_stream(
        spark, a.landing, read_stations(spark, a.data), a.out, a.once, a.files_per_batch
    ),
    "stream-radiation-share": lambda spark, a: streams.high_radiation_share_stream(spark, a.landing, a.out, a.once, a.files_per_batch),
    "stream-extreme-alerts": lambda spark, a: streams.extreme_day_alerts_stream(spark, a.landing, a.out, a.once, a.files_per_batch),
    "stream-station-last-seen": lambda spark, a: streams.station_last_seen_stream(spark, a.landing, a.out, a.once, a.files_per_batch),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="weatherlab.plans.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*BATCH_JOBS, *STREAM_JOBS]))
    parser.add_argument("--data", help="folder with the landed tables")
    parser.add_argument("--landing", help="folder of landed observation files (streaming jobs)")
    parser.add_argument("--out", help="output location")
    parser.add_argument("--locations", help="folder of delivered location CSV files")
    parser.add_argument("--weather", help="folder of delivered weather CSV files")
    parser.add_argument("--models", help="folder of saved models")
    parser.add_argument("--measure", choices=sorted(MEASURES), default=climate.PRECIPITATION_HOURS, help="what station reports sum up")
    parser.add_argument("--district", help="only this district")
    parser.add_argument("--year", type=int, help="only this year")
    parser.add_argument("--month", type=int, help="only this calendar month")
    parser.add_argument("--files-per-batch", type=int, help="streaming: at most so many files in a micro-batch (default: all)")
    parser.add_argument("--once", action="store_true", help="streaming: process what is there, then stop")
    parser.add_argument(
        "--granularity", choices=["month", "day"], default="month", help="partitioning of the stored current table"
    )
    a = parser.parse_args(argv)
    spark = job_session(f"weatherlab-{a.job}")
    if a.job in BATCH_JOBS:
        BATCH_JOBS[a.job](spark, a)
    else:
        query = STREAM_JOBS[a.job](spark, a)
        streams.run_to_end(query)


if __name__ == "__main__":
    main()
