"""The current observation table: one row per station and day, latest delivery wins.

Observations land with repeats (a file loaded twice) and corrections (a later
delivery of the same station-day). Every analysis reads the *current* row of
each station-day: the row with the latest ``ingested_at``.

Plan: rows with a station id and a valid day go through one aggregation keyed
by (location_id, date) that keeps ``max(struct(ingested_at, ...))``. The
aggregation runs partially before the shuffle, so a hot key is collapsed on
the map side instead of landing whole on one task, and the struct order makes
the winner deterministic when different rows share the latest time.
Callers that need only a few measures pass ``columns`` so that the Parquet
scan reads only those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherlab.functions.dates import parse_mdy
from weatherlab.functions.numbers import nan_to_null
from weatherlab.schema import DOUBLE_MEASURES, LANDING_COLUMNS, VALUE_COLUMNS

CURRENT_COLUMNS = ["location_id", "date", *VALUE_COLUMNS, *LANDING_COLUMNS]


def valid_observations(observations: DataFrame) -> DataFrame:
    """Rows with a station id and a valid day; ``date`` becomes a DATE.

    Accepts the landed table (date as text) or an already current table.
    """
    date_type = observations.schema["date"].dataType
    day = F.col("date") if isinstance(date_type, T.DateType) else parse_mdy(F.col("date"))
    return observations.where(F.col("location_id").isNotNull()).withColumn(
        "date", day
    ).where(F.col("date").isNotNull())


def current_observations(
    observations: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """One current row per (location_id, date), the latest ``ingested_at`` winning.

    NaN measures become NULL. ``columns`` limits the value columns carried
    (default: all 19 value columns plus source_file); ``ingested_at`` is
    always kept. Exact repeats collapse; among different rows sharing the
    latest time, the largest row by column order is kept.
    """
    keep = list(VALUE_COLUMNS) + ["source_file"] if columns is None else [
        c for c in CURRENT_COLUMNS if c in set(columns) and c not in ("location_id", "date", "ingested_at")
    ]
    rows = valid_observations(observations).select(
        "location_id",
        "date",
        "ingested_at",
        *[nan_to_null(F.col(c)).alias(c) if c in DOUBLE_MEASURES else F.col(c) for c in keep],
    )
    latest = rows.groupBy("location_id", "date").agg(
        F.max(F.struct("ingested_at", *keep)).alias("_row")
    )
    ordered = [c for c in CURRENT_COLUMNS if c in set(keep) | {"ingested_at"}]
    return latest.select("location_id", "date", *[F.col(f"_row.{c}").alias(c) for c in ordered])


def last_by_file(observations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (location_id, date): that of the last line of the last file by name.

    For files whose times tell nothing about the order of deliveries.
    ``observations`` has ``source_file`` and ``line_no``.
    """
    rows = valid_observations(observations).select("location_id", "date", F.struct("source_file", "line_no", *columns).alias("_row"))
    return rows.groupBy("location_id", "date").agg(F.max("_row").alias("_row")).select("location_id", "date", *[f"_row.{c}" for c in columns])


# --- The same results in DuckDB SQL, for tests ---------------------------

def _duck_valid_date(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END"
    )


DUCK_VALID_DATE = _duck_valid_date("date")

_DUCK_NAN_TO_NULL = ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in DOUBLE_MEASURES
)

# Among rows sharing the latest time, the largest row in column order (NULL lowest).
_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in [*VALUE_COLUMNS, "source_file"])

# Current observations: latest delivery per station-day, NaN as NULL.
CURRENT_OBSERVATIONS_SQL = f"""
SELECT {", ".join(CURRENT_COLUMNS[:-1])},
       CAST(ingested_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingested_at
FROM (
  SELECT * REPLACE ({DUCK_VALID_DATE} AS date, {_DUCK_NAN_TO_NULL})
  FROM observations
  WHERE location_id IS NOT NULL
)
WHERE date IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY location_id, date
  ORDER BY ingested_at DESC, {_TIE_BREAK}) = 1
"""
