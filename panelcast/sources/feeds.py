"""Landed weather, marine and holiday feed responses, flattened to tables.

A feed response holds one JSON object with a ``daily`` struct of parallel
arrays, one element per local day. Responses are landed as table rows, so
refetches of a month simply add rows; the newest response that lists a day
wins. Error bodies and malformed JSON parse to no ``daily.time`` array and
give no rows: they stand for failed fetches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Weather response array -> history column.
WEATHER_FIELDS = {
    "wind_speed_10m_max": "wind_speed_max",
    "wind_direction_10m_dominant": "wind_direction",
    "precipitation_sum": "precipitation",
    "pressure_msl_mean": "pressure_msl",
}

#: Marine response array -> history column. Not every site has swell.
MARINE_FIELDS = {
    "wave_height_max": "wave_height_max",
    "wave_direction_dominant": "wave_direction",
    "wave_period_max": "wave_period_max",
    "swell_wave_height_max": "swell_height_max",
}

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _daily_schema(fields: dict[str, str]) -> T.StructType:
    arrays = [T.StructField("time", T.ArrayType(T.StringType()))]
    arrays += [T.StructField(name, T.ArrayType(T.DoubleType())) for name in fields]
    return T.StructType([T.StructField("daily", T.StructType(arrays))])


def strict_date(text):
    """A ``YYYY-MM-DD`` text as a date; NULL for other shapes or impossible dates."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def flatten_feed(payloads: DataFrame, feed: str, fields: dict[str, str]) -> DataFrame:
    """One row per ``(site, date)`` listed in some response of ``feed``, valued
    from the newest such response (greatest ``requested_at``, then greatest
    ``payload_id``). Array elements map by position to ``daily.time``; a NULL
    or missing element gives NULL."""
    parsed = (payloads.where(F.col("feed") == feed)
              .select("site", "requested_at", "payload_id",
                      F.from_json("payload", _daily_schema(fields)).alias("_p")))
    days = parsed.select("site", "requested_at", "payload_id", "_p.daily",
                         F.posexplode(F.col("_p.daily.time")).alias("_pos", "_time"))
    values = [F.try_element_at(F.col(f"daily.{name}"), F.col("_pos") + 1).alias(col)
              for name, col in fields.items()]
    rows = days.select("site", strict_date(F.col("_time")).alias("date"),
                       "requested_at", "payload_id", *values).where(F.col("date").isNotNull())
    cols = list(fields.values())
    newest = F.max(F.struct("requested_at", "payload_id", *cols)).alias("_n")
    return (rows.groupBy("site", "date").agg(newest)
            .select("site", "date", *[F.col(f"_n.{c}").alias(c) for c in cols]))


def weather_feed(payloads: DataFrame) -> DataFrame:
    """Daily wind, precipitation and pressure per site and local day."""
    return flatten_feed(payloads, "weather", WEATHER_FIELDS)


def marine_feed(payloads: DataFrame) -> DataFrame:
    """Daily wave and swell values per site and local day; swell is NULL for
    every day of a response without that array."""
    return flatten_feed(payloads, "marine", MARINE_FIELDS)


def holiday_calendar(holiday_payloads: DataFrame) -> DataFrame:
    """Distinct public holiday dates: the ``YYYY-MM-DD`` keys of the responses'
    top-level JSON objects that form real dates. Values are unused."""
    keys = holiday_payloads.select(
        F.explode(F.json_object_keys(F.col("payload"))).alias("key"))
    return (keys.select(strict_date(F.col("key")).alias("date"))
            .where(F.col("date").isNotNull()).distinct())


# Reference SQL (DuckDB) for the flattened feeds and the holiday calendar.

def _feed_sql(feed: str, fields: dict[str, str]) -> str:
    arrays = ",\n         ".join(
        f"CAST(json_extract(payload, '$.daily.{name}') AS DOUBLE[]) AS a_{col}" for name, col in fields.items())
    values = ", ".join(f"a_{col}[i] AS {col}" for col in fields.values())
    rounded = ", ".join(f"ROUND({col}, 9) + 0.0 AS {col}" for col in fields.values())
    return f"""
WITH p AS (
  SELECT site, requested_at, payload_id,
         CAST(json_extract(payload, '$.daily.time') AS VARCHAR[]) AS t,
         {arrays}
  FROM feed_payloads WHERE feed = '{feed}' AND json_valid(payload)),
d AS (
  SELECT site, requested_at, payload_id, t[i] AS day, {values}
  FROM p, generate_series(1, len(t)) AS g(i) WHERE t IS NOT NULL),
k AS (
  SELECT *, TRY_CAST(day AS DATE) AS date FROM d WHERE regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
r AS (
  SELECT *, row_number() OVER (PARTITION BY site, date ORDER BY requested_at DESC, payload_id DESC) AS rn
  FROM k WHERE date IS NOT NULL)
SELECT site, date, {rounded} FROM r WHERE rn = 1
"""


WEATHER_FEED_SQL = _feed_sql("weather", WEATHER_FIELDS)
MARINE_FEED_SQL = _feed_sql("marine", MARINE_FIELDS)

HOLIDAY_CALENDAR_SQL = """
SELECT DISTINCT TRY_CAST(k AS DATE) AS date
FROM (SELECT unnest(json_keys(payload)) AS k FROM holiday_payloads
      WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')
WHERE regexp_full_match(k, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(k AS DATE) IS NOT NULL
"""
