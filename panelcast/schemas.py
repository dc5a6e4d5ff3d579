"""Column names and types shared by the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

#: The base daily record parsed from one day's head and body reports.
BASE_COLUMNS = ("site", "date", "aji_count", "visitors", "water_temp", "weather")

BASE_TYPES = {
    "site": T.StringType(),
    "date": T.DateType(),
    "aji_count": T.LongType(),
    "visitors": T.LongType(),
    "water_temp": T.DoubleType(),
    "weather": T.StringType(),
}

#: Weather feed columns, in feed order.
WEATHER_COLUMNS = ("wind_speed_max", "wind_direction", "precipitation", "pressure_msl")

#: Marine feed columns, in feed order.
MARINE_COLUMNS = ("wave_height_max", "wave_direction", "wave_period_max", "swell_height_max")

#: The ten enrichment columns the stored history carries after the base ones.
ENRICHMENT_COLUMNS = WEATHER_COLUMNS + MARINE_COLUMNS + ("moon_phase", "is_holiday")

ENRICHMENT_TYPES = {c: T.DoubleType() for c in ENRICHMENT_COLUMNS if c != "is_holiday"}
ENRICHMENT_TYPES["is_holiday"] = T.IntegerType()

HISTORY_COLUMNS = BASE_COLUMNS + ENRICHMENT_COLUMNS

HISTORY_SCHEMA = T.StructType(
    [T.StructField(c, BASE_TYPES[c], c not in ("site", "date")) for c in BASE_COLUMNS]
    + [T.StructField(c, ENRICHMENT_TYPES[c], True) for c in ENRICHMENT_COLUMNS]
)

#: The forecast log as stored: one row per logged forecast, revisions kept.
FORECAST_LOG_SCHEMA = T.StructType([
    T.StructField("site", T.StringType(), False),
    T.StructField("prediction_date", T.DateType(), False),
    T.StructField("predicted_catch", T.DoubleType(), True),
    T.StructField("go_decision", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("model_version", T.StringType(), True),
    T.StructField("model_trained_at", T.StringType(), True),
])

#: Landed report files: every version of every raw report object.
REPORT_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("content", T.StringType(), False),
])

#: Object-created notifications as they are received.
ARRIVALS_SCHEMA = T.StructType([
    T.StructField("arrival_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("payload", T.StringType(), False),
])

#: The six feed columns that get lags and rolling means.
EXTERNAL_SIX = ("wind_speed_max", "precipitation", "pressure_msl",
                "wave_height_max", "wave_period_max", "swell_height_max")
