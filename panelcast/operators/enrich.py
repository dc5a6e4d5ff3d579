"""Filling empty cells of the stored history from landed feeds.

A site is enriched only over its *gap*: the date range of rows whose sentinel
column (wind speed by default) is empty. Inside the gap every empty weather
and marine cell takes the feed value of its ``(site, date)``; moon phase and
holiday cells are filled wherever they are empty. A value already present is
never overwritten, no row or column is added, and a feed without usable
responses simply leaves its cells empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.moon import astronomical_phase
from panelcast.functions.numbers import flag
from panelcast.schemas import ENRICHMENT_TYPES, MARINE_COLUMNS, WEATHER_COLUMNS

#: Column whose empty cells mark the range to fetch.
SENTINEL = "wind_speed_max"
#: Stored lunar-age scale: 0 is new moon, 14 full moon.
MOON_SCALE = 28.0


def conform_history(history: DataFrame) -> DataFrame:
    """Add any absent enrichment column as NULLs of its stored type."""
    missing = {c: F.lit(None).cast(t) for c, t in ENRICHMENT_TYPES.items() if c not in history.columns}
    return history.withColumns(missing) if missing else history


def enrichment_gaps(history: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """Per site with an empty sentinel cell: the least and greatest date of
    such rows and their number (repeated rows counted each time)."""
    return (history.where(F.col(sentinel).isNull())
            .groupBy("site")
            .agg(F.min("date").alias("start"), F.max("date").alias("end"),
                 F.count(F.lit(1)).alias("n_missing")))


def feed_coverage(history: DataFrame, weather: DataFrame, marine: DataFrame) -> DataFrame:
    """Per site and feed, how many stored days the feed's landed responses list.

    ``empty_days`` are listed without any value. ``refetch_start`` and
    ``refetch_end`` span the stored days that are empty or not listed, and are
    null when there are none.
    """
    def listed(feed: DataFrame, name: str, columns: tuple[str, ...]) -> DataFrame:
        empty = F.coalesce(*[F.col(c).cast("double") for c in columns]).isNull()
        return feed.select("site", "date", F.lit(name).alias("feed"), empty.alias("_empty"))

    days = (history.select("site", "date").distinct()
            .withColumn("feed", F.explode(F.array(F.lit("weather"), F.lit("marine")))))
    found = listed(weather, "weather", WEATHER_COLUMNS).unionByName(listed(marine, "marine", MARINE_COLUMNS))
    missing = F.when(F.coalesce("_empty", F.lit(True)), F.col("date"))
    return (days.join(found, ["site", "date", "feed"], "left").groupBy("site", "feed")
            .agg(F.count("date").alias("stored_days"), F.count("_empty").alias("covered_days"),
                 F.count_if("_empty").alias("empty_days"),
                 F.min(missing).alias("refetch_start"), F.max(missing).alias("refetch_end"))
            .select("site", "feed", "stored_days", "covered_days",
                    F.try_divide("covered_days", "stored_days").alias("coverage"),
                    "empty_days", "refetch_start", "refetch_end"))


def fill_in_gaps(history: DataFrame, feed: DataFrame | None, columns: tuple[str, ...],
                 gaps: DataFrame) -> DataFrame:
    """Fill empty ``columns`` of rows inside their site's gap from ``feed``
    (unique per ``(site, date)``); None stands for a failed fetch."""
    if feed is None:
        return history
    patch = feed.select("site", "date", *[F.col(c).alias(f"_feed_{c}") for c in columns])
    bounds = gaps.select("site", F.col("start").alias("_gap_start"), F.col("end").alias("_gap_end"))
    joined = history.join(bounds, "site", "left").join(patch, ["site", "date"], "left")
    inside = F.col("date").between(F.col("_gap_start"), F.col("_gap_end"))
    filled = {c: F.when(inside, F.coalesce(F.col(c), F.col(f"_feed_{c}"))).otherwise(F.col(c)) for c in columns}
    return joined.withColumns(filled).select(*history.columns)


def fill_weather_gaps(history: DataFrame, weather: DataFrame | None,
                      gaps: DataFrame | None = None) -> DataFrame:
    """Fill the four weather columns inside each site's gap."""
    history = conform_history(history)
    gaps = enrichment_gaps(history) if gaps is None else gaps
    return fill_in_gaps(history, weather, WEATHER_COLUMNS, gaps)


def fill_marine_gaps(history: DataFrame, marine: DataFrame | None,
                     gaps: DataFrame | None = None) -> DataFrame:
    """Fill the four marine columns inside each site's wind gap; marine cells
    outside a wind gap are not retried."""
    history = conform_history(history)
    gaps = enrichment_gaps(history) if gaps is None else gaps
    return fill_in_gaps(history, marine, MARINE_COLUMNS, gaps)


def fill_moon_phase(history: DataFrame, scale: float = MOON_SCALE) -> DataFrame:
    """Empty moon phase cells become ``scale`` times the astronomical phase of
    the date; present values stay, whatever their scale."""
    history = conform_history(history)
    phase = F.lit(float(scale)) * astronomical_phase(F.col("date"))
    return history.withColumn("moon_phase", F.coalesce(F.col("moon_phase"), phase))


def flag_holidays(history: DataFrame, calendar: DataFrame | None) -> DataFrame:
    """Empty holiday cells become 1 when the date is a listed holiday and 0
    otherwise; weekends do not count. Without any listed date they stay empty.

    The calendar is a few hundred dates at most, whatever the number of sites,
    so it is broadcast.
    """
    history = conform_history(history)
    if calendar is None or calendar.isEmpty():
        return history
    listed = F.broadcast(calendar.select("date").distinct().withColumn("_listed", F.lit(True)))
    joined = history.join(listed, "date", "left")
    value = F.coalesce(F.col("is_holiday"), flag(F.col("_listed").isNotNull()))
    return joined.withColumn("is_holiday", value.cast("int")).select(*history.columns)


def enrich_history(history: DataFrame, weather: DataFrame | None, marine: DataFrame | None,
                   calendar: DataFrame | None, moon_scale: float = MOON_SCALE) -> DataFrame:
    """Fill empty weather, marine, moon and holiday cells; both feeds use the
    gap of the original sentinel column."""
    history = conform_history(history)
    gaps = enrichment_gaps(history)
    out = fill_in_gaps(history, weather, WEATHER_COLUMNS, gaps)
    out = fill_in_gaps(out, marine, MARINE_COLUMNS, gaps)
    out = fill_moon_phase(out, moon_scale)
    return flag_holidays(out, calendar)


# Reference SQL (DuckDB) for the gap ranges and gap filling.

ENRICHMENT_GAPS_SQL = """
SELECT site, MIN(date) AS start, MAX(date) AS "end", COUNT(*) AS n_missing
FROM daily_history WHERE wind_speed_max IS NULL GROUP BY site
"""


def _fill_sql(feed_sql: str, columns: tuple[str, ...]) -> str:
    filled = ", ".join(
        f"ROUND(CASE WHEN h.date BETWEEN g.start AND g.\"end\" THEN COALESCE(h.{c}, f.{c}) ELSE h.{c} END, 9) + 0.0 AS {c}"
        for c in columns)
    return f"""
WITH gaps AS ({ENRICHMENT_GAPS_SQL}), feed AS ({feed_sql})
SELECT h.site, h.date, {filled}
FROM daily_history h
LEFT JOIN gaps g ON g.site = h.site
LEFT JOIN feed f ON f.site = h.site AND f.date = h.date
"""


def _weather_fill_sql() -> str:
    from panelcast.sources.feeds import WEATHER_FEED_SQL
    return _fill_sql(WEATHER_FEED_SQL, WEATHER_COLUMNS)


def _marine_fill_sql() -> str:
    from panelcast.sources.feeds import MARINE_FEED_SQL
    return _fill_sql(MARINE_FEED_SQL, MARINE_COLUMNS)


def _holiday_sql() -> str:
    from panelcast.sources.feeds import HOLIDAY_CALENDAR_SQL
    return f"""
WITH cal AS ({HOLIDAY_CALENDAR_SQL})
SELECT h.site, h.date,
       CAST(CASE WHEN (SELECT COUNT(*) FROM cal) = 0 THEN h.is_holiday
                 ELSE COALESCE(h.is_holiday, CASE WHEN c.date IS NULL THEN 0 ELSE 1 END) END AS INTEGER) AS is_holiday
FROM daily_history h LEFT JOIN cal c ON c.date = h.date
"""


FILL_WEATHER_GAPS_SQL = _weather_fill_sql()
FILL_MARINE_GAPS_SQL = _marine_fill_sql()
FLAG_HOLIDAYS_SQL = _holiday_sql()


def _moon_sql(date: str = "date", scale: float = MOON_SCALE) -> str:
    t = f"((CAST(datediff('day', DATE '1970-01-01', {date}) AS DOUBLE) + 2440587.5 - 2451545.0) / 36525.0)"
    d = f"(297.8501921 + 445267.1114034 * {t})"
    m = f"(357.5291092 + 35999.0502909 * {t})"
    n = f"(134.9633964 + 477198.8675055 * {t})"
    r = "(pi() / 180.0)"
    e = (f"({d} + 6.289 * sin({n} * {r}) - 2.1 * sin({m} * {r}) + 1.274 * sin((2.0 * {d} - {n}) * {r}) "
         f"+ 0.658 * sin(2.0 * {d} * {r}) + 0.214 * sin(2.0 * {n} * {r}) + 0.11 * sin({d} * {r}))")
    return f"({float(scale)} * ((({e} % 360.0) + 360.0) % 360.0) / 360.0)"


FILL_MOON_PHASE_SQL = f"""
SELECT site, date, ROUND(COALESCE(moon_phase, {_moon_sql()}), 9) + 0.0 AS moon_phase FROM daily_history
"""


def _enrich_sql() -> str:
    from panelcast.sources.feeds import HOLIDAY_CALENDAR_SQL, MARINE_FEED_SQL, WEATHER_FEED_SQL

    def fill(c: str, feed: str) -> str:
        return (f"ROUND(CASE WHEN h.date BETWEEN g.start AND g.\"end\" THEN COALESCE(h.{c}, {feed}.{c}) "
                f"ELSE h.{c} END, 9) + 0.0 AS {c}")

    cols = [fill(c, "w") for c in WEATHER_COLUMNS] + [fill(c, "m") for c in MARINE_COLUMNS]
    return f"""
WITH gaps AS ({ENRICHMENT_GAPS_SQL}), w AS ({WEATHER_FEED_SQL}), m AS ({MARINE_FEED_SQL}),
cal AS ({HOLIDAY_CALENDAR_SQL})
SELECT h.site, h.date, h.aji_count, h.visitors, ROUND(h.water_temp, 9) + 0.0 AS water_temp, h.weather,
       {", ".join(cols)},
       ROUND(COALESCE(h.moon_phase, {_moon_sql("h.date")}), 9) + 0.0 AS moon_phase,
       CAST(CASE WHEN (SELECT COUNT(*) FROM cal) = 0 THEN h.is_holiday
                 ELSE COALESCE(h.is_holiday, CASE WHEN c.date IS NULL THEN 0 ELSE 1 END) END AS INTEGER) AS is_holiday
FROM daily_history h
LEFT JOIN gaps g ON g.site = h.site
LEFT JOIN w ON w.site = h.site AND w.date = h.date
LEFT JOIN m ON m.site = h.site AND m.date = h.date
LEFT JOIN cal c ON c.date = h.date
"""


ENRICH_HISTORY_SQL = _enrich_sql()
