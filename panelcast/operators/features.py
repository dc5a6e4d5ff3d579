"""Per-site time-series features of the daily catch panel.

All features are computed over each site's series (see :mod:`series`) in date
order. Lags and rolling frames count rows, not calendar days: "seven days ago"
is seven stored rows earlier. Rolling frames hold the ``N`` rows before the
current one and skip NULL values, which still take up a slot.

The feature table adapts to the optional history columns that are present:
without ``water_temp`` there are no temperature features, without the feed
columns no feed lags or means, and without ``moon_phase`` the mean-cycle
phase stands in for it. Every expression is a built-in window or arithmetic
expression; all windows share the partitioning by site, so the whole table
needs a single shuffle of the series.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.moon import mean_phase
from panelcast.functions.numbers import flag, safe_ratio
from panelcast.operators.series import daily_series, site_order
from panelcast.schemas import EXTERNAL_SIX

LAGS = (1, 2, 3, 7, 14, 21, 28)
EXTERNAL_LAGS = (1, 3, 7)
WINDOWS = (3, 7, 14, 30)
EXTERNAL_WINDOWS = (3, 7)
GRADIENT_SPANS = (1, 3, 7, 14)
#: Water temperature band (inclusive, degrees C) in which the catch is best.
OPTIMAL_TEMP = (15.0, 23.0)
#: Added to the rolling means in the baseline ratios, so an empty mean never divides by zero.
RATE_EPSILON = 0.1
VISITORS_EPSILON = 1.0
TEMP_EPSILON = 0.1

#: Prefix of the one-hot columns of the previous row's weather text.
WEATHER_PREFIX = "weather_lag1_"
#: Column that maps the previous row's weather text to 1.
WEATHER_MAP = "previous_weather"

TWO_PI = 2.0 * math.pi


def _past(n: int) -> Window:
    return site_order().rowsBetween(-n, -1)


def _all_before() -> Window:
    return site_order().rowsBetween(Window.unboundedPreceding, -1)


def _core_sources(columns: list[str]) -> dict[str, str]:
    """Short feature prefix -> source column, for the core series present."""
    sources = {"aji_pp": "aji_per_person", "aji": "aji_count", "visitors": "visitors"}
    if "water_temp" in columns:
        sources["temp"] = "water_temp"
    return sources


def _base(series: DataFrame) -> DataFrame:
    """Row-local columns: the smoothed rate, moon phase and calendar parts."""
    cols = {
        "aji_per_person": safe_ratio(F.col("aji_count"), F.col("visitors") + F.lit(1)),
        "year": F.year("date"),
        "month": F.month("date"),
        "day": F.dayofmonth("date"),
        "dayofweek": F.weekday("date"),
        "week_of_year": F.weekofyear("date"),
        "moon_phase_mean": mean_phase(F.col("date")),
    }
    if "moon_phase" not in series.columns:
        cols["moon_phase"] = mean_phase(F.col("date"))
    if "water_temp" in series.columns:
        lo, hi = OPTIMAL_TEMP
        cols["temp_optimal"] = flag(F.col("water_temp").between(lo, hi))
    return series.withColumns(cols)


def _windowed(base: DataFrame) -> DataFrame:
    """Columns that read earlier rows of the site: lags, frames, seasonal means."""
    columns = base.columns
    core = _core_sources(columns)
    order = site_order()
    frames = {n: _past(n) for n in set(WINDOWS) | set(EXTERNAL_WINDOWS)}
    cols: dict[str, Column] = {"row_no": (F.row_number().over(order) - 1).cast("int")}
    for k in LAGS:
        for prefix, src in core.items():
            cols[f"{prefix}_lag{k}"] = F.lag(src, k).over(order)
    externals = [c for c in EXTERNAL_SIX if c in columns]
    for c in externals:
        for k in EXTERNAL_LAGS:
            cols[f"{c}_lag{k}"] = F.lag(c, k).over(order)
    for n in WINDOWS:
        frame = frames[n]
        for prefix, src in core.items():
            cols[f"{prefix}_ma{n}"] = F.avg(src).over(frame)
            cols[f"{prefix}_std{n}"] = F.stddev_samp(src).over(frame)
        cols[f"aji_pp_max{n}"] = F.max("aji_per_person").over(frame)
        cols[f"aji_pp_min{n}"] = F.min("aji_per_person").over(frame)
    for c in externals:
        for n in EXTERNAL_WINDOWS:
            cols[f"{c}_ma{n}"] = F.avg(c).over(frames[n])
    for name, key in (("aji_pp_same_week_last_year", "week_of_year"),
                      ("aji_pp_month_avg", "month"),
                      ("aji_pp_dayofweek_avg", "dayofweek")):
        seasonal = (Window.partitionBy("site", key).orderBy("date")
                    .rowsBetween(Window.unboundedPreceding, -1))
        cols[name] = F.avg("aji_per_person").over(seasonal)
    # Last non-NULL value at or before one and two rows earlier, for the
    # forward-filled percent change.
    for prefix, src in (("aji_pp", "aji_per_person"), ("visitors", "visitors")):
        cols[f"_{prefix}_ff1"] = F.last(src, ignorenulls=True).over(_all_before())
        cols[f"_{prefix}_ff2"] = F.last(src, ignorenulls=True).over(
            site_order().rowsBetween(Window.unboundedPreceding, -2))
    if "water_temp" in columns:
        for k in sorted({1 + d for d in GRADIENT_SPANS} - set(LAGS)):
            cols[f"_temp_lag{k}"] = F.lag("water_temp", k).over(order)
        cols["temp_optimal_lag1"] = F.lag("temp_optimal", 1).over(order)
    if "weather" in columns:
        cols["weather_lag1"] = F.lag("weather", 1).over(order)
    return base.withColumns(cols)


def _temp_lag(k: int) -> Column:
    return F.col(f"temp_lag{k}") if k in LAGS else F.col(f"_temp_lag{k}")


def _derived(df: DataFrame, weather_values: list[str] | None) -> DataFrame:
    """Arithmetic on the windowed columns: trends, cyclic codes, changes,
    interactions, ratios and weather indicators."""
    columns = df.columns
    has_temp = "water_temp" in columns
    p = F.col("moon_phase")
    cols: dict[str, Column] = {
        "moon_phase_sin": F.sin(F.lit(TWO_PI) * p),
        "moon_phase_cos": F.cos(F.lit(TWO_PI) * p),
        "is_full_moon": flag((p > 0.4) & (p < 0.6)),
        "is_new_moon": flag((p < 0.1) | (p > 0.9)),
        "month_sin": F.sin(F.lit(TWO_PI) * F.col("month") / F.lit(12.0)),
        "month_cos": F.cos(F.lit(TWO_PI) * F.col("month") / F.lit(12.0)),
        "week_sin": F.sin(F.lit(TWO_PI) * F.col("week_of_year") / F.lit(52.0)),
        "week_cos": F.cos(F.lit(TWO_PI) * F.col("week_of_year") / F.lit(52.0)),
        "aji_pp_change": F.col("aji_pp_lag1") - F.col("aji_pp_lag2"),
        "aji_pp_pct_change": safe_ratio(F.col("_aji_pp_ff1"), F.col("_aji_pp_ff2")) - F.lit(1.0),
        "aji_pp_is_increasing": flag(F.col("aji_pp_lag1") > F.col("aji_pp_lag2")),
        "visitors_change": F.col("visitors_lag1") - F.col("visitors_lag2"),
        "visitors_pct_change": safe_ratio(F.col("_visitors_ff1"), F.col("_visitors_ff2")) - F.lit(1.0),
    }
    if has_temp:
        for d in GRADIENT_SPANS:
            cols[f"temp_gradient_{d}d"] = (_temp_lag(1) - _temp_lag(1 + d)) / F.lit(float(d))
        g1 = _temp_lag(1) - _temp_lag(2)
        cols["temp_acceleration"] = g1 - (_temp_lag(2) - _temp_lag(3))
        cols["temp_rising"] = flag(g1 > 0)
        cols["temp_falling"] = flag(g1 < 0)
    df = df.withColumns(cols)

    pp1, v1 = F.col("aji_pp_lag1"), F.col("visitors_lag1")
    moon, msin = F.col("moon_phase_sin"), F.col("month_sin")
    inter: dict[str, Column] = {
        "aji_pp_lag1_x_visitors_lag1": pp1 * v1,
        "aji_pp_lag1_x_moon": pp1 * moon,
        "aji_pp_lag1_x_month_sin": pp1 * msin,
    }
    if has_temp:
        t1, grad = F.col("temp_lag1"), F.col("temp_gradient_7d")
        inter.update({
            "aji_pp_lag1_x_temp_lag1": pp1 * t1,
            "aji_pp_lag1_x_temp_gradient": pp1 * grad,
            "aji_lag1_x_temp_lag1": F.col("aji_lag1") * t1,
            "temp_lag1_x_visitors_lag1": t1 * v1,
            "temp_lag1_x_moon": t1 * moon,
            "temp_lag1_x_month_sin": t1 * msin,
            "aji_pp_ma7_x_temp_gradient": F.col("aji_pp_ma7") * grad,
        })
    for n in (3, 7, 14):
        inter[f"aji_pp_to_ma{n}_ratio"] = safe_ratio(pp1, F.col(f"aji_pp_ma{n}") + F.lit(RATE_EPSILON))
    inter["visitors_to_ma7_ratio"] = safe_ratio(v1, F.col("visitors_ma7") + F.lit(VISITORS_EPSILON))
    if has_temp:
        inter["temp_to_ma7_ratio"] = safe_ratio(F.col("temp_lag1"), F.col("temp_ma7") + F.lit(TEMP_EPSILON))
    if "weather" in columns and weather_values:
        for v in sorted(set(weather_values)):
            inter[WEATHER_PREFIX + v] = flag(F.col("weather_lag1") == F.lit(v))
    df = df.withColumns(inter)
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def feature_table(history: DataFrame, weather_values: list[str] | None = None,
                  dedupe: bool = True) -> DataFrame:
    """The whole per-site feature table: history columns plus all features.

    ``weather_values`` fixes the vocabulary of the ``weather_lag1_{value}``
    indicators (no indicator columns when it is empty or None). With
    ``dedupe`` the history is first reduced to its series.
    """
    series = daily_series(history) if dedupe else history
    return _derived(_windowed(_base(series)), weather_values)


def build_features(history: DataFrame, weather_values: list[str] | None = None) -> DataFrame:
    """Feature table with the previous row's weather one-hot encoded.

    ``previous_weather`` maps the weather text to 1; every other text is 0. It
    holds any number of texts without looking through the history for them
    first. Texts listed in ``weather_values`` also get a 0/1 column each.
    """
    table = feature_table(history, weather_values)
    return table.withColumn(WEATHER_MAP, weather_map()) if "weather_lag1" in table.columns else table


def weather_map(prefix: str = "") -> Column:
    """The previous row's weather as a map from its text to 1; empty without a text."""
    text = F.coalesce("weather_lag1", F.lit(""))
    return F.map_filter(F.create_map(F.concat(F.lit(prefix), text), F.lit(1)),
                        lambda _name, _one: F.col("weather_lag1").isNotNull())


# Output columns of each feature family, for a full history.
_CORE = ("aji_pp", "aji", "visitors", "temp")
FAMILY_COLUMNS: dict[str, list[str]] = {
    "smoothed_rate": ["aji_per_person"],
    "chronological_order": ["row_no"],
    "core_lag_features": [f"{p}_lag{k}" for k in LAGS for p in _CORE],
    "external_lag_features": [f"{c}_lag{k}" for c in EXTERNAL_SIX for k in EXTERNAL_LAGS],
    "calendar_features": ["year", "month", "day", "dayofweek", "week_of_year",
                          "month_sin", "month_cos", "week_sin", "week_cos"],
    "seasonal_means": ["aji_pp_same_week_last_year", "aji_pp_month_avg", "aji_pp_dayofweek_avg"],
    "moon_features": ["moon_phase_sin", "moon_phase_cos", "is_full_moon", "is_new_moon"],
    "mean_moon_phase": ["moon_phase_mean"],
    "temperature_trend_features": [f"temp_gradient_{d}d" for d in GRADIENT_SPANS]
    + ["temp_acceleration", "temp_rising", "temp_falling", "temp_optimal", "temp_optimal_lag1"],
    "rolling_means": [f"{p}_ma{n}" for n in WINDOWS for p in _CORE]
    + [f"{c}_ma{n}" for c in EXTERNAL_SIX for n in EXTERNAL_WINDOWS],
    "rolling_deviations": [f"{p}_std{n}" for n in WINDOWS for p in _CORE],
    "rolling_extrema": [f"aji_pp_{s}{n}" for n in WINDOWS for s in ("max", "min")],
    "change_features": ["aji_pp_change", "aji_pp_pct_change", "aji_pp_is_increasing",
                        "visitors_change", "visitors_pct_change"],
    "interaction_features": ["aji_pp_lag1_x_visitors_lag1", "aji_pp_lag1_x_moon",
                             "aji_pp_lag1_x_month_sin", "aji_pp_lag1_x_temp_lag1",
                             "aji_pp_lag1_x_temp_gradient", "aji_lag1_x_temp_lag1",
                             "temp_lag1_x_visitors_lag1", "temp_lag1_x_moon",
                             "temp_lag1_x_month_sin", "aji_pp_ma7_x_temp_gradient"],
    "baseline_ratios": ["aji_pp_to_ma3_ratio", "aji_pp_to_ma7_ratio", "aji_pp_to_ma14_ratio",
                        "visitors_to_ma7_ratio", "temp_to_ma7_ratio"],
}

#: Every derived feature name of a full history (weather indicators aside).
DERIVED_FEATURES = [c for cols in FAMILY_COLUMNS.values() for c in cols]


def family(history: DataFrame, name: str) -> DataFrame:
    """One feature family of the series: ``site``, ``date`` and those of its
    columns that the history's optional columns allow."""
    series = daily_series(history)
    if name == "seasonal_means":
        # Its three windows have different keys, all within a site: one shuffle serves them.
        series = series.repartition("site")
    table = feature_table(series, dedupe=False)
    return table.select("site", "date", *[c for c in FAMILY_COLUMNS[name] if c in table.columns])


def weather_indicators(history: DataFrame, weather_values: list[str] | None = None) -> DataFrame:
    """The previous row's weather text, its map to 1, and a 0/1 column per listed text."""
    table = build_features(history, weather_values)
    return table.select("site", "date", "weather_lag1", WEATHER_MAP,
                        *[F.col(f"`{WEATHER_PREFIX}{v}`") for v in sorted(set(weather_values or []))])


def default_feature_columns(features: DataFrame) -> list[str]:
    """Model input columns when a model names none: every numeric or boolean
    column except identifiers, raw measures and text, and except names holding
    ``_count``. The three ISO-week columns are left out as well, so existing
    models trained on the default inputs keep their column set."""
    excluded = {"site", "date", "aji_count", "aji_per_person", "year", "weather",
                "weather_lag1", "visitors", "water_temp", "week_of_year", "week_sin", "week_cos",
                "row_no", "moon_phase_mean"}
    numeric = ("int", "bigint", "double", "float", "boolean", "smallint", "tinyint")
    return [name for name, dtype in features.dtypes
            if name not in excluded and "_count" not in name and dtype in numeric]


def feature_matrix(features: DataFrame, selected: list[str] | None = None) -> DataFrame:
    """Model inputs in model order: ``site``, ``date`` and the selected feature
    columns, or the default numeric features when none are selected."""
    names = list(selected) if selected else default_feature_columns(features)
    return features.select("site", "date", *[F.col(f"`{n}`") for n in names])


# Reference SQL (DuckDB) for the feature families, built from the same name
# lists as the Spark expressions. Doubles are rounded to nine decimals.

def _r(expr: str) -> str:
    return f"ROUND(CAST({expr} AS DOUBLE), 9) + 0.0"


_SRC = {"aji_pp": "rate", "aji": "aji_count", "visitors": "visitors", "temp": "water_temp"}
_W = "PARTITION BY site ORDER BY date"


def _frame(n: int | None, end: int = 1) -> str:
    start = "UNBOUNDED PRECEDING" if n is None else f"{n} PRECEDING"
    return f"({_W} ROWS BETWEEN {start} AND {end} PRECEDING)"


def _feature_sql_cte() -> str:
    cols = ["site", "date", "aji_count", "visitors", "water_temp", "weather", "moon_phase",
            "rate AS aji_per_person",
            "CAST(row_number() OVER (" + _W + ") - 1 AS INTEGER) AS row_no",
            "CAST(year(date) AS INTEGER) AS year", "CAST(month(date) AS INTEGER) AS month",
            "CAST(day(date) AS INTEGER) AS day", "CAST(isodow(date) - 1 AS INTEGER) AS dayofweek",
            "CAST(weekofyear(date) AS INTEGER) AS week_of_year"]
    for k in sorted(set(LAGS) | {4, 8, 15}):
        for p, src in _SRC.items():
            cols.append(f"lag({src}, {k}) OVER ({_W}) AS {p}_lag{k}")
    for c in EXTERNAL_SIX:
        for k in EXTERNAL_LAGS:
            cols.append(f"lag({c}, {k}) OVER ({_W}) AS {c}_lag{k}")
    for n in WINDOWS:
        for p, src in _SRC.items():
            cols.append(f"AVG({src}) OVER {_frame(n)} AS {p}_ma{n}")
            cols.append(f"STDDEV_SAMP({src}) OVER {_frame(n)} AS {p}_std{n}")
        cols.append(f"MAX(rate) OVER {_frame(n)} AS aji_pp_max{n}")
        cols.append(f"MIN(rate) OVER {_frame(n)} AS aji_pp_min{n}")
    for c in EXTERNAL_SIX:
        for n in EXTERNAL_WINDOWS:
            cols.append(f"AVG({c}) OVER {_frame(n)} AS {c}_ma{n}")
    for name, key in (("aji_pp_same_week_last_year", "weekofyear(date)"), ("aji_pp_month_avg", "month(date)"),
                      ("aji_pp_dayofweek_avg", "isodow(date)")):
        cols.append(f"AVG(rate) OVER (PARTITION BY site, {key} ORDER BY date "
                    f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS {name}")
    for p, src in (("aji_pp", "rate"), ("visitors", "visitors")):
        cols.append(f"last_value({src} IGNORE NULLS) OVER {_frame(None, 1)} AS _{p}_ff1")
        cols.append(f"last_value({src} IGNORE NULLS) OVER {_frame(None, 2)} AS _{p}_ff2")
    cols.append(f"lag(CASE WHEN water_temp BETWEEN {OPTIMAL_TEMP[0]} AND {OPTIMAL_TEMP[1]} THEN 1 ELSE 0 END, 1) "
                f"OVER ({_W}) AS temp_optimal_lag1")
    from panelcast.operators.evaluate import SERIES_CTE
    return (f"WITH {SERIES_CTE},\n"
            f"b AS (SELECT *, aji_count::DOUBLE / NULLIF(visitors + 1, 0) AS rate FROM series),\n"
            f"f AS (SELECT {', '.join(cols)} FROM b),\n"
            f"g AS (SELECT *,\n"
            f"  (temp_lag1 - temp_lag2) AS temp_gradient_1d, (temp_lag1 - temp_lag4) / 3.0 AS temp_gradient_3d,\n"
            f"  (temp_lag1 - temp_lag8) / 7.0 AS temp_gradient_7d, (temp_lag1 - temp_lag15) / 14.0 AS temp_gradient_14d,\n"
            f"  sin(2 * pi() * moon_phase) AS moon_phase_sin, cos(2 * pi() * moon_phase) AS moon_phase_cos,\n"
            f"  sin(2 * pi() * month / 12.0) AS month_sin, cos(2 * pi() * month / 12.0) AS month_cos,\n"
            f"  sin(2 * pi() * week_of_year / 52.0) AS week_sin, cos(2 * pi() * week_of_year / 52.0) AS week_cos\n"
            f"  FROM f)\n")


def _family_select(family: str) -> str:
    """SELECT list of one family over CTE ``g``."""
    if family == "smoothed_rate":
        return _r("aji_per_person") + " AS aji_per_person"
    if family == "chronological_order":
        return "row_no"
    if family == "core_lag_features":
        return ", ".join((_r(f"{p}_lag{k}") if p in ("aji_pp", "temp") else f"{p}_lag{k}") + f" AS {p}_lag{k}"
                         for k in LAGS for p in _CORE)
    if family == "external_lag_features":
        return ", ".join(_r(c) + f" AS {c}" for c in FAMILY_COLUMNS[family])
    if family == "calendar_features":
        return ("year, month, day, dayofweek, week_of_year, " + _r("month_sin") + " AS month_sin, "
                + _r("month_cos") + " AS month_cos, " + _r("week_sin") + " AS week_sin, "
                + _r("week_cos") + " AS week_cos")
    if family == "moon_features":
        return (_r("moon_phase_sin") + " AS moon_phase_sin, " + _r("moon_phase_cos") + " AS moon_phase_cos, "
                "CAST(CASE WHEN moon_phase > 0.4 AND moon_phase < 0.6 THEN 1 ELSE 0 END AS INTEGER) AS is_full_moon, "
                "CAST(CASE WHEN moon_phase < 0.1 OR moon_phase > 0.9 THEN 1 ELSE 0 END AS INTEGER) AS is_new_moon")
    if family == "mean_moon_phase":
        c = "29.53058867"
        n = "CAST(datediff('day', DATE '2000-01-06', date) AS DOUBLE)"
        return _r(f"(((({n}) % {c}) + {c}) % {c}) / {c}") + " AS moon_phase_mean"
    if family == "temperature_trend_features":
        lo, hi = OPTIMAL_TEMP
        return ", ".join([_r(f"temp_gradient_{d}d") + f" AS temp_gradient_{d}d" for d in GRADIENT_SPANS] + [
            _r("(temp_lag1 - temp_lag2) - (temp_lag2 - temp_lag3)") + " AS temp_acceleration",
            "CAST(CASE WHEN temp_gradient_1d > 0 THEN 1 ELSE 0 END AS INTEGER) AS temp_rising",
            "CAST(CASE WHEN temp_gradient_1d < 0 THEN 1 ELSE 0 END AS INTEGER) AS temp_falling",
            f"CAST(CASE WHEN water_temp BETWEEN {lo} AND {hi} THEN 1 ELSE 0 END AS INTEGER) AS temp_optimal",
            "CAST(temp_optimal_lag1 AS INTEGER) AS temp_optimal_lag1"])
    if family == "change_features":
        return (_r("aji_pp_lag1 - aji_pp_lag2") + " AS aji_pp_change, "
                + _r("_aji_pp_ff1 / NULLIF(_aji_pp_ff2, 0) - 1") + " AS aji_pp_pct_change, "
                "CAST(CASE WHEN aji_pp_lag1 > aji_pp_lag2 THEN 1 ELSE 0 END AS INTEGER) AS aji_pp_is_increasing, "
                "visitors_lag1 - visitors_lag2 AS visitors_change, "
                + _r("_visitors_ff1::DOUBLE / NULLIF(_visitors_ff2, 0) - 1") + " AS visitors_pct_change")
    if family == "interaction_features":
        pairs = [("aji_pp_lag1", "visitors_lag1"), ("aji_pp_lag1", "moon_phase_sin"),
                 ("aji_pp_lag1", "month_sin"), ("aji_pp_lag1", "temp_lag1"), ("aji_pp_lag1", "temp_gradient_7d"),
                 ("aji_lag1", "temp_lag1"), ("temp_lag1", "visitors_lag1"), ("temp_lag1", "moon_phase_sin"),
                 ("temp_lag1", "month_sin"), ("aji_pp_ma7", "temp_gradient_7d")]
        return ", ".join(_r(f"{a} * {b}") + f" AS {name}" for (a, b), name in zip(pairs, FAMILY_COLUMNS[family]))
    if family == "baseline_ratios":
        return ", ".join([_r(f"aji_pp_lag1 / NULLIF(aji_pp_ma{n} + {RATE_EPSILON}, 0)") + f" AS aji_pp_to_ma{n}_ratio"
                          for n in (3, 7, 14)] + [
            _r(f"visitors_lag1 / NULLIF(visitors_ma7 + {VISITORS_EPSILON}, 0)") + " AS visitors_to_ma7_ratio",
            _r(f"temp_lag1 / NULLIF(temp_ma7 + {TEMP_EPSILON}, 0)") + " AS temp_to_ma7_ratio"])
    return ", ".join(_r(c) + f" AS {c}" for c in FAMILY_COLUMNS[family])


def _family_sql(family: str) -> str:
    return _feature_sql_cte() + f"SELECT site, date, {_family_select(family)} FROM g"


FEATURE_FAMILY_SQL = {name: _family_sql(name) for name in FAMILY_COLUMNS}
