"""Turning a day's head and body reports into one daily record.

The head's first data row carries the weather text, the water temperature
and the visitor count; the body lists the catch per species. Parsing follows
the reports' quirks: visitors come from ``来場者数`` whenever that column
exists (even with an empty cell), otherwise from ``入場者数``; numbers are the
first run of digits (full-width digits count); a temperature text whose digit
run is no number rejects the day. Each day is parsed on its own, so a bad day
never affects another, and every rejected day keeps its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions import text
from panelcast.sources.reports import day_files, with_parsed_rows

#: Report column names (as the piers write them).
WEATHER_CELL = "天気"
TEMPERATURE_CELL = "水温"
VISITORS_CELL = "来場者数"
ENTRANTS_CELL = "入場者数"
SPECIES_CELL = "魚"
TOTAL_CELL = "合計"

#: The target species: horse mackerel.
TARGET_SPECIES = "アジ"


def _first_data_row(rows: Column) -> Column:
    return F.try_element_at(F.filter(rows, lambda r: r["row_no"] == 1), F.lit(1))


def head_measures(rows: Column) -> dict[str, Column]:
    """Weather, visitors and water temperature from a head file's parsed rows,
    plus whether it has a data row and whether its temperature text is bad."""
    first = _first_data_row(rows)
    cells = first["cells"]
    visitors_text = F.when(F.map_contains_key(cells, VISITORS_CELL), F.try_element_at(cells, F.lit(VISITORS_CELL))) \
        .otherwise(F.try_element_at(cells, F.lit(ENTRANTS_CELL)))
    temp_run = text.first_number_run(F.try_element_at(cells, F.lit(TEMPERATURE_CELL)))
    temp_value = F.when(temp_run != "", temp_run.try_cast("double"))
    bad_temp = F.coalesce((temp_run != "") & temp_value.isNull(), F.lit(False))
    return {
        "has_row": first.isNotNull(),
        "weather": F.try_element_at(cells, F.lit(WEATHER_CELL)),
        "visitors": text.first_digit_run(visitors_text),
        "water_temp": temp_value,
        "bad_temp": bad_temp,
    }


def species_total(rows: Column, species: str = TARGET_SPECIES) -> Column:
    """The ``合計`` of the first body row whose ``魚`` equals ``species`` exactly:
    a whole number as written, else its first digit run, else 0; 0 when no
    row matches or the body has only a header. ``rows`` are parsed body rows."""
    match = F.try_element_at(
        F.filter(rows, lambda r: (r["row_no"] >= 1) & (F.try_element_at(r["cells"], F.lit(SPECIES_CELL)) == species)),
        F.lit(1))
    total = F.try_element_at(match["cells"], F.lit(TOTAL_CELL))
    return F.coalesce(text.whole_number(total), text.first_digit_run(total), F.lit(0).cast("bigint"))


def parse_report_heads(report_files: DataFrame, at: str | None = None) -> DataFrame:
    """Per report day whose current head has a data row: weather, visitors,
    water temperature and the bad-temperature flag."""
    days = with_parsed_rows(day_files(report_files, at).where(F.col("head_content").isNotNull()),
                            "head_content", "head_rows")
    m = head_measures(F.col("head_rows"))
    return (days.select("site", "date", *[v.alias(k) for k, v in m.items()])
            .where("has_row").drop("has_row"))


def target_species_counts(report_files: DataFrame, species: str = TARGET_SPECIES,
                          at: str | None = None) -> DataFrame:
    """Per report day whose current body has a header: the target species total."""
    days = with_parsed_rows(day_files(report_files, at).where(F.col("body_content").isNotNull()),
                            "body_content", "body_rows")
    has_header = F.try_element_at(F.col("body_rows"), F.lit(1))["cells"].isNotNull()
    return (days.where(has_header)
            .select("site", "date", species_total(F.col("body_rows"), species).alias("aji_count")))


def assemble_days(days: DataFrame, species: str = TARGET_SPECIES, keep_rows: bool = False) -> DataFrame:
    """One daily record per row of :func:`day_files`, or the reason it is
    rejected: 'missing_head', 'empty_head', 'bad_temperature', 'missing_body'
    or 'bad_body' (the first that applies). Rejected days have NULL measures.
    Columns of ``days`` besides the file contents are carried through, with
    ``keep_rows`` also the parsed ``head_rows`` and ``body_rows``."""
    extra = [c for c in days.columns if c not in ("site", "date", "head_content", "body_content")]
    rows = with_parsed_rows(with_parsed_rows(days, "head_content", "head_rows"), "body_content", "body_rows") \
        .select("site", "date", *extra, "head_rows", "body_rows")
    extra += ["head_rows", "body_rows"] if keep_rows else []
    m = head_measures(F.col("head_rows"))
    body_empty = F.try_element_at(F.col("body_rows"), F.lit(1))["cells"].isNull()
    error = (F.when(F.col("head_rows").isNull(), F.lit("missing_head"))
             .when(~m["has_row"], F.lit("empty_head"))
             .when(m["bad_temp"], F.lit("bad_temperature"))
             .when(F.col("body_rows").isNull(), F.lit("missing_body"))
             .when(body_empty, F.lit("bad_body")))
    parsed = rows.select("site", "date",
                         species_total(F.col("body_rows"), species).alias("aji_count"),
                         m["visitors"].alias("visitors"), m["water_temp"].alias("water_temp"),
                         m["weather"].alias("weather"), error.alias("error"), *extra)
    ok = F.col("error").isNull()
    return parsed.select("site", "date",
                         *[F.when(ok, F.col(c)).alias(c) for c in ("aji_count", "visitors", "water_temp", "weather")],
                         "error", *extra)


def parse_daily_reports(report_files: DataFrame, at: str | None = None,
                        species: str = TARGET_SPECIES) -> DataFrame:
    """Assemble one daily record (or a rejection) per report day, from the
    versions of its files in force at ``at``."""
    return assemble_days(day_files(report_files, at), species)
