"""Finding report values that the fixed reading rules store wrongly.

The rules take the first run of digits, so 1,200 visitors become 1 and a total written
for "アジ " isn't found. Each value is read again as a person would, and those that
were stored otherwise are reported before they spoil features and training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.text import strip_space, written_number
from panelcast.operators.ingest import (
    ENTRANTS_CELL, SPECIES_CELL, TARGET_SPECIES, TEMPERATURE_CELL, TOTAL_CELL, VISITORS_CELL, assemble_days)
from panelcast.sources.reports import day_files


def misread_report_values(report_files: DataFrame, species: str = TARGET_SPECIES) -> DataFrame:
    """Values of accepted report days that are stored otherwise than the report says.

    Returns ``site``, ``date``, ``field``, the ``cell`` as written, ``stored_value`` and
    ``read_value``. A count for the species that has no number is read as 0.
    """
    days = assemble_days(day_files(report_files), species, keep_rows=True).where(F.col("error").isNull())
    head = F.get(F.filter("head_rows", lambda r: r["row_no"] == 1), F.lit(0))["cells"]
    named = F.get(F.filter("body_rows", lambda r: (r["row_no"] >= 1) & (
        strip_space(F.try_element_at(r["cells"], F.lit(SPECIES_CELL))) == species)), F.lit(0))["cells"]
    cell = lambda cells, name: F.try_element_at(cells, F.lit(name))
    fields = F.array(*[F.struct(F.lit(name).alias("field"), text.alias("cell"), F.col(name).cast("double").alias("stored_value"))
                       for name, text in (("visitors", F.coalesce(cell(head, VISITORS_CELL), cell(head, ENTRANTS_CELL))),
                                          ("water_temp", cell(head, TEMPERATURE_CELL)), ("aji_count", cell(named, TOTAL_CELL)))])
    read = F.coalesce(written_number(F.col("cell")), F.when(F.col("field") == "aji_count", 0.0))
    return (days.select("site", "date", F.inline(fields)).withColumn("read_value", read)
            .where(~F.col("stored_value").eqNullSafe(F.col("read_value"))))
