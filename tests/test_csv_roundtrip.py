"""The record and cell splitter reads back exactly what Python's csv writer
wrote, for random cells with commas, quotes, spaces and line breaks."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.functions import text

cell = st.text(alphabet=st.sampled_from(list('ab 1,"\nアジ℃')), min_size=1, max_size=6)
table = st.lists(st.lists(cell, min_size=3, max_size=3), min_size=1, max_size=5)


@settings(max_examples=20, deadline=None)
@given(rows=table, crlf=st.booleans())
def test_cells_round_trip(spark, rows, crlf):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\r\n" if crlf else "\n").writerows(rows)
    df = spark.createDataFrame([(buf.getvalue(),)], "content string")
    parsed = df.select(F.transform(text.records(F.col("content")), text.cells).alias("rows")).collect()[0].rows
    expected = [r for r in rows if "".join(r) != ""]
    assert parsed == expected
