"""Reading report files by their own headers and assembling daily records.

The report texts below are made up for the tests, with the quirks real
exports show: byte-order marks, CRLF, quoted commas, unit suffixes and
full-width digits.
"""

from __future__ import annotations

import datetime as dt

import pytest

from panelcast.operators import ingest
from panelcast.sources import reports

HEAD = "日付,天気,水温,来場者数,潮\n2026/05/01,晴れ,{temp},{visitors},中潮\n"
BODY = "魚,合計,最小,最大\nサバ,10,1,2\nアジ,{total},3,4\n"
T0 = dt.datetime(2026, 5, 1, 12, 0)


def files(spark, rows):
    return spark.createDataFrame(
        [(p, ts, len(c.encode()), c) for p, ts, c in rows],
        "path string, landed_at timestamp, size_bytes bigint, content string")


def day(spark, head=None, body=None, site="a", date="2026-05-01"):
    rows = []
    if head is not None:
        rows.append((f"data/{site}/{date}/head.csv", T0, head))
    if body is not None:
        rows.append((f"data/{site}/{date}/body.csv", T0, body))
    out = ingest.parse_daily_reports(files(spark, rows)).collect()
    return out[0] if out else None


@pytest.mark.parametrize("temp,expected", [("18.5℃", 18.5), ("-1.5℃", 1.5), ("１８.５", 18.5), ("不明", None), ("", None)])
def test_water_temperature(spark, temp, expected):
    r = day(spark, HEAD.format(temp=temp, visitors="300人"), BODY.format(total="5"))
    assert r.error is None and r.water_temp == expected


def test_bad_temperature_rejects_the_day(spark):
    r = day(spark, HEAD.format(temp="1.2.3", visitors="300人"), BODY.format(total="5"))
    assert r.error == "bad_temperature" and r.aji_count is None


@pytest.mark.parametrize("visitors,expected", [("320人", 320), ("３２０人", 320), ('"1,200人"', 1), ("約35名", 35), ("", None)])
def test_visitors(spark, visitors, expected):
    r = day(spark, HEAD.format(temp="18℃", visitors=visitors), BODY.format(total="5"))
    assert r.visitors == expected


def test_visitor_column_present_but_empty_wins_over_entrants(spark):
    head = "日付,来場者数,入場者数,水温\n2026/05/01,,150人,18℃\n"
    assert day(spark, head, BODY.format(total="5")).visitors is None
    head2 = "日付,入場者数,水温\n2026/05/01,150人,18℃\n"
    assert day(spark, head2, BODY.format(total="5")).visitors == 150


@pytest.mark.parametrize("total,expected", [("12匹", 12), ("約30", 30), ('"1,234"', 1), (" 7 ", 7), ("-3", -3),
                                            ("１２", 12), ("", 0), ("不明", 0), ("NA", 0)])
def test_species_total(spark, total, expected):
    r = day(spark, HEAD.format(temp="18℃", visitors="10人"), BODY.format(total=total))
    assert r.aji_count == expected


def test_first_matching_species_row_counts(spark):
    body = "魚,合計\nアジ ,99\nアジ,5\nアジ,9\n"
    assert day(spark, HEAD.format(temp="18℃", visitors="10人"), body).aji_count == 5


def test_missing_species_or_header_only_body_gives_zero(spark):
    assert day(spark, HEAD.format(temp="18℃", visitors="10人"), "魚,合計\nサバ,4\n").aji_count == 0
    assert day(spark, HEAD.format(temp="18℃", visitors="10人"), "魚,合計\n").aji_count == 0


@pytest.mark.parametrize("head,body,error", [
    (None, "魚,合計\n", "missing_head"),
    ("", "魚,合計\n", "empty_head"),
    ("日付,水温\n", "魚,合計\n", "empty_head"),
    ("日付,水温\n2026/05/01,18℃\n", None, "missing_body"),
    ("日付,水温\n2026/05/01,18℃\n", "", "bad_body"),
])
def test_rejections(spark, head, body, error):
    assert day(spark, head, body).error == error


def test_each_file_read_by_its_own_header_with_bom_crlf_and_quotes(spark):
    head = '﻿水温,天気,"備考"\r\n18.5℃,"くもり, のち雨","He said ""hi""\nthen left"\r\n\r\n'
    rows = reports.read_daily_reports(files(spark, [("data/a/2026-05-01/head.csv", T0, head)])).collect()
    assert len(rows) == 1
    cells = rows[0].cells
    assert cells["水温"] == "18.5℃" and cells["天気"] == "くもり, のち雨"
    assert cells["備考"] == 'He said "hi"\nthen left'


def test_short_rows_duplicate_headers_and_null_tokens(spark):
    text = "a,b,a,c\n1,N/A\nx,y,z,w\n"
    rows = sorted(reports.read_daily_reports(files(spark, [("data/s/2026-05-01/body.csv", T0, text)])).collect(),
                  key=lambda r: r.row_no)
    assert rows[0].cells == {"a": "1", "b": None, "c": None}
    assert rows[1].cells == {"a": "x", "b": "y", "c": "w"}


def test_header_only_and_empty_files(spark):
    out = reports.read_daily_reports(files(spark, [("data/s/2026-05-01/head.csv", T0, "a,b\n"),
                                                   ("data/s/2026-05-01/body.csv", T0, "")])).collect()
    got = {r.kind: (r.row_no, r.cells) for r in out}
    assert got == {"head": (0, {}), "body": (0, None)}


def test_newest_version_in_force(spark):
    old = HEAD.format(temp="18℃", visitors="10人")
    new = HEAD.format(temp="19℃", visitors="20人")
    rows = [("data/a/2026-05-01/head.csv", T0, old), ("data/a/2026-05-01/head.csv", T0 + dt.timedelta(hours=3), new),
            ("data/a/2026-05-01/body.csv", T0, BODY.format(total="5"))]
    assert ingest.parse_daily_reports(files(spark, rows)).collect()[0].visitors == 20
    at_noon = ingest.parse_daily_reports(files(spark, rows), at="2026-05-01 13:00:00").collect()[0]
    assert at_noon.visitors == 10


def test_paths_outside_day_folders_are_ignored(spark):
    rows = [("data/a/20260501/head.csv", T0, "x\n1\n"), ("data/a/2026-02-30/head.csv", T0, "x\n1\n"),
            ("data/a/latest/body.csv", T0, "x\n"), ("data/a/2026-05-01/page.html", T0, "<html>")]
    assert ingest.parse_daily_reports(files(spark, rows)).count() == 0
    folders = {r.folder for r in reports.discover_day_folders(files(spark, rows)).collect()}
    assert folders == {"2026-02-30", "2026-05-01"}
