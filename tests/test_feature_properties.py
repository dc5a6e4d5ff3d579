"""Rolling features against a brute-force Python version on random series
with missing values, and independence from row order and partitioning."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.operators import features

values = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=500)), min_size=1, max_size=45)


def brute(series, n, how):
    out = []
    for i in range(len(series)):
        frame = [x for x in series[max(0, i - n):i] if x is not None]
        if how == "mean":
            out.append(statistics.fmean(frame) if frame else None)
        elif how == "std":
            out.append(statistics.stdev(frame) if len(frame) >= 2 else None)
        elif how == "max":
            out.append(max(frame) if frame else None)
    return out


def close(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9,
                                                                                             abs_tol=1e-9))
               for x, y in zip(a, b, strict=True))


@settings(max_examples=12, deadline=None)
@given(counts=values, gaps=st.lists(st.integers(min_value=1, max_value=4), min_size=45, max_size=45),
       partitions=st.integers(min_value=1, max_value=5))
def test_rolling_frames_match_brute_force(spark, counts, gaps, partitions):
    day = dt.date(2025, 1, 1)
    rows = []
    for c, g in zip(counts, gaps):
        day += dt.timedelta(days=g)
        rows.append(("s", day, c, 0))
    df = spark.createDataFrame(list(reversed(rows)), "site string, date date, aji_count bigint, visitors bigint")
    out = features.feature_table(df.repartition(partitions), []).orderBy("date").collect()
    rate = [None if c is None else float(c) for c in counts]
    for n in (3, 7, 30):
        assert close([r[f"aji_pp_ma{n}"] for r in out], brute(rate, n, "mean"))
        assert close([r[f"aji_pp_std{n}"] for r in out], brute(rate, n, "std"))
        assert close([r[f"aji_pp_max{n}"] for r in out], brute(rate, n, "max"))
    assert [r["aji_lag7"] for r in out] == [None] * min(7, len(counts)) + counts[:-7]
    filled = []
    last = None
    for x in rate:
        filled.append(last)
        last = x if x is not None else last
    expected_pct = [None, None] + [None if (f2 is None or f2 == 0 or f1 is None) else f1 / f2 - 1
                                   for f1, f2 in zip(filled[2:], filled[1:-1])]
    assert close([r["aji_pp_pct_change"] for r in out], expected_pct[:len(out)])
