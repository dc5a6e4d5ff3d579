"""Periodic runs of words, found while a text is read, and their removal.

Pages with broken templates and looping generators repeat a phrase many times in a
row. Such a run has a period (the words of one phrase) and an extent.

Every completed block of 1, 2, 4, 8, ... words, aligned to its own size, becomes a
catcher. A repetition with a period between one and two block sizes contains an
aligned block that occurs again one period later. So each appended word needs a
single comparison per block size: does the suffix that ends here equal the catcher
one to two blocks before it? A match is a square, and the stretch of equal words
around it is the run. Matches inside a known run with the same period, or a divisor
of it, add nothing. Suffixes are compared by hash and every match is then checked
word by word, so the result is exact.

The work is near linear in the words of a text and happens row by row: no shuffle,
and memory for one batch of texts and a few numbers for each word of one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words and this many periods.
MIN_WORDS = 6
MIN_PERIODS = 4
#: Words that are appended together. The runs don't depend on it.
APPENDED_TOGETHER = 1 << 16

_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes."""
    x = left * _FIRST + right
    x ^= x >> np.uint64(32)
    x *= _SECOND
    return x ^ (x >> np.uint64(29))


def _equal_until(words: np.ndarray, at: int, period: int) -> int:
    """The first position from ``at`` on whose word differs from the one a period later."""
    end, step = len(words) - period, 32
    while at < end:
        stop = min(at + step, end)
        differs = words[at:stop] != words[at + period:stop + period]
        if differs.any():
            return at + int(differs.argmax())
        at, step = stop, step * 2
    return max(at, end)


class RunCatcher:
    """The periodic runs of a growing sequence of words, given as whole numbers."""

    def __init__(self) -> None:
        self.words = np.empty(0, "int64")
        # For each block size: hashes of the completed blocks, and of the latest windows of that size.
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        self._found: list[tuple[int, int, int]] = []

    def append(self, words: np.ndarray) -> None:
        """Read further words."""
        if not len(words):
            return
        before = len(self.words)
        self.words = np.concatenate([self.words, words])
        self._found = [(start, _equal_until(self.words, end - period, period) + period if end == before else end, period)
                       for start, end, period in self._found]
        hashes = _mixed(words.astype("uint64"), np.zeros(len(words), "uint64"))
        level = 0
        while len(hashes):
            size = 1 << level
            first = len(self.words) - size + 1 - len(hashes)
            if level == len(self._levels):
                self._levels.append((hashes[:0], hashes[:0]))
            blocks, latest = self._levels[level]
            blocks = np.concatenate([blocks, hashes[-first % size::size]])
            self._catch(level, first, hashes, blocks)
            windows = np.concatenate([latest, hashes])
            self._levels[level] = blocks, windows[-size:]
            hashes = _mixed(windows[:-size], windows[size:])
            level += 1

    def _catch(self, level: int, first: int, hashes: np.ndarray, blocks: np.ndarray) -> None:
        """Compare new windows with the catchers before them and follow up the matches."""
        size = 1 << level
        skip = max(0, size - first)
        at = np.arange(first + skip, first + len(hashes))
        at = at[hashes[skip:] == blocks[(at >> level) - 1]]
        if not len(at):
            return
        block = ((at >> level) - 1) << level
        period = at - block
        new = np.ones(len(at), bool)
        for start, end, known in self._found:
            if end - start >= 2 * size:
                near = slice(*np.searchsorted(block, (start, end)))
                new[near] &= (period[near] % known != 0) | (at[near] + size > end)
        block, period = block[new], period[new]
        order = np.lexsort((block, period))
        block, period = block[order], period[order]
        # Neighbouring blocks with the same period lie in one run.
        head = np.ones(len(block), bool)
        head[1:] = (np.diff(period) != 0) | (np.diff(block) != size)
        for b, p in zip(block[head].tolist(), period[head].tolist()):
            stop = _equal_until(self.words, b, p)
            if stop - b >= size:
                # Backwards, the word before the block and the one a period later come first.
                back = self.words[:b + p][::-1]
                self._found.append((b - _equal_until(back, 0, p), stop + p, p))

    def runs(self, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
        """Start, length and smallest period of every run that is long enough, in this order."""
        return sorted({(start, end - start, period) for start, end, period in self._found
                       if end - start >= max(min_words, min_periods * period)})


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a list of words."""
    known = {word: i for i, word in enumerate(dict.fromkeys(words))}
    numbers = np.fromiter(map(known.__getitem__, words), "int64", len(words))
    catcher = RunCatcher()
    for at in range(0, len(numbers), APPENDED_TOGETHER):
        catcher.append(numbers[at:at + APPENDED_TOGETHER])
    return catcher.runs()


def collapse(text: bytes | None) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text and its words with only the first period of every run, joined by spaces."""
    words = (text or b"").split()  # at the white space of ASCII alone, as these are bytes
    runs = runs_of(words)
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return runs, b" ".join(words).decode("utf-8", "replace")


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``runs`` and ``collapsed`` for every row of ``docs``.

    ``runs`` lists ``start``, ``length`` and ``period`` in words, by start and
    period. ``collapsed`` is the text with only the first period of each run and one
    space between words. A text that is null or has no words has no runs and
    collapses to nothing. Repeated rows give repeated results; other columns are
    ignored.
    """
    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def collapsed(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = [collapse(text) for text in batch]
            yield pd.DataFrame({
                "runs": pd.Series([[dict(zip(("start", "length", "period"), run)) for run in runs]
                                   for runs, _ in rows], dtype=object),
                "collapsed": pd.Series([text for _, text in rows], dtype=object)})

    return (docs.select(F.col(id_col), collapsed(F.col(text_col).cast("binary")).alias("_found"))
            .select(id_col, "_found.*"))


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, exactly compared; of equal ones the first, then the shortest period."""
    def better(best: Column, run: Column) -> Column:
        # Runs come by start and period, so an equal one never replaces an earlier one.
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), better)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, its strongest run, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs).withColumn("_top", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_top.start", "_top.length", "_top.period",
        F.floor(F.col("_top.length") * 1000 / F.col("_top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
