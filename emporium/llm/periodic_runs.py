"""Periodic runs of words, found online by catching squares over power-of-two blocks.

Text that a broken crawler or generator wrote often repeats a stretch of words many times over.
``SquareCatcher`` reads words as they come. Whenever a block of 1, 2, 4, ... words is complete, it
becomes a catcher: the words read later are compared with it at every distance from about two
to four block lengths. A run with period ``q`` and ``exponent`` repeats holds ``exponent - 1``
blocks in a row that recur ``q`` words later, so it is caught at the level whose distances
include ``q``. What is caught is compared word by word, extended to its ends and merged with what
was known, so hashes only propose candidates.

The work for a text of ``n`` words is in proportion to ``n log n``. Multiples of a period are skipped, so
that one word repeated a million times is as cheap as any text.

Defined cases: words are separated by ASCII white space; null texts and texts without words have
no runs; repeated rows are reported alike; an empty table gives an empty result; the result has
fixed columns, so other input columns are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import exact_ids, with_id_type

EXPONENT = 4
MIN_WORDS = 6
# An odd number, so that it has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15

RUNS = "array<struct<start: long, length: long, period: long>>"


@functools.lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, dtype=np.uint64), np.full(n - 1, base, dtype=np.uint64)]))


class SquareCatcher:
    """Runs of at least ``exponent`` repeats among the words appended so far."""

    def __init__(self, exponent: int = EXPONENT, min_words: int = MIN_WORDS):
        if exponent < 2:
            raise ValueError("a run repeats at least twice")
        self.exponent, self.min_words = exponent, min_words
        self.words: list[bytes] = []
        # Sums of word hashes, each divided by a power of the base, give the hash of any stretch.
        self.sums = np.zeros(1, dtype=np.uint64)
        self.ends: dict[tuple[int, int], int] = {}  # (period, start) of each run to its end
        self.compared: dict[int, int] = {}  # words already compared with the catchers of each size

    def append(self, words: Iterable[bytes]) -> None:
        before = len(self.words)
        self.words.extend(words)
        n = len(self.words)
        hashes = np.fromiter(map(hash, self.words[before:]), np.int64, n - before).view(np.uint64)
        room = 1 << n.bit_length()
        self.sums = np.concatenate([self.sums, self.sums[-1] + np.cumsum(hashes * _powers(pow(BASE, -1, 1 << 64), room)[before:n])])
        for (period, start), end in self.ends.items():
            if end == before:
                self.ends[period, start] = self._last(end, period)
        for size in self._sizes():
            if n // size > self.compared.get(size, 0) // size:
                self._catch(size)

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, smallest period) of every run, by start and period."""
        for size in self._sizes():
            if self.compared.get(size, 0) < len(self.words):
                self._catch(size)
        found: dict[tuple[int, int], int] = {}
        for (period, start), end in sorted(self.ends.items()):
            if end - start >= max(self.min_words, self.exponent * period):
                found.setdefault((start, end - start), period)
        return sorted((start, length, period) for (start, length), period in found.items())

    def _sizes(self) -> Iterator[int]:
        """Block sizes whose smallest distance leaves room for a run."""
        size = 1
        while self.exponent * (2 * size - 1) <= len(self.words):
            yield size
            size *= 2

    def _last(self, end: int, period: int) -> int:
        words = self.words
        while end < len(words) and words[end] == words[end - period]:
            end += 1
        return end

    def _catch(self, size: int) -> None:
        """Compare the words not yet seen by the catchers of this size with them."""
        n, row = len(self.words), self.exponent - 1
        low = max(0, self.compared.get(size, 0) // size - row - 4) * size
        self.compared[size] = n
        up = _powers(BASE, 1 << n.bit_length())
        hashes = (self.sums[low + size:] - self.sums[low:n + 1 - size]) * up[low:n + 1 - size]
        catchers = np.repeat(hashes[::size], size)
        for nearest in (2 * size - 1, 3 * size - 1):
            # The words from low + nearest + i on meet the block that i lies in, nearest + i % size words before.
            hit = hashes[nearest:] == catchers[:max(len(hashes) - nearest, 0)]
            for _ in range(row - 1):
                hit = hit[:-size] & hit[size:] if len(hit) > size else hit[:0]  # one more block in a row
            at = np.flatnonzero(hit)
            if len(at):
                self._merge(low + nearest + at, nearest + at % size, row * size, min(2 * size - 2, row * size))

    def _merge(self, starts: np.ndarray, periods: np.ndarray, length: int, short: int) -> None:
        """Turn caught squares into runs.

        Squares inside a run with a period of up to ``short`` are skipped: they are so long that
        their own period must be a multiple of it.
        """
        known = sorted((start, end) for (period, start), end in self.ends.items() if period <= short)
        if known:
            begin, end = np.array(known).T
            which = np.searchsorted(begin, starts - periods, side="right")
            reach = np.concatenate([[0], np.maximum.accumulate(end)])
            new = reach[which] < starts + length
            starts, periods = starts[new], periods[new]
        done: dict[int, int] = {}
        for (period, _), end in self.ends.items():
            done[period] = max(end, done.get(period, 0))
        words = self.words
        for start, period in zip(starts.tolist(), periods.tolist(), strict=True):
            end = start + length
            if end <= done.get(period, 0) or words[start:end] != words[start - period:end - period]:
                continue
            while start > period and words[start - 1] == words[start - 1 - period]:
                start -= 1
            done[period] = self.ends[period, start - period] = self._last(end, period)


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without the repeats: of each run only the first period stays."""
    if not runs:
        return words
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return list(compress(words, np.cumsum(depth[:-1]) == 0))


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", exponent: int = EXPONENT,
              min_words: int = MIN_WORDS) -> DataFrame:
    """One row per text: id, ``n_words``, ``runs`` (by start and period) and ``collapsed_text``.

    A run is a longest stretch of words that repeats its smallest period ``exponent`` times or more
    and has at least ``min_words`` words. ``collapsed_text`` has the words outside the repeats,
    joined by single blanks.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                catcher = SquareCatcher(exponent, min_words)
                catcher.append((text or "").encode().split())
                runs = catcher.runs()
                rows.append((len(catcher.words), [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs],
                             b" ".join(collapsed(catcher.words, runs)).decode()))
            out = pd.DataFrame(rows, columns=["n_words", "runs", "collapsed_text"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    found = exact_ids(docs, id_column, text_column).mapInPandas(run, f"id string, n_words long, runs {RUNS}, collapsed_text string")
    return with_id_type(found, docs, id_column)


def strongest_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A report row per text: its number of runs, the run with most repeats, and digests of runs and collapsed text.

    ``exponent_milli`` is the run's length in periods, times 1000. Ties go to the smaller start, then
    period. ``runs_sha256`` is taken of one line ``start,length,period`` for each run.
    """
    found = find_runs(docs, id_column, text_column)
    # Fractions are compared by cross-multiplication, which is exact.
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("best", best).select(
        id_column, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
