"""Secrets in texts: fixed patterns, and formats that probabilistic automata infer from what the patterns find.

Three patterns find values assigned to a telling name (``assign``), access keys (``access``) and long hexadecimal
strings (``hex``). What they find are labelled credentials. For each kind, a sample of them is put into a
prefix tree, and states whose continuations don't differ more than chance allows are merged
(Hoeffding's bound), which leaves a small automaton with the probability of every next character. One
more automaton is learned from ordinary long tokens.

Every long token outside the patterns' spans is then scored: it is a ``likely`` secret if it fits one of
the formats as well as known credentials do, and that explains it far better than ordinary text does. So
a key is found where no name stands beside it, or if it is shorter than the patterns ask for.

Defined cases: null texts count as empty and have no spans; repeated rows are reported alike; without any
credential to learn from, only the patterns' spans are found; an empty table gives an empty result; the result
has fixed columns, so other input columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.common import exact_ids, with_id_type

KINDS = ("assign", "access", "hex", "likely")
NAMED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# What every text with a named value contains, in lower case.
NAME_PARTS = ("passw", "secret", "token", "api")
MIN_NAMED = 12
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
# The other two patterns lie within long tokens.
IN_TOKENS = (("access", re.compile("AKIA[A-Z0-9]{14,}")), ("hex", re.compile("[0-9a-f]{16,}")))

# Values of each kind to learn from, and the characters used of each.
SAMPLE_VALUES = 2000
SAMPLE_CHARS = 64
# States differ if their shares do by more than chance allows in all but this part of the cases.
MERGE_RISK = 0.05
# Characters that tokens are made of, and their end.
SYMBOLS = 26 + 26 + 10 + 7 + 1
UNSEEN = 0.05
# By how much a format must explain a token better, as a logarithm: secrets are rare among tokens.
MIN_EVIDENCE = 12.0
# The part of the learned values that may fit their own format worse than a token must.
MISFITS = 0.01

SPANS = "array<struct<kind: string, start: int, end: int>>"


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the patterns find, leftmost first and without overlaps within a kind."""
    found = []
    if (":" in text or "=" in text) and any(part in text.lower() for part in NAME_PARTS):
        found += [(m.start(), m.end(), "assign") for m in NAMED.finditer(text) if m.end() - m.start(1) >= MIN_NAMED]
    for token in TOKEN.finditer(text):
        for kind, pattern in IN_TOKENS:
            found += [(m.start(), m.end(), kind) for m in pattern.finditer(text, token.start(), token.end())]
    return found


def other_tokens(text: str, spans: Iterable[tuple[int, int, str]]) -> Iterator[re.Match]:
    """Long tokens that none of the spans touches."""
    taken = sorted((start, end) for start, end, _ in spans)
    at, reach = 0, 0
    for token in TOKEN.finditer(text):
        while at < len(taken) and taken[at][0] < token.end():
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= token.start():
            yield token


class Automaton:
    """A probabilistic automaton, inferred from values by merging the compatible states of their prefix tree."""

    def __init__(self, values: Iterable[str]):
        self.visits, self.ends = [0], [0]
        self.times: list[dict[str, int]] = [{}]
        self.after: list[dict[str, int]] = [{}]
        values = [value[:SAMPLE_CHARS] for value in values]
        for value in values:
            self._add(value)
        self._merge_states()
        self.steps = [self._chances(state) for state in range(len(self.visits))]
        fits = sorted(self.likelihood(value) / (len(value) + 1) for value in values)
        self.worst_fit = fits[int(MISFITS * len(fits))] if fits else math.inf

    def _add(self, value: str) -> None:
        state = 0
        for symbol in value:
            self.visits[state] += 1
            self.times[state][symbol] = self.times[state].get(symbol, 0) + 1
            if symbol not in self.after[state]:
                self.after[state][symbol] = len(self.visits)
                for column, empty in ((self.visits, 0), (self.ends, 0), (self.times, {}), (self.after, {})):
                    column.append(empty)
            state = self.after[state][symbol]
        self.visits[state] += 1
        self.ends[state] += 1

    def _merge_states(self) -> None:
        """Settle states from the start on: each joins the first settled one it is compatible with, or stays."""
        settled, waiting = [0], [(0, symbol) for symbol in sorted(self.after[0])]
        while waiting:
            source, symbol = waiting.pop(0)
            state = self.after[source][symbol]
            if state in settled:
                continue
            for known in settled:
                if self._compatible(known, state):
                    self.after[source][symbol] = known
                    self._fold(known, state)
                    break
            else:
                settled.append(state)
            waiting = [(s, c) for s in settled for c in sorted(self.after[s]) if self.after[s][c] not in settled]

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            bound = math.sqrt(0.5 * math.log(2 / MERGE_RISK)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if bound >= 1:
                continue  # too few visits to tell them apart, and fewer still further on
            shares = [(self.ends[a], self.ends[b])]
            shares += [(self.times[a].get(c, 0), self.times[b].get(c, 0)) for c in self.times[a].keys() | self.times[b].keys()]
            if any(abs(x / n - y / m) > bound for x, y in shares):
                return False
            pairs += [(self.after[a][c], self.after[b][c]) for c in self.after[a].keys() & self.after[b].keys()]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the visits of a subtree to the states that the same symbols lead to from ``into``."""
        pairs = [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            self.visits[into] += self.visits[tree]
            self.ends[into] += self.ends[tree]
            for symbol, times in self.times[tree].items():
                self.times[into][symbol] = self.times[into].get(symbol, 0) + times
                if symbol in self.after[into]:
                    pairs.append((self.after[into][symbol], self.after[tree][symbol]))
                else:
                    self.after[into][symbol] = self.after[tree][symbol]

    def _chances(self, state: int) -> tuple[dict[str, tuple[float, int]], float, float]:
        """Logarithms of the chances of each symbol, of any other symbol, and of the end."""
        total = math.log(self.visits[state] + UNSEEN * SYMBOLS)
        known = {c: (math.log(n + UNSEEN) - total, self.after[state][c]) for c, n in self.times[state].items()}
        return known, math.log(UNSEEN) - total, math.log(self.ends[state] + UNSEEN) - total

    def likelihood(self, value: str) -> float:
        """The logarithm of the value's probability. After an unseen symbol the state stays."""
        state, total = 0, 0.0
        for symbol in value:
            known, other, _ = self.steps[state]
            chance, state = known.get(symbol, (other, state))
            total += chance
        return total + self.steps[state][2]


class Formats:
    """Automata of credentials and of ordinary tokens."""

    def __init__(self, values: dict[str, list[str]]):
        """``values`` of each kind of credential, and ordinary ones under ``plain``."""
        self.plain = Automaton(values.get("plain", []))
        self.secret = [Automaton(v) for kind, v in sorted(values.items()) if kind != "plain"]

    def evidence(self, token: str) -> float:
        """How much better the best format that the token fits explains it than ordinary text does."""
        found = [a.likelihood(token) for a in self.secret]
        fits = [x for x, a in zip(found, self.secret, strict=True) if x >= a.worst_fit * (len(token) + 1)]
        return max(fits, default=-math.inf) - self.plain.likelihood(token)

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """All spans of a text by start, then in the order of ``KINDS``."""
        found = pattern_spans(text)
        if self.secret:
            found += [(t.start(), t.end(), "likely") for t in other_tokens(text, found) if self.evidence(t.group()) >= MIN_EVIDENCE]
        return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _labelled_values(text: str) -> Iterator[tuple[str, str]]:
    spans = pattern_spans(text)
    for start, end, kind in spans:
        yield kind, NAMED.match(text, start)[1] if kind == "assign" else text[start:end]
    for token in other_tokens(text, spans):
        yield "plain", token.group()


def learn_formats(docs: DataFrame, text_column: str = "text", sample_values: int = SAMPLE_VALUES) -> Formats:
    """Formats of the credentials that the patterns find in ``docs``.

    All texts are searched; of each kind, the ``sample_values`` distinct values with the smallest hashes are learned.
    """
    def values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least: dict[str, dict[str, int]] = {}
        for batch in batches:
            for text in batch["text"]:
                for kind, value in _labelled_values(text or ""):
                    least.setdefault(kind, {})[value[:SAMPLE_CHARS]] = 0
            for kind, seen in least.items():
                if len(seen) > sample_values:
                    kept = sorted(seen, key=_order)[:sample_values]
                    least[kind] = dict.fromkeys(kept, 0)
        rows = [(kind, value, _order(value)) for kind, seen in least.items() for value in seen]
        yield pd.DataFrame(rows, columns=["kind", "value", "place"])

    found = docs.select(F.col(text_column).alias("text")).mapInPandas(values, "kind string, value string, place long").distinct()
    rank = F.row_number().over(Window.partitionBy("kind").orderBy("place", "value"))
    by_kind: dict[str, list[str]] = {}
    for row in found.withColumn("rank", rank).filter(F.col("rank") <= sample_values).orderBy("kind", "rank").collect():
        by_kind.setdefault(row["kind"], []).append(row["value"])
    return Formats(by_kind)


def _order(value: str) -> int:
    return xxhash.xxh64_intdigest(value) >> 1


def find_secrets(docs: DataFrame, formats: Formats, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per text: id and ``spans`` (kind, start and end in characters, the end excluded)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "spans": [
                [{"kind": kind, "start": start, "end": end} for start, end, kind in formats.spans(text or "")]
                for text in batch["text"]]})

    found = exact_ids(docs, id_column, text_column).mapInPandas(run, f"id string, spans {SPANS}")
    return with_id_type(found, docs, id_column)


def span_report(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts of the patterns' spans, a digest of them, and all spans, each written ``kind:start:end``."""
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", *[span[c].cast("string") for c in ("kind", "start", "end")])), ",")

    base = F.filter("spans", lambda span: span["kind"] != "likely")
    return found.select(id_column, count("assign"), count("access"), count("hex"),
                        F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans"))
