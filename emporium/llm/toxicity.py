"""Toxicity by a weighted finite-state grammar over clauses.

Five small transducers read a clause word by word. The harm transducer gives insults and
threats their weight; the target transducer raises it when the clause addresses somebody;
the negation and reported-speech transducers lower it. They are composed into one automaton
whose path weight is the clause's harm. A text's score comes from its worst stretch of
``STRETCH`` characters, so an isolated word in a quotation counts for less than an attack, and
a long text is not rejected for single words far apart.

Words such as "beat" or "burn" are threats only in a clause that addresses somebody. They count
in full right before the person ("kill you"), and little elsewhere ("if you burn the butter").

Insults are word beginnings and whole words: a short English list, and those that labelled
texts teach (``learn_insults``), with a weight from how much likelier they make the label.

Defined cases: null and empty texts score 0; a text without any insult or threat scores 0;
repeated rows are scored once each; missing or empty labels leave the built-in list; an
empty table gives an empty result; other columns are kept by ``drop_toxic`` and ignored by
``score``.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from itertools import product
from zlib import crc32

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import free_name
from emporium.session import checkpoint_dir

THRESHOLD = 0.7
# Labelled texts read for learning insults, both labels in their natural proportion.
SAMPLE_ROWS = 30_000

# Whole words are written with a final blank; others match the beginning of a word.
INSULTS = ["clown ", "disgusting ", "idiot", "imbecile", "loser", "moron", "pathetic ", "scum ", "stupid", "trash ",
           "worthless "]
THREATS = ["beat ", "burn ", "destroy ", "hurt ", "kill ", "murder ", "shoot ", "strangle "]
# The threats are English, so others' everyday words, such as the French "du", don't make them one.
THREATENED = {"you", "yourself", "yourselves", "u"}
ADDRESSED = THREATENED | {"your", "yours", "ur"}
LOOSE_THREAT = 0.2
TARGETS = {"you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dein", "ihr", "euch", "tu", "toi", "vous",
           "ton", "usted", "ustedes", "ti", "tú"}
NEGATIONS = {"not", "never", "no", "without", "nicht", "kein", "keine", "nie", "ne", "pas", "jamais", "nunca", "sin"}
REPORTS = {"said", "says", "called", "wrote", "claimed", "quoted", "sagte", "nannte", "schrieb", "dit", "écrit",
           "appelé", "dijo", "escribió", "llamó"}

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:\n]")
PREFIX_LENGTHS = range(3, 13)
# Texts with different words around a pattern that it takes to learn it, whatever the language.
MIN_SURROUNDINGS = 5
# Patterns that a task counts before it passes the counts on, which bounds its memory.
PATTERNS_AT_ONCE = 50_000
# Highest chance that any neutral pattern at all is learned.
MAX_CHANCE = 0.01
NEVER = float("inf")
# Characters within which harms add up: about a paragraph.
STRETCH = 600

# A transducer maps (state, word class) to (next state, factor for a harm read there).
# Classes that it does not list leave the state as it is; state 0 is the start.
Transducer = dict[tuple[int, str], tuple[int, float]]
CLASSES = ("other", "harm", "target", "negation", "report")
TARGET: Transducer = {(0, "target"): (1, 1.0), (1, "harm"): (1, 1.5)}
NEGATION: Transducer = {**{(s, "negation"): (3, 1.0) for s in range(4)},
                        **{(s, c): (s - 1, 0.3 if c == "harm" else 1.0)
                           for s in (1, 2, 3) for c in ("other", "harm", "target", "report")}}
REPORT: Transducer = {(0, "report"): (1, 1.0), (1, "harm"): (1, 0.5)}


def compose(*parts: Transducer) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float]]:
    """One transducer that runs all parts at once and multiplies their factors."""
    states = [sorted({0, *(s for s, _ in part), *(t for t, _ in part.values())}) for part in parts]
    table = {}
    for state in product(*states):
        for kind in CLASSES:
            steps = [part.get((s, kind), (s, 1.0)) for part, s in zip(parts, state, strict=True)]
            table[state, kind] = tuple(t for t, _ in steps), math.prod(f for _, f in steps)
    return table


class Grammar:
    def __init__(self, insults: dict[str, float]):
        """``insults``: weights of word beginnings, or of whole words that end with a blank."""
        self.weights = {**{i: 1.0 for i in INSULTS}, **insults}
        self.table = compose(TARGET, NEGATION, REPORT)
        self.finder = ahocorasick.Automaton()
        for pattern in [*self.weights, *THREATS]:
            stem = pattern.rstrip()
            self.finder.add_word(stem, len(stem))
        self.finder.make_automaton()

    def harm(self, word: str) -> float:
        """The largest weight among the patterns that the word fits."""
        fits = [word + " ", *(word[:n] for n in range(1, len(word) + 1))]
        return max([self.weights[p] for p in fits if p in self.weights], default=0.0)

    def clause_harms(self, clause: str) -> Iterator[tuple[int, float]]:
        """Place and weight of each insult and threat in a clause."""
        found = [(m.start(), m.group()) for m in WORD.finditer(clause)]
        words = [word for _, word in found]
        addressed, state = not ADDRESSED.isdisjoint(words), (0, 0, 0)
        for (place, word), following in zip(found, [*words[1:], ""], strict=True):
            weight = self.harm(word)
            if not weight and addressed and word + " " in THREATS:
                weight = 1.0 if following in THREATENED else LOOSE_THREAT
            kind = ("harm" if weight else "target" if word in TARGETS else "negation"
                    if word in NEGATIONS or word.endswith("n't") else "report" if word in REPORTS else "other")
            state, factor = self.table[state, kind]
            if weight:
                yield place, weight * factor

    def score(self, text: str | None) -> float:
        lowered = (text or "").lower()
        near: deque[tuple[int, float]] = deque()
        worst, done = 0.0, 0
        for end, length in self.finder.iter(lowered):
            start = end - length + 1
            if start < done or start and lowered[start - 1].isalpha():
                continue  # in a clause already weighed, or inside a word
            begin = max(done, *(lowered.rfind(mark, done, start) + 1 for mark in ".!?;:\n"))
            stop = CLAUSE_END.search(lowered, end)
            done = stop.end() if stop else len(lowered)
            for place, weight in self.clause_harms(lowered[begin:done]):
                near.append((begin + place, weight))
                while near[0][0] <= begin + place - STRETCH:
                    near.popleft()
                worst = max(worst, sum(w for _, w in near))
        return 1.0 - math.exp(-worst)


def _patterns(word: str) -> list[str]:
    """Beginnings of a word and the whole word, written with a final blank."""
    return [word[:n] for n in PREFIX_LENGTHS if len(word) >= n] + ([word + " "] if len(word) >= 3 else [])


def _surroundings(text: str, patterns: set[str]) -> dict[str, int]:
    """For each of the patterns in a text, the smallest hash of the two words around it."""
    words, found = ["", *WORD.findall(text.lower()), ""], {}
    for before, word, after in zip(words, words[1:], words[2:], strict=False):
        for pattern in patterns.intersection(_patterns(word)):
            around = crc32(f"{before} {after}".encode())
            found[pattern] = min(around, found.get(pattern, around))
    return found


def surprise(share: float, usual: float) -> float:
    """How much each text with a pattern speaks against chance, if ``usual`` is the label's share overall.

    This is the relative entropy of the two shares: by Chernoff's bound, ``n`` texts reach
    ``share`` by chance at most ``exp(-n * surprise)`` of the time.
    """
    if share <= usual:
        return 0.0
    rest = (1 - share) * math.log((1 - share) / (1 - usual)) if share < 1 else 0.0
    return share * math.log(share / usual) + rest


def needed_evidence(patterns: int) -> float:
    """The sum of surprise at which none of so many neutral patterns is expected to pass."""
    return math.log(max(patterns, 1) / MAX_CHANCE)


def learn_insults(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic",
                  max_patterns: int = 100_000) -> dict[str, float]:
    """Word beginnings and words that occur almost only in texts labelled 1, with weights up to 1.

    ``labelled`` should be a bounded sample. Counting is distributed; at most
    ``max_patterns`` patterns reach the driver. Equal texts count once. A pattern needs a toxic
    share over 90 % and at least ``MIN_SURROUNDINGS`` toxic texts that differ in the words around
    it. So the insults of a rare language are learned beside those of a frequent one, and the
    wording of a text with many near copies is not taken for an insult.

    It also takes so many such texts that chance can't explain them: the more common the label is
    in the sample, and the more patterns are tried, the more evidence a pattern needs.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[tuple[str, int]] = Counter()

        def counted() -> pd.DataFrame:
            rows = [(pattern, n, label) for (pattern, label), n in counts.items()]
            counts.clear()
            return pd.DataFrame(rows, columns=["pattern", "n", "label"])

        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                counts.update({(p, label) for w in set(WORD.findall(text.lower())) for p in _patterns(w)})
                if len(counts) > PATTERNS_AT_ONCE:
                    yield counted()
        yield counted()

    checkpoint_dir(labelled.sparkSession)
    rows = labelled.filter(F.col(label_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label")).distinct().checkpoint()
    toxic_texts, all_texts = rows.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
    if not toxic_texts:
        return {}
    counted = (rows.mapInPandas(count, "pattern string, n long, label int").groupBy("pattern")
               .agg(F.sum(F.col("n") * F.col("label")).alias("toxic"), F.sum("n").alias("all"))
               .filter(F.col("toxic") >= MIN_SURROUNDINGS).checkpoint())
    evidence = needed_evidence(counted.count())
    shares = {r["pattern"]: r["toxic"] / r["all"] for r in counted.filter("toxic > 0.9 * all")
              .orderBy(F.desc("toxic"), F.length("pattern"), "pattern").limit(max_patterns).collect()}
    likely = {p for p, share in shares.items() if surprise(share, toxic_texts / all_texts) > 0}

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pair for text in batch["text"] for pair in _surroundings(text, likely).items()]
            yield pd.DataFrame(found, columns=["pattern", "around"])

    found = (rows.filter("label = 1").select("text").mapInPandas(surroundings, "pattern string, around long").distinct()
             .groupBy("pattern").count().filter(F.col("count") >= MIN_SURROUNDINGS).collect())
    texts = {r["pattern"]: r["count"] for r in found
             if r["count"] * surprise(shares[r["pattern"]], toxic_texts / all_texts) >= evidence}
    # A longer pattern that occurs in nearly the same texts says more exactly what was meant.
    widened = {p[:-1] for p, n in texts.items() if n >= 0.9 * texts.get(p[:-1], NEVER)}
    learned: dict[str, float] = {}
    for pattern in sorted(texts, key=len):
        if pattern not in widened and not any(pattern[:n] in learned for n in range(3, len(pattern))):
            learned[pattern] = 1.0 - 1.0 / (1 + texts[pattern])
    return learned


def labelled_sample(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "toxic", rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts of up to ``rows`` labelled ids, chosen by a hash of the id whatever their label."""
    chosen = (labels.filter(F.col(label_column).isin(0, 1)).select(id_column, label_column)
              .orderBy(F.xxhash64(id_column), id_column, label_column).limit(rows))
    # At most ``rows`` narrow rows, so the texts stay where they are.
    return docs.select(id_column, text_column).join(F.broadcast(chosen), id_column)


def _scores(texts: Column, insults: dict[str, float]) -> Column:
    grammar: list[Grammar] = []

    @F.pandas_udf("double")
    def text_score(batch: pd.Series) -> pd.Series:
        if not grammar:
            grammar.append(Grammar(insults))
        return pd.Series([grammar[0].score(t) for t in batch], dtype="float64")

    return text_score(texts)


def score(docs: DataFrame, insults: dict[str, float], id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """One row per text: id and ``score`` from 0 to 1."""
    return docs.select(id_column, _scores(F.col(text_column), insults).alias("score"))


def drop_toxic(docs: DataFrame, insults: dict[str, float], text_column: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    name = free_name(docs, "_score")
    return docs.withColumn(name, _scores(F.col(text_column), insults)).filter(F.col(name) < threshold).drop(name)
