"""Periodic runs against a plain search. All texts are made up."""

import hashlib
import random

import pytest

from emporium.llm.periodic_runs import SquareCatcher, collapsed, find_runs, strongest_runs


def plain_runs(words, exponent, min_words=6):
    found = {}
    for period in range(1, len(words) // exponent + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(min_words, exponent * period):
                found.setdefault((at - period, end - at + period), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def mixed_words(rng):
    words = []
    while len(words) < rng.randrange(120):
        block = [rng.choice("abc") for _ in range(rng.randrange(1, 14))]
        words += (block * 8)[:rng.randrange(1, 8 * len(block))] + rng.choices("ab", k=rng.randrange(5))
    return [w.encode() for w in words]


@pytest.mark.parametrize("exponent", [2, 3, 4, 6])
@pytest.mark.parametrize("step", [1, 7, 1000])
def test_runs_match_a_plain_search_however_the_words_arrive(exponent, step):
    rng = random.Random(exponent)
    for _ in range(150):
        words, catcher = mixed_words(rng), SquareCatcher(exponent)
        for at in range(0, len(words), step):
            catcher.append(words[at:at + step])
        assert catcher.runs() == plain_runs(words, exponent)


def test_runs_can_be_read_before_more_words_come():
    catcher = SquareCatcher()
    catcher.append([b"a", b"b"] * 5)
    assert catcher.runs() == [(0, 10, 2)]
    catcher.append([b"a", b"b", b"a", b"c"])
    assert catcher.runs() == [(0, 13, 2)]


def test_one_word_repeated_very_often_is_one_run():
    catcher = SquareCatcher()
    catcher.append([b"x"] * 200_000)
    assert catcher.runs() == [(0, 200_000, 1)]
    assert collapsed(catcher.words, catcher.runs()) == [b"x"]


def test_report(spark):
    rows = [(1, "s " + "a b " * 4 + "c c c c c c"), (2, None), (3, ""), (2 ** 60 + 1, "x\ty\n" * 9), (None, "a b c"), (4, " "), (4, " ")]
    docs = spark.createDataFrame([(i, t, "extra", 0) for i, t in rows], "doc_id long, text string, runs string, best int").coalesce(1)
    found = {r.doc_id: r for r in find_runs(docs).collect()}
    assert found[1].n_words == 15 and found[1].collapsed_text == "s a b c"
    report = {r.doc_id: tuple(r)[1:] for r in strongest_runs(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert report[1] == (2, 9, 6, 1, 6000, digest("1,8,2\n9,6,1\n"), digest("s a b c"))
    assert report[2 ** 60 + 1] == (1, 0, 18, 2, 9000, digest("0,18,2\n"), digest("x y"))
    assert report[2] == report[3] == report[4] == (0, None, None, None, None, digest(""), digest(""))
    assert report[None][-1] == digest("a b c")
    assert strongest_runs(docs.limit(0)).count() == 0
