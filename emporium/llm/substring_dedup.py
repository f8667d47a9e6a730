"""Removing passages that also occur earlier in the corpus, found through difference-cover anchors.

A passage of 20 words that occurs twice must be recognised wherever it starts. Instead of
hashing a window at every word, anchors of 8 words are hashed only where the position modulo
13 is 0, 1, 3 or 9. Any two remainders have equal distances to some pair of these, so two
equal windows always hold an anchor at the same offset. Only around anchors that occur more
than once are whole windows then hashed and compared, which extends each match to its end.

Documents are handled in blocks of about ``BLOCK_CHARS`` characters, so long texts make small blocks. A block sends each anchor and each
window once, however often it holds it, and is told which of them other blocks have (earlier),
so a passage that a third of all documents share stays a small group.

Defined cases: ids are integers and order the documents, a null id first; a null text has no
words; a window of the same id counts as earlier only if it starts earlier, so rows that
repeat id and text leave each other alone; texts of fewer than 20 words are never changed; an
empty table gives an empty result; other columns are kept by ``drop_repeats`` and ignored by
``repeats``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import free_name

WINDOW_WORDS = 20
PERIOD = 13
COVER = np.isin(np.arange(PERIOD), [0, 1, 3, 9])
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1
BLOCK_CHARS = 4_000_000
NO_ID = -(1 << 63)

# An odd number, so that it has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, dtype=np.uint64), np.full(max(n - 1, 0), base, dtype=np.uint64)]))


class Block:
    """The words of some documents in a row, with their ids ascending."""

    def __init__(self, ids: pa.ChunkedArray, texts: pa.ChunkedArray):
        self.ids = ids.fill_null(NO_ID).to_numpy()
        self.rows = np.argsort(self.ids, kind="stable")
        self.ids = self.ids[self.rows]
        bodies = texts.cast(pa.large_binary()).to_pylist()
        self.words = [(bodies[row] or b"").split() for row in self.rows]
        self.sizes = np.array([len(w) for w in self.words], dtype=np.int64)
        total = int(self.sizes.sum())
        self.owner = np.repeat(np.arange(len(self.words)), self.sizes)
        self.place = np.arange(total) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.left = self.sizes[self.owner] - self.place
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(self.words)), np.uint64, total)
        self.up = _powers(BASE, total)
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64),
                                    np.cumsum(hashes * _powers(pow(BASE, -1, 1 << 64), total))])

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the word sequences of one length that start at the given positions."""
        return ((self.sums[starts + length] - self.sums[starts]) * self.up[starts]).view(np.int64)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero((self.left >= ANCHOR_WORDS) & COVER[self.place % PERIOD])
        return starts, self.hashes(starts, ANCHOR_WORDS)

    def windows(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows around anchors that are in ``shared`` or occur here more than once."""
        starts, anchors = self.anchors()
        _, which, times = np.unique(anchors, return_inverse=True, return_counts=True)
        found = starts[(times[which] > 1) | np.isin(anchors, shared)]
        near = np.zeros(len(self.place) + 1, dtype=np.int64)
        np.add.at(near, np.maximum(found - PERIOD + 1, found - self.place[found]), 1)
        np.add.at(near, found + 1, -1)
        starts = np.flatnonzero((np.cumsum(near[:-1]) > 0) & (self.left >= WINDOW_WORDS))
        return starts, self.hashes(starts, WINDOW_WORDS)

    def repeated_words(self, earlier: np.ndarray) -> np.ndarray:
        """True for words in a window that starts earlier, here or (``earlier``) in another block."""
        starts = np.flatnonzero(self.left >= WINDOW_WORDS)
        windows = self.hashes(starts, WINDOW_WORDS)
        _, first, which = np.unique(windows, return_index=True, return_inverse=True)
        first = starts[first[which]]
        later = ((self.ids[self.owner[starts]] != self.ids[self.owner[first]])
                 | (self.place[starts] > self.place[first]) | np.isin(windows, earlier))
        cover = np.zeros(len(self.place) + 1, dtype=np.int64)
        cover[starts[later]] += 1
        cover[starts[later] + WINDOW_WORDS] -= 1
        return np.cumsum(cover[:-1]) > 0


def _repeated(rows: DataFrame, all_rows: bool, block: Column | None = None) -> DataFrame:
    """``hash`` and ``block`` of rows whose hash occurs more than once.

    Without ``all_rows``, those with the smallest ``id`` and ``start`` are left out. The rows are sorted
    by hash, so a row only needs to see its neighbours.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = blocks = np.zeros(0, dtype=np.int64)
        joined = np.zeros(0, dtype=bool)  # whether the waiting row has its hash from the row before
        for batch in chain(batches, [None]):
            if batch is not None:
                hashes = np.concatenate([hashes, batch["hash"].to_numpy()])
                blocks = np.concatenate([blocks, batch["block"].to_numpy()])
            if not len(hashes):
                continue
            same = hashes[1:] == hashes[:-1]
            after = np.concatenate([joined if len(joined) else [False], same])
            keep = after | np.append(same, False) if all_rows else after
            done = len(hashes) - (batch is not None)
            yield pa.RecordBatch.from_arrays([hashes[:done][keep[:done]], blocks[:done][keep[:done]]],
                                             names=["hash", "block"])
            hashes, blocks, joined = hashes[done:], blocks[done:], after[done:]

    order = ["hash"] if all_rows else ["hash", "id", "start"]
    dealt = rows.repartition("hash").sortWithinPartitions(*order)
    return dealt.select("hash", F.col("block") if block is None else block.alias("block")) \
        .mapInArrow(run, "hash long, block long")


def _apply(docs: DataFrame, id_column: str, text_column: str, schema: str,
           result: Callable[[pa.Table, Block, np.ndarray], pa.Table]) -> DataFrame:
    """``result`` of each block, given its rows, its words and which of them are repeats."""
    block = free_name(docs, "_block")
    n_blocks = max(1, -(-(docs.agg(F.sum(F.length(text_column))).first()[0] or 0) // BLOCK_CHARS))
    ident = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))
    dealt = docs.withColumn(block, F.pmod(F.xxhash64(ident), F.lit(n_blocks)))
    texts = dealt.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                         F.col(block).alias("block"))

    def anchors(table: pa.Table) -> pa.Table:
        hashes = np.unique(Block(table["id"], table["text"]).anchors()[1])
        return pa.table({"hash": hashes, "block": np.full(len(hashes), table["block"][0].as_py())})

    def windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({n: np.zeros(0, dtype=np.int64) for n in ("hash", "id", "start")})
        here = Block(table["id"], table["text"])
        starts, hashes = here.windows(shared["hash"].to_numpy())
        hashes, first = np.unique(hashes, return_index=True)
        at = starts[first]
        return pa.table({"hash": hashes, "id": here.ids[here.owner[at]], "start": here.place[at]})

    def strip(table: pa.Table, marks: pa.Table) -> pa.Table:
        here = Block(table[id_column].cast(pa.int64()), table[text_column])
        return result(table, here, here.repeated_words(marks["hash"].to_numpy()))

    shared = _repeated(texts.groupBy("block").applyInArrow(anchors, "hash long, block long"), all_rows=True)
    found = (texts.groupBy("block").cogroup(shared.groupBy("block"))
             .applyInArrow(windows, "hash long, id long, start long"))
    # The id tells the block, so windows travel without it.
    marks = _repeated(found, all_rows=False, block=F.pmod(F.xxhash64(F.col("id")), F.lit(n_blocks)))
    return dealt.groupBy(block).cogroup(marks.groupBy("block")).applyInArrow(strip, schema)


def _kept_texts(here: Block, repeats: np.ndarray) -> tuple[list[str], np.ndarray]:
    """In the order of the block's rows: the kept words joined by blanks, and the number of others."""
    texts, removed = [""] * len(here.words), np.zeros(len(here.words), dtype=np.int64)
    ends = np.cumsum(here.sizes)
    for row, words, end in zip(here.rows, here.words, ends, strict=True):
        gone = repeats[end - len(words):end]
        removed[row] = gone.sum()
        texts[row] = b" ".join(compress(words, ~gone) if removed[row] else words).decode("utf-8")
    return texts, removed


def repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per text: id, ``n_words``, ``n_removed`` and ``kept_text`` (words joined by single blanks)."""
    def result(table: pa.Table, here: Block, repeated: np.ndarray) -> pa.Table:
        texts, removed = _kept_texts(here, repeated)
        sizes = np.zeros(len(texts), dtype=np.int64)
        sizes[here.rows] = here.sizes
        return pa.table({"id": table["id"], "n_words": sizes, "n_removed": removed, "kept_text": texts})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return _apply(rows, "id", "text", "id long, n_words long, n_removed long, kept_text string", result) \
        .withColumnRenamed("id", id_column)


def drop_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the repeated words taken out of the texts; texts without any stay as they are."""
    names = docs.columns

    def result(table: pa.Table, here: Block, repeated: np.ndarray) -> pa.Table:
        texts, removed = _kept_texts(here, repeated)
        before = table[text_column].to_pylist()
        after = [new if gone else old for new, old, gone in zip(texts, before, removed, strict=True)]
        column = pa.array(after, type=pa.string())
        return table.select(names).set_column(names.index(text_column), text_column, column)

    return _apply(docs, id_column, text_column, docs.schema, result)
