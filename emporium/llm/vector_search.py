"""Exact searches for the vectors with the highest inner products, dealt out to cells of near vectors.

A few split points that lie far apart divide the space: every vector belongs to the cell of its
nearest point. Each point keeps the range of its distances to the vectors of every cell. Given the
scores that a question still accepts, the lengths in a cell turn them into a range of distances, and
the triangle inequality shows which cells can hold such a vector. A question is sent to those
alone. What it accepts starts from its best scores in a bounded sample.

Large cells, also of many equal vectors, are cut into pieces of ``PIECE_ROWS``. A task reads one piece after
the other: first its vectors, which are indexed, then the questions as a stream. So memory is
bounded by a piece, whatever the numbers of vectors and questions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.session import checkpoint_dir

SPLIT_POINTS = 32
SAMPLE_ROWS = 1000
PIECE_ROWS = 16_384
QUESTIONS_AT_ONCE = 512
SCALE = 256
ANY, SAME, OTHER = 0, 1, 2  # which labels a question accepts


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, label: Column, asks: Column) -> DataFrame:
    """The usable rows: ``row`` (a number of its own), ``id``, ``label``, ``asks`` and ``v``, the components
    as ``floor(256 * x)``.

    Rows without an id, and vectors that are null, empty or hold a null or non-finite component, take no part.
    """
    checkpoint_dir(vectors.sparkSession)
    raw = F.col(vector_column)
    finite = F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(id_column).isNotNull() & raw.isNotNull() & (F.size(raw) > 0) & finite).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"),
        label.cast("long").alias("label"), F.coalesce(asks, F.lit(False)).alias("asks"),
        F.transform(raw, lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("v")).checkpoint()
    shortest, longest = rows.agg(F.min(F.size("v")), F.max(F.size("v"))).first()
    if shortest != longest:
        raise ValueError(f"vectors have between {shortest} and {longest} components")
    return rows


def label_number(vectors: DataFrame, column: str) -> Column:
    """Labels as numbers: integers as they are, others by a 64-bit hash."""
    kind = vectors.schema[column].dataType
    return F.col(column) if isinstance(kind, T.IntegralType) else F.when(F.col(column).isNotNull(), F.xxhash64(column))


def far_points(sample: np.ndarray, n: int) -> np.ndarray:
    """Vectors of the sample that lie far apart: each next one is farthest from those before."""
    chosen, far = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(n, len(sample)) and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of every row of ``a`` to every row of ``b``; the vectors hold whole numbers, so squares are exact."""
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Questions:
    """Vectors that ask for others, and what each accepts: labels, and scores from ``low`` to ``high``."""

    number: np.ndarray
    row: np.ndarray
    label: np.ndarray
    accepts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    v: np.ndarray

    def take(self, which: np.ndarray | slice) -> Questions:
        return Questions(*(getattr(self, name)[which] for name in self.__dataclass_fields__))


@dataclass
class Vectors:
    row: np.ndarray
    id: np.ndarray
    label: np.ndarray
    v: np.ndarray


@dataclass
class Split:
    """Split points and what they know of the part of each: ``low[i, j]`` and ``high[i, j]`` bound the distances
    of point ``i`` to part ``j``, ``lengths`` the squared lengths in each part."""

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, vectors: np.ndarray) -> tuple[Split, np.ndarray]:
        """The split of some vectors, and the part of each."""
        n = len(points)
        apart, squares = distances(vectors, points), (vectors ** 2).sum(axis=1)
        part = apart.argmin(axis=1)
        split = cls(points, np.full((n, n), np.inf), np.full((n, n), -np.inf), np.array([[np.inf] * n, [-np.inf] * n]))
        for j in np.unique(part):
            inside = part == j
            split.low[:, j], split.high[:, j] = apart[inside].min(axis=0), apart[inside].max(axis=0)
            split.lengths[:, j] = squares[inside].min(), squares[inside].max()
        return split, part

    def reachable(self, asked: Questions) -> np.ndarray:
        """Questions × parts: whether a part can hold a vector with an accepted score.

        Accepted scores lie in a ring around the question. A part is ruled out if, seen from any of
        the points, its range of distances doesn't meet the ring.
        """
        own, lengths = distances(asked.v, self.points)[:, :, None], (asked.v ** 2).sum(axis=1)[:, None]
        with np.errstate(invalid="ignore"):
            inner = np.sqrt(np.maximum(lengths + self.lengths[0] - 2 * asked.high[:, None], 0))[:, None, :]
            outer = np.sqrt(np.maximum(lengths + self.lengths[1] - 2 * asked.low[:, None], 0))[:, None, :]
        slack = 1e-6 * (1 + own)  # rounding must not rule out what lies on the edge
        meets = (own - self.high <= outer + slack) & (self.low - own <= outer + slack) & (own + self.high >= inner - slack)
        return meets.all(axis=1) & (self.lengths[1] >= 0)


class Best:
    """The ``k`` best answers found so far for each of some questions; ``low`` of a question rises with them."""

    def __init__(self, asked: Questions, k: int):
        self.asked, self.k = asked, k
        self.low = asked.low.copy()
        self.found = tuple(np.zeros(0, dtype=d) for d in (np.int64, np.float64, np.int64))

    def score(self, which: np.ndarray, given: Vectors, members: np.ndarray) -> None:
        """Compare the questions ``which`` with the vectors ``members``."""
        asked = self.asked.take(which)
        scores = asked.v @ given.v[members].T
        same = asked.label[:, None] == given.label[members]
        fits = ((asked.accepts[:, None] == ANY) | (same == (asked.accepts[:, None] == SAME)))
        fits &= (asked.row[:, None] != given.row[members]) & (scores >= self.low[which][:, None]) & (scores <= asked.high[:, None])
        q, c = np.nonzero(fits)
        if not len(q):
            return
        new = which[q], scores[q, c], given.id[members][c]
        q, s, i = (np.concatenate(pair) for pair in zip(self.found, new, strict=True))
        order = np.lexsort((i, -s, q))
        q, s, i = q[order], s[order], i[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        last = place == self.k - 1
        self.low[q[last]] = np.maximum(self.low[q[last]], s[last])
        self.found = tuple(column[place < self.k] for column in (q, s, i))


# An index is made from the vectors of a piece. It fills in the best answers to some questions.
Index = Callable[[Vectors], Callable[[Best], None]]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _filled(column: pa.Array, dtype: type) -> np.ndarray:
    return column.fill_null(0).to_numpy(zero_copy_only=False).astype(dtype)


class Cells:
    """The top of the tree over all rows of ``whole_vectors``, and the searches in it."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        sample = rows.orderBy(F.xxhash64("row"), "row").limit(SAMPLE_ROWS).collect()
        self.sample = Vectors(*(np.array([r[c] or 0 for r in sample], dtype=np.int64) for c in ("row", "id", "label")),
                              np.array([r["v"] for r in sample], dtype=np.float64))
        self.points = far_points(self.sample.v, SPLIT_POINTS) if sample else np.zeros((0, 0))
        if sample:
            self._measure()

    def _measure(self) -> None:
        points, n = self.points, len(self.points)

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    split, part = Split.of(points, _matrix(batch["v"]))
                    cells = np.unique(part)
                    known = np.concatenate([split.low, -split.high, split.lengths[:1], -split.lengths[1:]])[:, cells]
                    yield pa.RecordBatch.from_pydict({"cell": cells, "n": np.bincount(part)[cells], "known": list(known.T)})

        # Largest values are kept as smallest negative ones, so that one kind of aggregate serves all.
        found = (self.rows.select("v").mapInArrow(ranges, "cell long, n long, known array<double>").groupBy("cell")
                 .agg(F.sum("n").alias("n"), F.array(*[F.min(F.get("known", F.lit(i))) for i in range(2 * n + 2)]).alias("known"))
                 .collect())
        known, self.pieces = np.full((2 * n + 2, n), np.inf), np.zeros(n, dtype=np.int64)
        for r in found:
            known[:, r["cell"]] = r["known"]
            self.pieces[r["cell"]] = -(-r["n"] // PIECE_ROWS)
        self.split = Split(points, known[:n], -known[n:2 * n], np.array([known[2 * n], -known[2 * n + 1]]))

    def search(self, questions: DataFrame, index: Index, k: int) -> DataFrame:
        """The ``k`` best accepted vectors for each question: ``number``, ``rank``, ``found_id``, ``score``.

        ``questions`` has the columns of ``Questions``: ``number`` names the question, ``row`` is the
        row that asks and is never an answer. Ties go to the smaller id.
        """
        result = "number long, found_id long, score long"
        if not len(self.points):
            return questions.sparkSession.createDataFrame([], "number long, rank int, found_id long, score long")
        split, sample, points = self.split, self.sample, self.points
        pieces, first = self.pieces, np.cumsum(self.pieces) - self.pieces
        names = list(Questions.__dataclass_fields__)
        kinds = dict(zip(names, (np.int64, np.int64, np.int64, np.int64, np.float64, np.float64), strict=False))

        def read(batch: pa.RecordBatch) -> Questions:
            return Questions(*(_filled(batch[c], kinds[c]) for c in names[:-1]), _matrix(batch["v"]))

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    cell = distances(_matrix(batch["v"]), points).argmin(axis=1)
                    # Rows are numbered one by one within a partition, so this spreads them evenly.
                    piece = first[cell] + batch["row"].to_numpy() % pieces[cell]
                    yield batch.set_column(0, "piece", pa.array(piece))

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, len(whole), QUESTIONS_AT_ONCE):
                    batch = whole.slice(at, QUESTIONS_AT_ONCE)
                    asked = read(batch)
                    best = Best(asked, k)
                    best.score(np.arange(len(batch)), sample, np.arange(len(sample.row)))
                    asked.low = best.low
                    for cell, reached in enumerate(split.reachable(asked).T):
                        which = np.flatnonzero(reached)
                        sent = batch.take(pa.array(which))
                        sent = sent.set_column(sent.schema.get_field_index("low"), "low", pa.array(best.low[which]))
                        for piece in range(first[cell], first[cell] + pieces[cell]) if len(which) else ():
                            yield sent.set_column(0, "piece", pa.array(np.full(len(which), piece)))

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, waiting, ready = None, [], None
            for batch in batches:
                piece, asks = batch["piece"].to_numpy(), batch["number"].is_valid().to_numpy(zero_copy_only=False)
                cuts = np.flatnonzero((piece[1:] != piece[:-1]) | (asks[1:] != asks[:-1])) + 1
                for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                    if start == end:
                        continue
                    part = batch.slice(start, end - start)
                    if piece[start] != current:
                        current, waiting, ready = piece[start], [], None
                    if not asks[start]:
                        waiting.append(Vectors(*(_filled(part[c], np.int64) for c in ("row", "id", "label")), _matrix(part["v"])))
                        continue
                    if ready is None and waiting:
                        ready = index(Vectors(*(np.concatenate([getattr(w, c) for w in waiting]) for c in ("row", "id", "label", "v"))))
                    for at in range(0, len(part) if waiting else 0, QUESTIONS_AT_ONCE):
                        best = Best(read(part.slice(at, QUESTIONS_AT_ONCE)), k)
                        ready(best)
                        q, scores, ids = best.found
                        yield pa.RecordBatch.from_pydict(
                            {"number": best.asked.number[q], "found_id": ids, "score": scores.astype(np.int64)})

        schema = ("piece long, number long, row long, id long, label long, accepts long, low double, high double, v array<double>")
        order = [f.name for f in T.StructType.fromDDL(schema)]

        def lined_up(df: DataFrame) -> DataFrame:
            missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(schema) if f.name not in df.columns]
            return df.select("*", *missing).select(order)

        given = lined_up(self.rows.select("row", "id", "label", "v")).mapInArrow(deal, schema)
        asked = lined_up(questions.select(names)).mapInArrow(send, schema)
        found = (given.unionByName(asked).repartition("piece").sortWithinPartitions("piece", F.col("number").isNotNull())
                 .mapInArrow(answer, result))
        rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "found_id"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("number", "rank", "found_id", "score")
