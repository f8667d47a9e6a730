"""Hard negatives for contrastive training, found through a multiway hyperplane tree.

An anchor's positives are the nearest vectors of its own label. Its hard negatives are vectors of other
labels that score nearly as high as a positive, but not so high that they are likely mislabelled: between
``low`` and ``high`` percent of the positive's score.

Every node of the tree deals its vectors to the nearest of a few split points and stores, for each point, the
range of distances to each sibling subtree. A window of scores is a ring around the anchor, so a
subtree whose ranges don't meet the ring is left out whole. The top node deals the table to tasks
(``vector_search``); the levels below are built within a task. Leaves are compared exactly.

Defined cases: rows with a null id or label, or with a null, empty or non-finite vector, take no part;
vectors of different lengths raise an error; rows that share an id are rows of their own; ties go to
the smaller id; an anchor without others of its label has no result; a positive with a score below zero has
no negatives; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.vector_search import OTHER, SAME, Best, Cells, Split, Vectors, far_points, label_number, whole_vectors

BRANCHES = 8
LEAF_ROWS = 512


class HyperplaneTree:
    """A tree over the vectors of one piece. Called with questions, it fills in their best answers."""

    def __init__(self, vectors: Vectors):
        self.vectors = vectors
        self.top = self._grow(np.arange(len(vectors.row)))

    def _grow(self, members: np.ndarray):
        """A leaf (its members) or a split with its subtrees."""
        inside = self.vectors.v[members]
        points = far_points(inside[::-(-len(inside) // LEAF_ROWS)], BRANCHES) if len(inside) > LEAF_ROWS else inside[:1]
        if len(points) < 2:
            return members
        split, part = Split.of(points, inside)
        return split, [self._grow(members[part == j]) for j in range(len(points))]

    def __call__(self, best: Best) -> None:
        self._visit(self.top, np.arange(len(best.low)), best)

    def _visit(self, node, which: np.ndarray, best: Best) -> None:
        if isinstance(node, np.ndarray):
            best.score(which, self.vectors, node)
            return
        split, subtrees = node
        for j, subtree in enumerate(subtrees):
            # What was found in the siblings before narrows the ring.
            asked = best.asked.take(which)
            asked.low = best.low[which]
            reached = which[split.reachable(asked)[:, j]]
            if len(reached):
                self._visit(subtree, reached, best)


def mine(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
         label_column: str = "label", positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its ``positives`` nearest vectors of the same label.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Scores are inner products of the components ``floor(256 * x)``.
    """
    rows = whole_vectors(vectors.filter(F.col(label_column).isNotNull()), id_column, vector_column,
                         label_number(vectors, label_column), is_anchor)
    cells, anchors = Cells(rows), rows.filter("asks")

    def ask(df: DataFrame, accepts: int, least: Column, most: Column) -> DataFrame:
        return df.select("number", "row", "label", F.lit(accepts).cast("long").alias("accepts"),
                         least.cast("double").alias("low"), most.cast("double").alias("high"), "v")

    every = F.lit(float("inf"))
    near = cells.search(ask(anchors.withColumn("number", F.col("row")), SAME, -every, every), HyperplaneTree, positives)
    pairs = near.select(F.col("number").alias("row"), F.col("rank").alias("place"), F.col("found_id").alias("positive_id"),
                        F.col("score").alias("positive_score")).checkpoint()
    # One question for each pair; its number is made of the anchor's row and the positive's place.
    number = F.col("row") * positives + F.col("place") - 1
    windows = (pairs.join(anchors, "row").withColumn("number", number)
               .withColumn("least", F.ceil(F.col("positive_score") * low / 100)).filter("positive_score >= 0"))
    found = cells.search(ask(windows, OTHER, F.col("least"), F.floor(F.col("positive_score") * high / 100)),
                         HyperplaneTree, negatives)
    named = pairs.join(anchors.select("row", F.col("id").alias("anchor_id")), "row").withColumn("number", number)
    return found.join(named, "number").select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
