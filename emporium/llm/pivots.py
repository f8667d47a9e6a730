"""Exact nearest vectors by inner product, with candidates ruled out through a table of pivot distances.

The distances of every vector to a few pivots are computed once. By the triangle inequality
the distance between query and candidate is at least the largest difference of their
distances to a pivot, and with both lengths known this bounds the inner product from above.
Candidates are scored in the order of their bounds, and a query is done when its k-th best
score beats every bound that is left.

``vector_search`` deals the candidates to cells of near vectors, rules out whole cells for a query in the
same way, and streams the queries past the table of each piece.

Defined cases: components become ``floor(256 * x)``; vectors that are null or empty, or hold a null
or non-finite component, take no part, and neither do rows with a null id; vectors of different lengths
raise an error; rows that share an id are candidates and queries of their own; ties go to the smaller
id; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.vector_search import ANY, SAMPLE_ROWS, Best, Cells, Vectors, distances, far_points, whole_vectors

N_PIVOTS = 32
STEP = 256


class PivotTable:
    """Distances of the vectors of one piece to its pivots. Called with queries, it fills in their best answers."""

    def __init__(self, vectors: Vectors):
        self.vectors = vectors
        self.pivots = far_points(vectors.v[::-(-len(vectors.v) // SAMPLE_ROWS)], N_PIVOTS)
        self.table = distances(vectors.v, self.pivots)
        self.lengths = (vectors.v ** 2).sum(axis=1)

    def bounds(self, length: float, to_pivots: np.ndarray) -> np.ndarray:
        """The highest inner product that each vector can have with one of this squared length."""
        apart = np.abs(self.table - to_pivots).max(axis=1)
        # Rounding in the distances must not push a bound below the true score.
        return (self.lengths + length - apart ** 2) / 2 + 1e-6 * (self.lengths + length) + 1

    def __call__(self, best: Best) -> None:
        found = [best.found]
        lengths, to_pivots = (best.asked.v ** 2).sum(axis=1), distances(best.asked.v, self.pivots)
        for q in range(len(lengths)):
            own = Best(best.asked.take(slice(q, q + 1)), best.k)
            bound = self.bounds(lengths[q], to_pivots[q])
            left = np.flatnonzero(bound >= own.low[0])
            left = left[np.argsort(-bound[left])]
            for at in range(0, len(left), STEP):
                if bound[left[at]] < own.low[0]:
                    break
                own.score(np.zeros(1, dtype=np.int64), self.vectors, left[at:at + STEP])
            found.append((own.found[0] + q, *own.found[1:]))
        best.found = tuple(np.concatenate(column) for column in zip(*found, strict=True))


def top_scores(vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "embedding",
               k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, the candidate's id and ``score`` for the rows that ``is_query`` selects."""
    rows = whole_vectors(vectors, id_column, vector_column, F.lit(0), is_query)
    queries, every = rows.filter("asks"), float("inf")
    asked = queries.select(F.col("row").alias("number"), "row", "label", F.lit(ANY).cast("long").alias("accepts"),
                           F.lit(-every).alias("low"), F.lit(every).alias("high"), "v")
    return (Cells(rows).search(asked, PivotTable, k)
            .join(queries.select(F.col("row").alias("number"), F.col("id").alias("query_id")), "number")
            .select("query_id", "rank", F.col("found_id").alias(id_column), "score"))
