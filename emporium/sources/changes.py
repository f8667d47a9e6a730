"""Stored tables that take changes as plain Parquet, so that a small batch writes little.

A table is a folder of numbered Parquet folders. ``<number>-whole-...`` holds all rows as of that number,
``<number>-change-...`` the rows that one batch added or replaced. Who reads the table takes the last whole
one and the changes after it; of the changed rows, those of a key's latest batch count. When the changes
have grown to a good part of the table, the next batch writes it whole again.

Spark marks a folder as complete with its last step, and only complete folders are read. So a job that stops
halfway leaves nothing that anybody sees, a batch that is repeated is told from a new one by its number, and
no file is ever replaced. Folders before the last whole one are left for the owner to remove.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from emporium.plans.schema import parse_columns, quoted
from emporium.sources import storage

# Changes are folded into a whole table once they outgrow this share of it, or are so many.
SHARE = 0.25
MAX_CHANGES = 50
# Below this size, shares say nothing.
SMALL_BYTES = 64 << 20


@dataclass
class ChangingTable:
    """A table at ``path``. Rows with the same ``key`` are replaced together; without a key, changes only add rows."""

    spark: SparkSession
    path: str
    schema: str
    key: str | None = None
    share: float = SHARE
    max_changes: int = MAX_CHANGES
    small_bytes: int = SMALL_BYTES

    def folders(self) -> list[str]:
        """Complete folders that make up the table now: the last whole one, then the changes after it."""
        # Two complete folders of one number come from a repeated attempt and hold the same rows.
        latest: dict[tuple[int, str], str] = {}
        for name in sorted(storage.completed(self.spark, self.path)):
            number, kind, _ = name.split("-", 2)
            latest[int(number), kind] = name
        whole = max((n for n, kind in latest if kind == "whole"), default=-1)
        start = [latest[whole, "whole"]] if whole >= 0 else []
        return start + [name for (n, kind), name in sorted(latest.items()) if kind == "change" and n > whole]

    def last_batch(self) -> int:
        """The number of the last complete batch, -1 if there is none."""
        return max((int(name.split("-", 1)[0]) for name in self.folders()), default=-1)

    def write(self, rows: DataFrame, number: int, whole: bool = False) -> None:
        """Store a batch: the rows that replace those with the same keys, or all rows. A known number changes nothing."""
        if number <= self.last_batch():
            return
        self._save(rows, number, "whole" if whole else "change")
        if not whole and self._outgrown():
            self._save(self.read(), number, "whole")

    def _save(self, rows: DataFrame, number: int, kind: str) -> None:
        rows.write.parquet(f"{self.path}/{number:012d}-{kind}-{uuid.uuid4().hex}", compression=storage.COMPRESSION)

    def _outgrown(self) -> bool:
        whole, changes = self._parts()
        if len(changes) > self.max_changes:
            return True
        if self.key is None:  # added rows cost a reader no more where they are
            return False
        size = sum(storage.total_bytes(self.spark, f"{self.path}/{name}") for name in changes)
        before = storage.total_bytes(self.spark, f"{self.path}/{whole}") if whole else 0
        return size > max(self.share * before, self.small_bytes)

    def batch(self, number: int) -> DataFrame | None:
        """The rows that the batch ``number`` brought, as stored; None if they are no longer there."""
        found = [name for name in storage.completed(self.spark, self.path) if name.startswith(f"{number:012d}-change-")]
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{max(found)}") if found else None

    def _parts(self) -> tuple[str | None, list[str]]:
        found = self.folders()
        first = found[0] if found and found[0].split("-")[1] == "whole" else None
        return first, found[1:] if first else found

    def sql(self) -> str | None:
        """A query that gives the current rows, for reading and for views; None before the first batch."""
        whole, changes = self._parts()
        columns = ", ".join(quoted(f.name) for f in parse_columns(self.schema))
        every = [f"SELECT {columns} FROM parquet.`{self.path}/{name}`" for name in ([whole] if whole else [])]
        if not changes:
            return every[0] if every else None
        several = f"parquet.`{self.path}/{{{','.join(changes)}}}`"
        if self.key is None:
            return " UNION ALL ".join([*every, f"SELECT {columns} FROM {several}"])
        key = quoted(self.key)
        number = "CAST(regexp_extract(_metadata.file_path, '/([0-9]{12})-change-', 1) AS BIGINT)"
        newest = f"(SELECT {key} AS _key, max({number}) AS _last FROM {several} GROUP BY {key})"
        kept = [f"{part} LEFT ANTI JOIN {newest} AS newest ON {key} <=> _key" for part in every]
        if len(changes) == 1:  # all of its rows are their key's latest
            return " UNION ALL ".join([*kept, f"SELECT {columns} FROM {several}"])
        changed = (f"SELECT {columns} FROM (SELECT {columns}, {number} AS _number FROM {several}) "
                   f"LEFT SEMI JOIN {newest} AS newest ON {key} <=> _key AND _number = _last")
        return " UNION ALL ".join([*kept, changed])

    def read(self) -> DataFrame:
        """The current rows; later batches don't change what was read."""
        query = self.sql()
        return self.spark.sql(query) if query else self.spark.createDataFrame([], self.schema)

    def publish(self, name: str) -> None:
        """Let the catalog's view ``name`` show the current rows, to every session."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {self.sql()}")
