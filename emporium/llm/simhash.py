"""Near-duplicates by SimHash fingerprints that are matched through the Golay code.

A fingerprint has 64 bits; a bit is 1 when over half of the text's shingle hashes have it
set. It is cut into three segments. The binary Golay code puts every 23-bit word within
three bits of exactly one codeword, and any two words that differ in at most two bits share
a codeword within four bits of both. A segment therefore gets one to six codeword indices.

A join key holds a codeword index of one segment and two halves of the others unchanged. However
four differing bits fall, some segment has at most two of them while two halves of the others
have none. So fingerprints that link share a key, and the bit distance is checked on every
match: no link is lost, none is false.

Large groups of near copies would meet in full under every key. They are first joined
through one hub per key; after that only fingerprints of different groups are compared.

Defined cases: a null text counts as empty; texts without words have fingerprint 0, which
links like any other; repeated rows belong to one group, and one of them stays; a null id is
the last of its group, and a group whose ids are all null has a null id; an empty table gives an empty result; other columns are kept by
``drop_near_copies`` and ignored by ``near_copy_groups``.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import exact_ids, free_name
from emporium.llm.components import connected_components
from emporium.session import checkpoint_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BLOCK = 1 << 16

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the cyclic code of length 23.
GENERATOR = 0b110001110101
SEGMENTS = ((42, 22), (21, 21), (0, 21))
HALF = 11


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a text: A-Z lower-cased, words split at ASCII white space."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    first, last = starts[:n].tolist(), ends[len(words) - n:].tolist()
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, n, BLOCK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(first[at:at + BLOCK], last[at:at + BLOCK], strict=True)], dtype="<u8")
        columns = hashes.view(np.uint8).reshape(-1, 8)
        for k in range(8):
            ones[8 * k:8 * k + 8] += np.bincount(columns[:, k], minlength=256) @ BYTE_BITS
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > n))


@functools.cache
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of 23-bit words by their low 12 and high 11 bits, and the errors of each remainder.

    Row ``r`` of the errors holds the patterns of up to four bits with remainder ``r``, the
    nearest first; unused places hold -1.
    """
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    single = [remainder(1 << bit) for bit in range(23)]
    low, high = np.zeros(1 << 12, dtype=np.int64), np.zeros(1 << 11, dtype=np.int64)
    for bit in range(12):
        low[np.arange(1 << 12) >> bit & 1 == 1] ^= single[bit]
    for bit in range(11):
        high[np.arange(1 << 11) >> bit & 1 == 1] ^= single[12 + bit]
    errors: list[list[int]] = [[] for _ in range(1 << 11)]
    for size in range(5):
        for bits in combinations(range(23), size):
            errors[functools.reduce(lambda r, b: r ^ single[b], bits, 0)].append(sum(1 << b for b in bits))
    table = np.full((1 << 11, 6), -1, dtype=np.int64)
    for row, patterns in enumerate(errors):
        table[row, :len(patterns)] = patterns
    return low, high, table


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """For 23-bit words, the indices of the codewords within four bits, the nearest first, else -1."""
    low, high, errors = golay_tables()
    found = errors[low[words & 0xFFF] ^ high[words >> 12]]
    return np.where(found < 0, -1, (words[:, None] ^ found) >> 11)


def join_keys(fingerprints: np.ndarray, nearest_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys: a codeword index of one segment with two halves of the other segments."""
    unsigned = fingerprints.astype(np.int64).view(np.uint64)
    segments = [(unsigned >> np.uint64(shift)).astype(np.int64) & ((1 << bits) - 1) for shift, bits in SEGMENTS]
    halves = [(s >> HALF, s & ((1 << HALF) - 1)) for s in segments]
    rows, keys = [], []
    for k, segment in enumerate(segments):
        indices = codeword_indices(segment)[:, :1 if nearest_only else None]
        row, place = np.nonzero(indices >= 0)
        index = indices[row, place]
        others = [half for other in range(3) if other != k for half in halves[other]]
        for number, (a, b) in enumerate(combinations(others, 2)):
            rows.append(row)
            keys.append((((k << 3 | number) << 12 | index) << HALF | a[row]) << HALF | b[row])
    return np.concatenate(rows), np.concatenate(keys)


def _with_keys(prints: DataFrame, nearest_only: bool) -> DataFrame:
    """``prints`` (``print`` and other columns) with one row for each ``key``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                rows, keys = join_keys(part["print"].to_numpy(), nearest_only)
                out = part.iloc[rows].reset_index(drop=True)
                out["key"] = keys
                yield out

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prints.schema)
    return prints.mapInPandas(run, f"{fields}, key long")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per text: ``id``, ``print``, the fingerprint as a signed number, and ``mark``, a hash of the text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": batch["id"], "print": prints.view(np.int64), "mark": batch["mark"]})

    found = (exact_ids(docs, id_column, text_column).withColumn("mark", F.xxhash64("text"))
             .mapInPandas(run, "id string, print long, mark long"))
    return found.withColumn("id", F.col("id").cast(docs.schema[id_column].dataType))


def linked_prints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Distinct fingerprints (``print``, ``n`` rows each) to (``print``, ``component``)."""
    if not 0 <= max_distance <= 4:
        raise ValueError("the keys find links of up to 4 differing bits")

    def near(a: str, b: str):
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_distance

    keyed = _with_keys(prints, nearest_only=True)
    hubs = (keyed.groupBy("key").agg(F.max_by("print", F.struct("n", "print")).alias("hub"), F.count("*").alias("m"))
            .filter("m > 1").select("key", "hub"))
    spokes = keyed.join(hubs, "key").filter(near("print", "hub")).select(F.col("print").alias("a"), F.col("hub").alias("b"))
    first = connected_components(spokes)
    groups = (prints.select("print").join(first, F.col("print") == F.col("node"), "left")
              .select("print", F.coalesce("component", "print").alias("component")))
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    grouped = groups.join(sizes, "component").select("print", "component", "size").checkpoint()

    # Under each key, everything outside its largest group is compared with all that the key has.
    keyed = _with_keys(grouped, nearest_only=False)
    mixed = (keyed.groupBy("key")
             .agg(F.max(F.struct("size", "component")).alias("largest"),
                  F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("key", F.col("largest.component").alias("largest")))
    others = (keyed.join(mixed, "key").filter("component <> largest")
              .select("key", F.col("print").alias("other"), F.col("component").alias("a")))
    links = (others.join(keyed.select("key", "print", F.col("component").alias("b")), "key")
             .filter((F.col("a") != F.col("b")) & near("other", "print")).select("a", "b"))
    merged = connected_components(links).withColumnRenamed("component", "merged")
    return (grouped.join(merged, F.col("component") == F.col("node"), "left")
            .select("print", F.coalesce("merged", "component").alias("component")))


def _components(rows: DataFrame, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """Of the rows of ``fingerprints``: each ``print`` with its ``component``, and each component's first row."""
    row = F.struct(F.col("id").isNull().alias("no_id"), "id", "mark")
    prints = rows.groupBy("print").agg(F.count("*").alias("n"), F.min(row).alias("first"))
    members = prints.join(linked_prints(prints.select("print", "n"), max_distance), "print").select("print", "component", "first")
    return members, members.groupBy("component").agg(F.min("first").alias("kept")).select(
        "component", "kept.id", "kept.mark")


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per text: id, ``fingerprint`` (16 hex digits) and ``component_id``, the group's smallest id."""
    checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    members, firsts = _components(rows, max_distance)
    named = members.join(firsts, "component").select("print", F.col("id").alias("component_id"))
    return rows.join(named, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each group, the one with the smallest id, all columns unchanged.

    Of rows that share this id, the one whose text has the smallest hash stays; of rows equal in both, any one.
    """
    checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    kept_id, kept_mark, mark = (free_name(docs, f"_{n}") for n in ("kept_id", "kept_mark", "mark"))
    firsts = _components(rows, max_distance)[1].select(F.col("id").alias(kept_id), F.col("mark").alias(kept_mark))
    same = F.col(id_column).eqNullSafe(F.col(kept_id)) & (F.col(mark) == F.col(kept_mark))
    return (docs.withColumn(mark, F.xxhash64(text_column)).join(firsts, same, "left_semi")
            .dropDuplicates([id_column, mark]).drop(mark))
