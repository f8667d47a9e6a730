"""WARC archives: writing them, making whole-file gzip streams seekable, and reading them back.

Some archives are one gzip stream from the first record to the last, so no record can be read
without inflating all before it. ``normalise`` inflates such a stream once, writes every record
as a gzip member of its own and notes each member's offset in a file beside the archive.
``read`` then takes single records by their offsets.

Archives lie in a folder that all executors share (a local path or any address that pyarrow's
file systems know). File names are unique to each attempt of a task; the small tables of names
are written as Parquet before they are used, so a repeated task can't mix up two attempts.

Defined cases: a null payload is an empty one; a null id or address leaves its header field
out; rows that repeat an id and a payload are stored alike; an empty table gives no archives
and an empty result.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
DATE = "1970-01-01T00:00:00Z"
MIN_REVISIT_BYTES = 1000
GZIP_LEVEL = 6
# For archives that ``normalise`` will pack anew.
FAST_LEVEL = 1
CHUNK = 1 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("s3a:"):  # Spark's name for S3
        path = path.replace("s3a:", "s3:", 1)
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def with_roles(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
               payload_column: str = "html") -> DataFrame:
    """``id``, ``url``, ``payload`` bytes, their SHA-1 ``digest`` and ``refers_to``.

    Of payloads of at least ``MIN_REVISIT_BYTES`` that are equal, the one with the largest id is
    stored; the others refer to it. ``refers_to`` is null for stored payloads.
    """
    payload = F.encode(F.coalesce(F.col(payload_column), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    long_enough = F.length("payload") >= MIN_REVISIT_BYTES
    rows = rows.withColumn("digest", F.sha1("payload"))
    stored = (rows.filter(long_enough).groupBy(F.col("digest").alias("key"))
              .agg(F.max("id").alias("stored"), F.count("*").alias("n")).filter("n > 1").select("key", "stored"))
    # Short payloads match nothing, so their rows are spread by their ids.
    spread = F.coalesce(F.col("id").cast("string"), "url", F.lit(""))
    return rows.withColumn("key", F.when(long_enough, F.col("digest")).otherwise(spread)).join(stored, "key", "left").select(
        "id", "url", "payload", "digest", F.when(~F.col("stored").eqNullSafe(F.col("id")), F.col("stored")).alias("refers_to"))


def _record(row) -> Iterator[bytes]:
    """The record of one row of ``with_roles``."""
    revisit = not pd.isna(row.refers_to)
    block = HTTP_HEAD + (b"" if revisit else row.payload)
    digest = base64.b32encode(bytes.fromhex(row.digest)).decode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": None if row.url is None else "".join(row.url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "X-Payload-Length": len(row.payload),
        "X-Page-ID": None if pd.isna(row.id) else int(row.id),
        "X-Refers-To-Page-ID": int(row.refers_to) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    yield VERSION + b"\r\n"
    yield "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode()
    yield b"\r\n" + block + b"\r\n\r\n"


def write(records: DataFrame, folder: str) -> DataFrame:
    """Write each partition as one archive that is a single gzip stream; returns their ``path``s."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive = None
        for batch in batches:
            if archive is None and len(batch):
                path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                system, place = _open(path)
                raw = system.open_output_stream(place, compression=None)
                archive = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=FAST_LEVEL, mtime=0)
            for row in batch.itertuples(index=False):
                archive.writelines(_record(row))
        if archive:
            archive.close()
            raw.close()
            yield pd.DataFrame({"path": [path]})

    system, place = _open(folder)
    system.create_dir(place, recursive=True)
    # Ids stay exact: pandas would turn whole numbers with gaps into floats.
    exact = records.withColumns({c: F.col(c).cast("string") for c in ("id", "refers_to")})
    return exact.mapInPandas(run, "path string")


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Header fields, block and the whole record, one after the other, from uncompressed WARC data."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        fields = dict(h.decode("utf-8").rstrip("\r\n").split(": ", 1) for h in head[1:])
        block = stream.read(int(fields["Content-Length"]))
        if len(block) < int(fields["Content-Length"]):
            raise ValueError("the archive ends inside a record")
        yield fields, block, b"".join(head) + b"\r\n" + block + b"\r\n\r\n"


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite every archive with a gzip member for each record.

    Returns the new archives' ``path`` and number of ``records``. Beside each lies ``path.idx``,
    with one JSON list per record: offset, length and record type.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source in batch["path"]:
                path, index, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", io.StringIO(), 0
                system, place = _open(source)
                target, target_place = _open(path)
                with system.open_input_file(place) as packed, target.open_output_stream(target_place, compression=None) as out, \
                        io.BufferedReader(gzip.GzipFile(fileobj=packed), CHUNK) as stream:
                    n = 0
                    for n, (fields, _, whole) in enumerate(records(stream), 1):
                        member = gzip.compress(whole, GZIP_LEVEL, mtime=0)
                        out.write(member)
                        index.write(json.dumps([offset, len(member), fields["WARC-Type"]]) + "\n")
                        offset += len(member)
                with target.open_output_stream(f"{target_place}.idx") as out:
                    out.write(index.getvalue().encode())
                yield pd.DataFrame({"path": [path], "records": [n]})

    system, place = _open(folder)
    system.create_dir(place, recursive=True)
    return archives.select("path").mapInPandas(run, "path string, records long")


def read(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, each read by its offset.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` (lower-case hex) of the full payload, and ``payload``, null for revisits.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                system, place = _open(path)
                with system.open_input_stream(f"{place}.idx") as index:
                    entries = [json.loads(line) for line in index.read().splitlines()]
                with system.open_input_file(place) as archive:
                    for at in range(0, len(entries), 200):
                        yield pd.DataFrame([_parsed(archive.read_at(length, offset))
                                            for offset, length, _ in entries[at:at + 200]])

    schema = ("page_id string, url string, record_type string, refers_to string, payload_bytes long, "
              "payload_digest string, payload binary")
    return archives.mapInPandas(run, schema).withColumns(
        {c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def _parsed(member: bytes) -> dict:
    fields, block, _ = next(records(io.BytesIO(zlib.decompress(member, wbits=31))))
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": fields.get("X-Page-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": fields.get("X-Refers-To-Page-ID"), "payload_bytes": int(fields["X-Payload-Length"]),
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        "payload": None if revisit else block[len(HTTP_HEAD):],
    }


def round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Store ``pages`` in archives under ``folder``, normalise them and read every record back."""
    spark = pages.sparkSession

    def kept(names: DataFrame, name: str) -> DataFrame:
        """The table of file names, written once and dealt out one archive to a task."""
        names.write.parquet(f"{folder}/{name}")
        stored = spark.read.parquet(f"{folder}/{name}")
        return stored.repartition(max(1, stored.count()))

    whole = kept(write(with_roles(pages), f"{folder}/whole"), "whole-names")
    members = kept(normalise(whole, f"{folder}/members"), "member-names")
    return read(members)
