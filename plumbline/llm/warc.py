"""WARC archives: writing, an index, and reads of selected records.

Each record is a gzip member of its own.  While archives are written, an index row
is kept per record with file, offset, length, URL and payload digest.  A reader starts
from any selection of index rows, sorts them by place, joins neighbouring byte ranges
into single reads and unpacks only those.

Files get a fresh name for each attempt of a task, and only finished attempts enter the
index, so a lost executor leaves nothing half written in it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Neighbouring records are read together up to this many bytes, over gaps of at most GAP_BYTES.
RANGE_BYTES = 8 << 20
GAP_BYTES = 64 << 10
#: Bytes of one archive that a reading task takes at a time.
SPAN_BYTES = 16 << 20

INDEX = "file string, offset long, length long, url string, digest string, page_id string, record_type string"
RECORD = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"file:/(?!/)", folder):
        folder = folder.replace("file:", "file://", 1)
    return fs.FileSystem.from_uri(folder)


def digest(payload: bytes) -> str:
    """Base32 SHA-1 of a payload, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str | None, url: str | None, payload: bytes, payload_digest: str, refers_to: str | None, date: str) -> bytes:
    """One record, not yet compressed; a revisit names the record that holds its payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    body = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{quote(page_id, safe='')}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0], safe=""), url),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Profile": None if refers_to is None else REVISIT,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{quote(refers_to, safe='')}>",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """A record's fields; raises ValueError when a payload does not match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: unquote(fields[name][10:-1]) if fields.get(name, "").startswith("<urn:page:") else None
    payload = None
    if fields["WARC-Type"] == "response":
        payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if digest(payload) != fields["WARC-Payload-Digest"][5:]:
            raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload_bytes": int(fields["X-Payload-Length"]), "payload_digest": fields["WARC-Payload-Digest"][5:], "payload": payload}


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html) as archives under ``folder`` with an index beside them.

    Of equal payloads, the one with the largest page_id is written and the others
    revisit it; NULL html is an empty payload.  Pages without an id are written in full,
    as are all copies that share the largest id.  Other columns are not read.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = _storage(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        storage.create_dir(root, recursive=True)
        out, at = None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                out = out or storage.open_output_stream(f"{root}/{name}", compression=None)
                payload = html.as_py() or b""
                sha1 = digest(payload)
                packer = zlib.compressobj(3, wbits=31)
                packed = packer.compress(record(page_id.as_py(), url.as_py(), payload, sha1, refers_to.as_py(), date)) + packer.flush()
                out.write(packed)
                rows.append((name, at, len(packed), url.as_py(), sha1, page_id.as_py(), "revisit" if refers_to.is_valid else "response"))
                at += len(packed)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), INDEX_TYPES)], INDEX_NAMES)
        if out:
            out.close()

    payload = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html")).withColumn("sha1", F.sha1("html"))
    latest = payload.groupBy("sha1").agg(F.max("page_id").alias("latest"))
    named = payload.join(latest, "sha1").select(
        F.col("page_id").cast("string"), "url", "html", F.when(F.col("page_id") < F.col("latest"), F.col("latest").cast("string")).alias("refers_to")
    )
    named.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


INDEX_NAMES = [f.split()[0] for f in INDEX.split(", ")]
INDEX_TYPES = [{"string": pa.string(), "long": pa.int64()}[f.split()[1]] for f in INDEX.split(", ")]
RECORD_NAMES = [f.split()[0] for f in RECORD.split(", ")]
RECORD_TYPES = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]] for f in RECORD.split(", ")]


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives under ``folder``."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def ranges(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[int]]]:
    """Sorted places joined into reads: file, begin, end and the numbers of the places inside."""
    held: tuple[str, int, int, list[int]] | None = None
    for i, (file, offset, length) in enumerate(places):
        if held and file == held[0] and 0 <= offset - held[2] <= GAP_BYTES and offset + length - held[1] <= RANGE_BYTES:
            held = (file, held[1], offset + length, held[3])
            held[3].append(i)
        else:
            if held:
                yield held
            held = (file, offset, offset + length, [i])
    if held:
        yield held


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the given index rows, each checked against its digest.

    Without ``payloads`` that column is NULL, as it always is for revisits.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = _storage(folder)
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            for file, begin, end, inside in ranges(places):
                with storage.open_input_file(f"{root}/{file}") as archive:
                    data = archive.read_at(end - begin, begin)
                rows = []
                for i in inside:
                    at = places[i][1] - begin
                    row = parse(zlib.decompress(data[at : at + places[i][2]], wbits=31))
                    rows.append(row if payloads else row | {"payload": None})
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(RECORD_NAMES, RECORD_TYPES)], RECORD_NAMES)

    # The index is small next to the archives, so the number of tasks follows the bytes to read.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // SPAN_BYTES)
    spans = index.select("file", "offset", "length").repartition(tasks, "file", F.floor(F.col("offset") / SPAN_BYTES))
    return spans.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)
