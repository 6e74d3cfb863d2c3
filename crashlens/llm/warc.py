"""WARC archives of web pages, compressed record by record with a shared Zstandard dictionary.

A dictionary is built from the records of a sample of the pages and stored in a skippable frame at the head
of every archive, so each file can be read on its own. Every record is a frame of its own, so
a reader can start at any record. Records whose payload equals that of another page are
``revisit`` records that name it instead of repeating it.

Archives are written by the tasks that hold the pages, each under a name of its own; only
files listed in the returned manifest count, so a task that runs twice leaves no double rows.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.links import stored
from crashlens.operators.joins import join_per_key_split_hot
from crashlens.sources.locations import new_run_folder

# Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the payload's SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; white space and control characters in the address are percent-encoded."""
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines.insert(5, f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.insert(5, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(pages: DataFrame, max_pages: int = 400, dictionary_bytes: int = 64 << 10, max_page_bytes: int = 32 << 10) -> bytes:
    """A dictionary from the records of at most ``max_pages`` pages with the smallest hash of their id.

    Of longer pages the middle ``max_page_bytes`` characters serve. Empty when there is too
    little text to build one; archives then hold an empty dictionary frame.
    """
    text = F.coalesce(F.col("html"), F.lit(""))
    start = F.greatest(F.lit(1), ((F.length(text) - max_page_bytes) / 2).cast("int"))
    chosen = pages.where("html != ''").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)
    some = pages.join(F.broadcast(chosen), "page_id").select("page_id", "url", F.substring(text, start, F.lit(max_page_bytes)).alias("part"))
    samples = [record_bytes(r.page_id, r.url, r.part.encode(), None, "2000-01-01T00:00:00Z") for r in some.orderBy("page_id").collect()]
    try:
        return zstandard.train_dictionary(min(dictionary_bytes, max(256, sum(map(len, samples)) // 8)), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _target(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_archives(pages: DataFrame, folder: str, dictionary: bytes, max_bytes: int = 1 << 30) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` and ``refers_to`` rows; returns the manifest (``archive``, ``n_records``).

    Each partition fills files of about ``max_bytes``. The manifest is checkpointed, so the
    files it names are those of the tasks that counted.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, base = _target(folder)
        where.create_dir(base, recursive=True)
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        out: BinaryIO | None = None
        names: list[str] = []
        counts: list[int] = []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                if out is None or out.tell() >= max_bytes:
                    if out is not None:
                        out.close()
                    names.append(f"pages-{uuid.uuid4().hex}.warc.zst")
                    counts.append(0)
                    out = where.open_output_stream(f"{base}/{names[-1]}")
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                out.write(packer.compress(record_bytes(page_id, url, (html or "").encode(), refers_to, date)))
                counts[-1] += 1
        if out is not None:
            out.close()
        yield pa.record_batch([pa.array(names, pa.string()), pa.array(counts, pa.int64())], names=["archive", "n_records"])

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "archive string, n_records long").checkpoint()


def records_of(stream: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of every record, one at a time."""
    magic, length = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = stream.read(length)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    with unpacker.stream_reader(stream, read_across_frames=True) as plain:
        held = b""

        def take(n: int) -> bytes:
            nonlocal held
            parts = [held]
            have = len(held)
            while have < n and (more := plain.read(1 << 18)):
                parts.append(more)
                have += len(more)
            held = b"".join(parts)
            if len(held) < n:
                raise ValueError("the archive ends within a record")
            out, held = held[:n], held[n:]
            return out

        def fields(block: bytes) -> dict[str, str]:
            return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:] if line)

        while True:
            while (end := held.find(b"\r\n\r\n")) < 0:
                more = plain.read(1 << 18)
                if not more:
                    if held:
                        raise ValueError("the archive ends within a header")
                    return
                held += more
            warc = fields(take(end + 4))
            block = take(int(warc["Content-Length"]))
            take(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            yield warc, fields(http), payload


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed archives; the payload of a response is checked against its digest."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, base = _target(folder)
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

        def number(urn: str | None) -> int | None:
            return int(urn.strip("<>").rpartition(":")[2]) if urn else None

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for name in batch.column("archive").to_pylist():
                rows: list[tuple] = []
                with where.open_input_stream(f"{base}/{name}") as stream:
                    for warc, http, payload in records_of(stream):
                        digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                        if warc["WARC-Type"] == "response" and payload_digest(payload) != digest:
                            raise ValueError(f"{name}: the payload of {warc['WARC-Record-ID']} does not match its digest")
                        rows.append(
                            (number(warc["WARC-Record-ID"]), int(http["Content-Length"]), digest, warc["WARC-Type"], number(warc.get("WARC-Refers-To")), warc["WARC-Target-URI"])
                        )
                        if len(rows) == 5000:
                            yield packed(rows)
                            rows = []
                if rows:
                    yield packed(rows)

    return manifest.select("archive").mapInArrow(read, RECORD_SCHEMA)


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of equal payloads of at least ``min_bytes``, the page with the largest id holds the response.

    NULL pages count as empty. Revisits are found from ids and digests alone. Those of the payloads that most pages
    share meet their response by broadcast, so no task gets all pages with one payload. The pages themselves only
    meet the revisits' ids.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    digests = stored(pages.where(F.octet_length(body) >= min_bytes).select("page_id", F.unhex(F.sha1(body.cast("binary"))).alias("_payload")))
    repeated = digests.groupBy("_payload").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    revisits = join_per_key_split_hot(digests, stored(repeated), "_payload", "_n").where("page_id != refers_to")
    return pages.select("page_id", "url", "html").join(stored(revisits.select("page_id", "refers_to").distinct()), "page_id", "left")


def page_archives_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    to = new_run_folder(spark, "page_archives")
    manifest = write_archives(with_revisits(pages), to, build_dictionary(pages))
    return read_archives(manifest, to).drop("url")
