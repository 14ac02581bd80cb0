"""Web archives: one compressed WARC record per page, and a sequential reader.

Pages with a payload that an earlier page already has become revisit records, which name
that page instead of repeating the payload. The reader needs no index: each record is a
gzip member of its own, is inflated as the bytes come in, framed by its content length,
and held against its digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchload.llm.storage import file_system, fresh_folder, one_task_each, stored, table

READ_BYTES = 1 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedRecord(ValueError):
    """A record whose framing or digest is wrong."""


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(name: str, url: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One compressed record. A revisit keeps the HTTP header, with the payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Refers-To": refers_to and f"<{refers_to}>", "WARC-Profile": refers_to and IDENTICAL,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(head.encode() + block + b"\r\n\r\n") + deflate.flush()


def members(read) -> Iterator[bytes]:
    """Content of each gzip member of a stream, inflated piece by piece."""
    data = read(READ_BYTES)
    while data:
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not data:
                raise DamagedRecord("the archive ends within a record")
            parts.append(inflate.decompress(data))
            data = inflate.unused_data if inflate.eof else read(READ_BYTES)
        yield b"".join(parts)
        data = data or read(READ_BYTES)


def fields_of(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def parsed(member: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields, length of the full payload, and the payload that the record holds."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = fields_of(head)
    size = int(fields["content-length"])
    block = rest[:size]
    if not head.startswith(b"WARC/") or rest[size:] != b"\r\n\r\n":
        raise DamagedRecord(f"wrong framing of {fields.get('warc-record-id')}")
    http, _, payload = block.partition(b"\r\n\r\n")
    whole = fields["warc-type"] == "response"
    if fields["warc-block-digest"] != f"sha1:{digest(block)}" or whole and fields["warc-payload-digest"] != f"sha1:{digest(payload)}":
        raise DamagedRecord(f"wrong digest of {fields.get('warc-record-id')}")
    return fields, int(fields_of(http)["content-length"]), payload


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0, id_column: str = "page_id", url: str = "url",
                   payload: str = "html") -> DataFrame:
    """Write one record per row into archives below ``folder`` and return the table of files.

    Among rows with equal payloads of at least ``revisit_bytes``, the smallest id is the
    response and the others revisit it; rows that repeat that id are responses too. Rows
    without an id revisit it as well, or are responses if no row has one. A null payload
    counts as empty, a null address is left out, other columns are ignored.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url).alias("url"),
                        F.coalesce(payload, F.lit("")).alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = (rows.filter(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
                .agg(F.min("id").alias("original"), F.count("*").alias("copies")).filter("copies > 1").drop("copies"))
    linked = rows.join(repeated, "digest", "left").select(
        "id", "url", "payload", F.when(~F.col("original").eqNullSafe(F.col("id")), F.col("original")).alias("original"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, place = file_system(folder)
        system.create_dir(place)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        urn = lambda page: f"urn:page:{'' if pd.isna(page) else int(page)}"
        with system.open_output_stream(f"{place}/{name}", compression=None) as out:
            for batch in batches:
                for page in batch.itertuples():
                    refers_to = None if pd.isna(page.original) else urn(page.original)
                    out.write(record(urn(page.id), page.url, date, page.payload.encode(), refers_to))
                    count += 1
        if count:
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [count]})

    return stored(linked.withColumns({c: F.col(c).cast("string") for c in ("id", "original")})
                  .mapInPandas(write, "path string, records long"), "archives")


def read_archives(files: DataFrame, with_payload: bool = True, id_column: str = "page_id") -> DataFrame:
    """Read all records of the listed archives in order: the page's id, ``url``,
    ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type``,
    ``refers_to`` and, if wanted, ``payload`` (null for revisits)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        page = lambda field: int(number) if field and (number := re.sub(r"^<urn:page:|>$", "", field)) else None
        for path in (p for batch in batches for p in batch["path"]):
            system, place = file_system(path)
            rows, held = [], 0
            with system.open_input_stream(place, compression=None) as archive:
                for fields, size, payload in map(parsed, members(archive.read)):
                    whole = fields["warc-type"] == "response" and with_payload
                    rows.append((page(fields["warc-record-id"]), fields.get("warc-target-uri"), size, fields["warc-payload-digest"][5:],
                                 fields["warc-type"], page(fields.get("warc-refers-to")), payload if whole else None))
                    held += len(payload) if whole else 200
                    if held > 8 * READ_BYTES:
                        yield frame(rows)
                        rows, held = [], 0
            yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"], dtype=object)
        return found.astype({"id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})

    found = one_task_each(files).mapInPandas(
        read, "id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
    return found.withColumnRenamed("id", id_column)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and report every record as the reader finds it."""
    files = write_archives(table(spark, folder, "pages"), fresh_folder(spark, "warc"))
    return read_archives(files, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
