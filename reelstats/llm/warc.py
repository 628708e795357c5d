"""WARC archives: written by Spark tasks, read record by record."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.tables import few_or_many, saved
from reelstats.session import scratch_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"
READ_BYTES = 1 << 18


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header_value(value: str) -> str:
    """Control characters would end a header line early, so they are percent-encoded."""
    return "".join(f"%{ord(c):02X}" if c < " " or c == "\x7f" else c for c in value)


def record_member(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                  date: str, level: int) -> bytes:
    """One record as a gzip member of its own; a revisit leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _header_value(url),
        "WARC-Refers-To": RECORD_ID.format(refers_to) if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Payload-Digest": "sha1:" + sha1_base32(payload),
        "WARC-Block-Digest": "sha1:" + sha1_base32(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    packer = zlib.compressobj(level, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The contents of each gzip member, decompressed piece by piece."""
    data, unpacker, parts = stream.read(READ_BYTES), zlib.decompressobj(wbits=31), []
    while data:
        parts.append(unpacker.decompress(data))
        if unpacker.eof:
            yield b"".join(parts)
            data, unpacker, parts = unpacker.unused_data, zlib.decompressobj(wbits=31), []
            data = data or stream.read(READ_BYTES)
        else:
            data = stream.read(READ_BYTES)
    if parts:
        raise ValueError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Record headers, HTTP headers and body of every record, in order.

    Raises ValueError if a record's length or one of its digests is not what its headers say.
    The payload digest of a revisit describes the record it refers to, so only its block is
    verified.
    """
    for member in _members(stream):
        head, _, rest = member.partition(b"\r\n\r\n")
        fields = _fields(head)
        length = int(fields["content-length"])
        block = rest[:length]
        if not head.startswith(b"WARC/") or len(block) != length or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is not framed as its headers say")
        http, _, body = block.partition(b"\r\n\r\n")
        digests = [("warc-block-digest", block)]
        if fields["warc-type"] != "revisit":
            digests.append(("warc-payload-digest", body))
        for name, data in digests:
            if fields[name] != "sha1:" + sha1_base32(data):
                raise ValueError(f"record {fields['warc-record-id']} does not match its {name}")
        yield fields, _fields(http), body


def _write(folder: str, date: str, level: int, file_bytes: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = FileSystem.from_uri(folder)
        stream, paths = None, []
        for batch in batches:
            numbers = ([None if pd.isna(x) else int(x) for x in batch[c]] for c in ("page_id", "refers_to"))
            for page_id, refers_to, url, html in zip(*numbers, batch["url"], batch["html"]):
                if stream is None or stream.tell() >= file_bytes:
                    if stream is not None:
                        stream.close()
                    # A new name for each attempt: a repeated task never touches a finished file.
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    paths.append(f"{folder}/{name}")
                    stream = filesystem.open_output_stream(f"{base}/{name}", compression=None)
                stream.write(record_member(page_id, url, (html or "").encode("utf-8", "surrogatepass"), refers_to, date, level))
        if stream is not None:
            stream.close()
        yield pd.DataFrame({"path": pd.Series(paths, dtype=object)})

    return run


def _page_number(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path in batch["path"]:
            filesystem, inner = FileSystem.from_uri(path)
            with filesystem.open_input_stream(inner, compression=None) as stream:
                rows = [(_page_number(fields["warc-record-id"]), int(http["content-length"]),
                         fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"],
                         _page_number(fields.get("warc-refers-to"))) for fields, http, _ in read_records(stream)]
            yield pd.DataFrame(rows, columns=[
                "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]).astype(
                    {"page_id": "Int64", "refers_to": "Int64"})


def revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """`page_id, digest, refers_to` of each page whose payload a larger page_id repeats."""
    rows = saved(pages.where(F.octet_length("html") >= min_bytes).select("page_id", F.sha1("html").alias("digest")), "digests")
    latest = rows.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return rows.join(latest.drop("n"), "digest").where("page_id < refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   level: int = 6, file_bytes: int = 1 << 30) -> DataFrame:
    """Writes one record per row of `pages` (`page_id, url, html`) and returns the archives' paths.

    `folder` is on storage that all workers share, as a URI or an absolute path. Of pages with
    the same payload of at least `min_bytes` bytes, the one with the largest page_id is stored
    and the others become revisit records. A missing html is an empty payload, a missing url
    is left out. Repeated rows are written as often as they occur; a page without page_id is
    always stored. A file that reaches `file_bytes` is followed by another one.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html"))
    repeats = few_or_many(saved(revisits(pages, min_bytes), "revisits")).withColumnRenamed("digest", "of")
    rows = pages.join(repeats, (pages["page_id"] == repeats["page_id"]) & (F.sha1("html") == repeats["of"]), "left").select(
        pages["page_id"], "url", "html", "refers_to")
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1], recursive=True)
    return saved(rows.mapInPandas(_write(folder, date, level, file_bytes), "path string"), "archive-list")


def read_archives(paths: DataFrame) -> DataFrame:
    """One row per record of the archives listed in `paths`, each archive read by one task:
    `page_id, payload_bytes, payload_digest, record_type, refers_to`. Size and digest describe
    the full payload, also for revisits."""
    return paths.repartition(max(1, paths.count())).mapInPandas(
        _read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Writes `pages` to new archives below the checkpoint folder and reads them back."""
    return read_archives(write_archives(pages, scratch_path(pages.sparkSession, "warc")))
