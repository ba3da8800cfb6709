"""Web archives (WARC 1.1) compressed record by record with a dictionary.

An archive begins with a skippable frame that holds a Zstandard dictionary built from its own
records; every record is a frame of its own and can be read alone. Pages whose payload another
page has already are written as revisit records, which carry headers only.
"""

from __future__ import annotations

import io
import re
import struct
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import shared_folder, stored

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame with the dictionary
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20  # records from which an archive's dictionary is built
ARCHIVE_BYTES = 1 << 30  # compressed size at which a task begins another archive
SMALLEST_REVISIT = 100  # payloads of fewer bytes are always stored
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def mark_revisits(pages: DataFrame, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """pages (page_id, url, payload) with refers_to: the smallest page_id of an equal payload.

    It is NULL for that page itself, for payloads without copies and for those of fewer than
    `smallest` bytes. Only digests are grouped; one row per copy is joined to the pages. Pages without a page_id, which no
    record could name, are left out; other columns are ignored.
    """
    pages = pages.where("page_id IS NOT NULL").select("page_id", "url", "payload")
    digest = F.unhex(F.sha2("payload", 256))
    large = pages.where(F.octet_length("payload") >= smallest).select("page_id", digest.alias("digest"))
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    copies = large.join(first, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to")
    keyed = pages.withColumn("digest", digest)
    return keyed.join(copies.distinct(), ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")


def record(page_id: int | str, url: str | None, payload: bytes, refers_to: int | str | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit of an equal one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha256:{sha256(payload).hexdigest()}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=~' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:  # too few or too short records to choose from
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:].rjust(8, b" "), zstandard.DICT_TYPE_RAWCONTENT)


def open_path(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes pages (page_id, url, payload, refers_to) into folder; returns the archives (path, records).

    Every task writes archives of its own. Only those of tasks that succeeded are listed, so a
    repeated task leaves no record twice.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        rows = (row for b in batches for row in zip(b["page_id"], b["url"], b["payload"], b["refers_to"], strict=True))
        records = (
            record(i, url, bytes(payload or b""), to, date) for i, url, payload, to in rows
        )
        number, first = 0, next(records, None)
        while first is not None:
            path = f"{folder}/{task.partitionId():05d}-{task.taskAttemptId()}-{number}.warc.zst"
            sample, size = [first], len(first)
            while size < SAMPLE_BYTES and (r := next(records, None)) is not None:
                sample.append(r)
                size += len(r)
            words = _dictionary(sample)
            packer = zstandard.ZstdCompressor(level=6, dict_data=words)
            system, at = open_path(path)
            system.create_dir(at.rpartition("/")[0], recursive=True)
            with system.open_output_stream(at) as out:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(words.as_bytes())) + words.as_bytes())
                for r in sample:
                    out.write(packer.compress(r))
                count, first = len(sample), None
                for r in records:
                    if out.tell() >= ARCHIVE_BYTES:
                        first = r
                        break
                    out.write(packer.compress(r))
                    count += 1
            number += 1
            yield pd.DataFrame({"path": [path], "records": [count]})

    # As text, large ids keep all digits beside a NULL one.
    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "refers_to")]
    return stored(pages.select(ids[0], "url", "payload", ids[1]).mapInPandas(write, "path string, records long"))


def read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record, one at a time."""
    system, at = open_path(path)
    with system.open_input_stream(at) as f:
        magic, size = struct.unpack("<II", f.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} has no dictionary frame")
        data = f.read(size)
        kind = zstandard.DICT_TYPE_AUTO
        plain = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data, kind))
        stream = io.BufferedReader(plain.stream_reader(f, read_across_frames=True), 1 << 20)
        while stream.readline():  # WARC/1.1
            head = {}
            while (line := stream.readline().rstrip(b"\r\n")) != b"":
                name, _, value = line.decode().partition(": ")
                head[name] = value
            http, _, payload = stream.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
            head["HTTP-Length"] = http.rpartition(b"Content-Length: ")[2].decode()
            stream.read(4)
            yield head, payload


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """One row per record of archives (path), with its payload if asked for.

    Digest and length are those of the full payload: computed again for responses, taken from
    the headers for revisits.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows, size = [], 0
                for head, payload in read_archive(path):
                    page, to = (re.findall(r"\d+|-\d+", head.get(k, "")[9:]) for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    whole = head["WARC-Type"] == "response"
                    digest = sha256(payload).hexdigest() if whole else head["WARC-Payload-Digest"][7:]
                    length = len(payload) if whole else int(head["HTTP-Length"])
                    rows.append((int(page[0]), head.get("WARC-Target-URI"), length, digest, head["WARC-Type"], int(to[0]) if to else None, payload if whole else None)[: 6 + payloads])
                    size += len(payload) * payloads + 200
                    if size > 8 << 20:
                        yield frame(rows)
                        rows, size = [], 0
                yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        return pd.DataFrame(rows, columns=names[: 6 + payloads], dtype=object)

    tasks = max(archives.count(), 1)
    return archives.select("path").repartition(tasks, "path").mapInPandas(read, RECORDS + ", payload binary" * payloads)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages in the shared folder and lists the records found there."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    return read_archives(write_archives(mark_revisits(pages), shared_folder(spark))).drop("url")
