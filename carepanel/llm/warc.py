"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC file opens with a version block whose second line names its version. Version 1 headers
have five fields and version 2 headers ten; the last field is the length of the content, and the
URL in the first may itself hold blanks. WARC wants more than that: record ids, ISO dates, record
types and digests are made here. Archives are read and written by Spark, so they may lie in any
store that Spark reaches, and may be compressed with gzip. A file is read by one task as a whole,
as archive files are about as large as a block by custom.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.llm.staging import staged
from carepanel.llm.url_filter import bloom_table, possible_hits

LEAST_REVISIT = 1000                     # bytes; smaller payloads are stored each time
RECORD_END = "\r\n\r\n"
FIELDS = {1: 5, 2: 10}                   # header fields by ARC version

_ARC = ("url string, ip string, archive_date string, mime string, version int, "
        "http_head binary, payload binary, archive string, position long")
_WARC = "headers map<string,string>, http_head binary, payload binary"


def _split_http(content: bytes) -> tuple[bytes, bytes]:
    """The HTTP head with its closing blank line, and the body; no head if it isn't HTTP."""
    end = content.find(b"\r\n\r\n") if content.startswith(b"HTTP/") else -1
    return (b"", content) if end < 0 else (content[:end + 4], content[end + 4:])


def parse_arc(data: bytes) -> Iterator[tuple]:
    """Records of an ARC file as (url, ip, date, mime, version, content, position)."""
    at, version = 0, 1
    while at < len(data):
        if data[at] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        header = data[at:end].decode("utf-8", "replace").rstrip("\r")
        if header.startswith("filedesc:"):
            length = int(header.rsplit(" ", 1)[1])
            version = int(data[end + 1:end + 1 + length].split(None, 1)[0])
            if version not in FIELDS:
                raise ValueError(f"ARC version {version} at byte {at}")
        else:
            fields = header.rsplit(" ", FIELDS[version] - 1)
            if len(fields) < FIELDS[version] or not fields[-1].isdigit():
                raise ValueError(f"no version {version} record header at byte {at}: {header!r}")
            length = int(fields[-1])
            yield (*fields[:4], version, data[end + 1:end + 1 + length], at)
        at = end + 1 + length


def _unpacked(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def _read_arc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, data in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows, held = [], 0
            for url, ip, date, mime, version, content, at in parse_arc(_unpacked(data.as_py())):
                rows.append((url, ip, date, mime, version, *_split_http(content), path, at))
                held += len(content)
                if held > 16 << 20:
                    yield _batch(rows, _ARC)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, _ARC)


_TYPES = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(),
          "map<string,string>": pa.map_(pa.string(), pa.string())}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(f.split(" ") for f in schema.split(", ")))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, _TYPES[k]) for c, k in zip(zip(*rows), kinds)], names)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files under ``path``, without the files' version blocks."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(_read_arc, _ARC)


def http_field(head: str | Column, name: str) -> Column:
    """The value of a field of an HTTP head, or null."""
    text = (F.col(head) if isinstance(head, str) else head).cast("string")
    value = F.regexp_extract(text, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def to_warc(records: DataFrame, order: Column) -> DataFrame:
    """WARC records for the records of :func:`read_arc`, as ``record`` (binary).

    Of HTTP records with equal payloads of ``LEAST_REVISIT`` bytes or more, the one with the
    largest ``order`` is a response and the others are revisits of it, which keep their HTTP head
    only; null orders count as smallest, and ties go to the larger record id. Smaller payloads
    are always responses, and records of other protocols are resources.
    """
    name = F.sha1(F.concat_ws("|", "url", "archive_date", "archive", "position"))
    uuid = F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[
        F.substr(name, F.lit(a), F.lit(n)) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
    ]), F.lit(">"))
    day = F.rpad("archive_date", 14, "0")
    date = F.regexp_replace(day, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    http = F.octet_length("http_head") > 0
    rows = records.withColumns({
        "id": uuid, "date": date, "digest": F.sha1("payload"), "rank": order,
        "large": http & (F.octet_length("payload") >= LEAST_REVISIT)})
    newest = (rows.where("large").groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.struct("rank", "id", "date", "url")).alias("first")).where("copies > 1")
        .select("digest", "first"))
    # Only payloads that may have copies are shuffled to meet their first record.
    bloom = bloom_table(newest, "digest")
    repeated = possible_hits(rows.where("large"), bloom, "digest").join(newest, "digest", "left")
    single = possible_hits(rows.where("large"), bloom, "digest", missed=True).unionByName(
        rows.where(~F.col("large"))).withColumn(
            "first", F.lit(None).cast(newest.schema["first"].dataType))
    rows = repeated.unionByName(single)

    revisit = F.coalesce(F.col("first.id") != F.col("id"), F.lit(False))
    body = F.when(revisit, F.col("http_head")).otherwise(F.concat("http_head", "payload"))
    field = lambda label, value: F.concat(F.lit(f"{label}: "), value, F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").when(http, "response")
              .otherwise("resource")),
        field("WARC-Record-ID", F.col("id")), field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(
            field("WARC-Profile", F.lit(
                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            field("WARC-Refers-To", F.col("first.id")),
            field("WARC-Refers-To-Target-URI", F.col("first.url")),
            field("WARC-Refers-To-Date", F.col("first.date")))).otherwise(""),
        field("Content-Type", F.when(http, "application/http;msgtype=response")
              .otherwise(F.col("mime"))),
        field("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"))
    return rows.select(F.concat(head.cast("binary"), body).alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write WARC records to gzip files under a new folder.

    Every record ends with two line ends, which the text writer adds; it writes all other bytes
    as they are.
    """
    records.select(F.col("record").cast("string")).write.option("lineSep", RECORD_END).option(
        "compression", "gzip").text(path)


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records of a WARC file as (header fields, content), by their declared lengths."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers["Content-Length"])
        yield headers, data[end + 4:end + 4 + length]
        at = end + 4 + length + len(RECORD_END)


def _read_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column("content"):
            rows, held = [], 0
            for headers, content in parse_warc(_unpacked(data.as_py())):
                rows.append((list(headers.items()), *_split_http(content)))
                held += len(content)
                if held > 16 << 20:
                    yield _batch(rows, _WARC)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, _WARC)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``headers``, ``http_head`` and ``payload`` of all records of the WARC files in ``path``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(_read_warc, _WARC)


def archive_index(records: DataFrame) -> DataFrame:
    """Type, HTTP head and payload facts of the records of :func:`read_warc`.

    A revisit has the size and digest of the payload it stands for, found through the record it
    refers to, whose HTTP head is in ``refers_to_head``.
    """
    rows = records.select(
        F.col("headers")["WARC-Record-ID"].alias("record_id"),
        F.col("headers")["WARC-Type"].alias("record_type"),
        F.col("headers")["WARC-Refers-To"].alias("refers_to_id"), "http_head",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"))
    rows = staged(rows, "archive-index")
    revisits = rows.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    kept = rows.where("record_type <> 'revisit'")
    first = kept.select(F.col("record_id").alias("refers_to_id"), "payload_bytes",
                        "payload_digest", F.col("http_head").alias("refers_to_head"))
    return revisits.join(first, "refers_to_id", "left").unionByName(
        kept.withColumn("refers_to_head", F.lit(None).cast("binary")))
