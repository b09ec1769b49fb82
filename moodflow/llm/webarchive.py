"""Converting legacy ARC archives to WARC.

An ARC file begins with a version block that names the fields of the header
lines after it; each header line gives its record's length. Records become
WARC records with identifiers, dates, types and digests made from what the
ARC record says. Payloads that were archived before become revisits.

Archives are read whole by one task each, as their records cannot be found
from the middle; both readers work record by record from there. They are
written by Spark's text writer, whose commit protocol survives lost tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARC_SCHEMA = ("archive string, offset long, url string, ip string, captured string, content_type string, "
              "http string, payload binary, payload_bytes long, payload_digest string")
WARC_SCHEMA = ("record_id string, record_type string, url string, date string, refers_to string, http string, "
               "payload binary, payload_bytes long, payload_digest string")
# The fields of a header line where a version block names none.
ARC_FIELDS = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
BATCH_BYTES = 4_000_000


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _open(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _split_http(block: bytes) -> tuple[str, bytes]:
    """HTTP headers and payload of a record; what is no HTTP response is all payload."""
    if not block.startswith(b"HTTP/"):
        return "", block
    head, _, payload = block.partition(b"\r\n\r\n")
    return head.decode("latin-1"), payload


def parse_arc(content: bytes) -> Iterator[dict]:
    """The records of an ARC file, version blocks included.

    Raises ``ValueError`` on a header line with too few fields or a length
    that is no number or runs past the end of the file.
    """
    stream, fields = _open(content), ARC_FIELDS
    while line := stream.readline():
        if not line.strip():
            continue
        offset = stream.tell() - len(line)
        is_version = line.startswith(b"filedesc:")
        names = ARC_FIELDS if is_version and line.count(b" ") < len(fields) - 1 else fields
        # Only the URL, which comes first, can hold spaces.
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
        if len(values) < len(names) or not values[-1].isdecimal():
            raise ValueError(f"no ARC header line at {offset}: {line[:200]!r}")
        header = dict(zip(names, values))
        block = stream.read(int(values[-1]))
        if len(block) < int(values[-1]):
            raise ValueError(f"the ARC record at {offset} is cut short")
        if is_version:
            lines = block.decode("utf-8", "replace").splitlines()
            fields = lines[1].split() if len(lines) > 1 else ARC_FIELDS
        http, payload = _split_http(block)
        yield {"offset": offset, "url": header["URL"], "ip": header.get("IP-address"),
               "captured": header["Archive-date"], "content_type": header.get("Content-type"), "http": http,
               "payload": payload, "payload_bytes": len(payload), "payload_digest": digest(payload)}


def parse_warc(content: bytes) -> Iterator[dict]:
    """The records of a WARC file, each found by the length of the one before.

    Raises ``ValueError`` if a payload does not have the digest it should.
    """
    stream = _open(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at {stream.tell() - len(line)}: {line[:200]!r}")
        header = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.lower()] = value.strip()
        http, payload = _split_http(stream.read(int(header["content-length"])))
        found = header.get("warc-payload-digest", "").removeprefix("sha1:")
        revisit = header["warc-type"] == "revisit"
        if not revisit and found != digest(payload):
            raise ValueError(f"the payload of {header['warc-record-id']} is damaged")
        yield {"record_id": header["warc-record-id"], "record_type": header["warc-type"],
               "url": header.get("warc-target-uri"), "date": header["warc-date"],
               "refers_to": header.get("warc-refers-to"), "http": http, "payload": None if revisit else payload,
               "payload_bytes": int(header["x-payload-length"]) if revisit else len(payload),
               "payload_digest": found}


def _reader(parse, schema: str, columns: list[str]):
    names = [c.split()[0] for c in schema.split(", ")]
    wanted = [n for n in names if n in columns]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, content in zip(frame["path"], frame["content"]):
                rows, size = [], 0
                for record in parse(content):
                    rows.append({"archive": path, **record})
                    size += len(record["payload"] or b"") + 500
                    if size >= BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=wanted)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=wanted)

    return read, ", ".join(c for c in schema.split(", ") if c.split()[0] in wanted)


def _read(spark: SparkSession, path: str, parse, schema: str, columns: list[str] | None) -> DataFrame:
    read, kept = _reader(parse, schema, columns or [c.split()[0] for c in schema.split(", ")])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(read, kept)


def read_arc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records of all ARC files under ``path``, plain or gzipped (``ARC_SCHEMA``)."""
    return _read(spark, path, parse_arc, ARC_SCHEMA, columns)


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records of all WARC files under ``path``, plain or gzipped (``WARC_SCHEMA``)."""
    return _read(spark, path, parse_warc, WARC_SCHEMA, columns)


def _record_id(archive: Column, offset: Column) -> Column:
    """An identifier that a record keeps however often it is converted."""
    h = F.md5(F.concat_ws(" ", archive, offset).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), *[x for a, b in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
                                           for x in (F.lit("-" if a > 1 else ""), F.substring(h, a, b))], F.lit(">"))


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, age: Column | None = None) -> None:
    """Write the ARC files under ``arc_path`` as gzipped WARC files to ``warc_path``.

    Of responses with equal payloads the one with the least ``age`` (by default
    capture date, then place) stays a response and the others revisit it.
    Version blocks become ``warcinfo`` records, what is no HTTP response
    ``resource`` records. Dates shorter than 14 digits are filled up.
    """
    place = F.struct("archive", "offset")
    age = F.struct(age if age is not None else F.col("captured"), place)
    is_http = F.col("http") != ""
    first = (read_arc(spark, arc_path, ["archive", "offset", "captured", "http", "payload_digest"]).where(is_http)
             .groupBy("payload_digest").agg(F.min_by(place, age).alias("first"), F.count("*").alias("copies"))
             .where("copies > 1").select("payload_digest", "first"))
    records = read_arc(spark, arc_path).join(first, "payload_digest", "left")
    revisit = is_http & (F.col("first") != place)
    kind = (F.when(revisit, "revisit").when(is_http, "response")
             .when(F.col("url").startswith("filedesc:"), "warcinfo").otherwise("resource"))
    # Missing digits are those of the first moment that fits.
    full = F.concat("captured", F.expr("substring('00000101000000', length(captured) + 1)"))
    date = F.regexp_replace(full, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    head = F.when(is_http, F.encode(F.concat("http", F.lit("\r\n\r\n")), "ISO-8859-1")).otherwise(F.lit(b""))
    block = F.when(revisit, head).otherwise(F.concat(head, "payload"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), line("WARC-Type", kind),
        line("WARC-Record-ID", _record_id(F.col("archive"), F.col("offset"))), line("WARC-Date", date),
        F.when(kind != "warcinfo", line("WARC-Target-URI", F.col("url"))),
        F.when(kind != "warcinfo", line("WARC-IP-Address", F.col("ip"))),
        F.when(revisit, line("WARC-Refers-To", _record_id(F.col("first.archive"), F.col("first.offset")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        line("Content-Type", F.when(is_http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length("_block").cast("string")), F.lit("\r\n"))
    (records.withColumn("_block", block)
            .select(F.concat(header.cast("binary"), "_block").cast("string").alias("value"))
            .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc_path))
