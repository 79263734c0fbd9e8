"""Conversion of legacy ARC web archives to WARC.

An ARC file begins with a version block that names the columns of its record headers. Every
record is a header line, which declares the length of what follows, and that many bytes. The
converter gives each record the identifiers, time, type and digest that WARC asks for, and
stores a payload that occurs several times once.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from modelpoints.llm.staging import broadcast_if_small, stored

# Records are passed on in portions of about this many bytes.
PORTION_BYTES = 8_000_000
# Payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000

# Columns of the record header by the version block's first number.
ARC_COLUMNS = {
    "1": "url ip date type length".split(),
    "2": "url ip date type status checksum location offset file length".split(),
}
RECORD_END = "\r\n\r\n"
# Records of one WARC file; a reader holds a whole file.
FILE_RECORDS = 10_000
# A record header ends with the date, further fields and the length.
_ARC_HEADER = re.compile(r"\S+ \S+ \d{8,} (.* )?\d+")
# Bytes of an HTTP header become characters one by one, so that none is lost.
HTTP_CHARSET = "ISO-8859-1"


def _files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content")


def _portions(records: Iterator[dict], columns: list[str]) -> Iterator[pd.DataFrame]:
    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += len(record["payload"])
        if size > PORTION_BYTES:
            yield pd.DataFrame(rows, columns=columns)
            rows, size = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def _plain(data: bytes) -> bytes:
    """An archive's bytes, unpacked if it is compressed as a whole or record by record."""
    return gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data


def _http(content: bytes) -> tuple[bytes, bytes]:
    """Header lines and body of an HTTP response; other content is all body."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, _, body = content.partition(b"\r\n\r\n")
    return head, body


def parse_arc(path: str, data: bytes) -> Iterator[dict]:
    """The records of one ARC file, without its version block.

    The file may be compressed. A line that is no record header where one should be is passed
    over, and so is everything up to the next header.
    """
    data = _plain(data)
    at, columns = 0, ARC_COLUMNS["1"]
    while at < len(data):
        end = data.find(b"\n", at)
        if end < 0:
            break
        line = data[at:end].decode("utf-8", "replace").strip()
        if not _ARC_HEADER.fullmatch(line):  # blank between records, or damaged
            at = end + 1
            continue
        length = int(line.rsplit(" ", 1)[-1])
        content = data[end + 1 : end + 1 + length]
        if line.startswith("filedesc:"):
            columns = ARC_COLUMNS.get(content[:1].decode(), columns)
        else:
            fields = dict(zip(columns, line.split(" ")))
            head, payload = _http(content)
            yield {
                "archive": path, "offset": at, "url": fields["url"],
                "ip": fields["ip"], "date": fields["date"], "type": fields["type"],
                "head": head.decode(HTTP_CHARSET), "payload": payload,
            }
        at = end + 1 + length


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``: archive, offset, url, ip, date, type, head and payload.

    One task reads one archive, as these files have no index; they are 100 MB by convention.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                yield from _portions(parse_arc(name, content), columns)

    columns = ["archive", "offset", "url", "ip", "date", "type", "head", "payload"]
    return _files(spark, path).mapInPandas(
        parse,
        "archive string, offset long, url string, ip string, date string, type string,"
        " head string, payload binary",
    )


def _identifier(*parts: str) -> Column:
    """A record id that is the same whenever the same archive is converted."""
    digest = F.md5(F.concat_ws(" ", *parts))
    cuts = [F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def with_warc_fields(records: DataFrame, order: Column, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Add record_id, record_type, digest, refers_to and a WARC date to ARC records.

    Of records with equal payloads of at least ``revisit_bytes`` bytes, the one with the largest
    ``order`` keeps the payload; the others become revisits that refer to it.
    """
    known = records.select(
        "*",
        _identifier("archive", "offset").alias("record_id"),
        F.sha1("payload").alias("digest"),
        F.octet_length("payload").alias("bytes"),
    )
    # Revisits are found among identifiers and digests, so that no payload is shuffled for it.
    large = stored(
        known.where(F.col("bytes") >= revisit_bytes).select("record_id", "digest", order.alias("order")), "payload-digests"
    )
    originals = large.groupBy("digest").agg(
        F.max(F.struct("order", "record_id")).alias("last"), F.count("*").alias("records")
    ).where("records > 1")
    revisits = stored(
        large.join(originals, "digest").where("record_id <> last.record_id").select(
            F.col("record_id").alias("_revisit"), F.col("last.record_id").alias("_original")
        ),
        "revisits",
    )
    repeats = F.col("_original").isNotNull()
    date = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    return known.join(broadcast_if_small(revisits), F.col("record_id") == F.col("_revisit"), "left").select(
        "url", "ip", "type", "head", "bytes", "digest", "record_id",
        date.alias("date"),
        F.when(repeats, "revisit").when(F.col("head") != "", "response").otherwise("resource").alias("record_type"),
        F.col("_original").alias("refers_to"),
        F.when(~repeats, F.col("payload")).alias("payload"),
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as compressed WARC 1.0 files of at most ``FILE_RECORDS`` records.

    Spark's text writer ends each record with two line breaks.
    """
    http = F.col("head") != ""
    head = F.when(http, F.concat("head", F.lit("\r\n\r\n"))).otherwise("")
    block = F.concat(F.encode(head, HTTP_CHARSET), F.coalesce("payload", F.lit("").cast("binary")))
    lines = [
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("WARC-Refers-To: "), "refers_to"),
        F.when(F.col("refers_to").isNotNull(), "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        F.concat(F.lit("Content-Type: "), F.when(http, "application/http; msgtype=response").otherwise(F.col("type"))),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    ]
    header = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))  # leaves out nulls
    record = F.concat(header.cast("binary"), F.col("block")).cast("string")
    writer = records.withColumn("block", block).select(record.alias("value")).write
    writer.options(lineSep=RECORD_END, compression="gzip", maxRecordsPerFile=FILE_RECORDS).text(path)


def parse_warc(data: bytes) -> Iterator[dict]:
    """The records of one WARC file, which may be compressed."""
    data, at = _plain(data), 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        lines = data[start:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        head, payload = _http(data[end + 4 : at])
        yield {
            "record_type": fields["warc-type"], "record_id": fields["warc-record-id"],
            "date": fields.get("warc-date"), "url": fields.get("warc-target-uri"),
            "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
            "refers_to": fields.get("warc-refers-to"), "head": head.decode(HTTP_CHARSET),
            "payload": payload,
        }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``, with the payload that each holds itself."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                yield from _portions(parse_warc(content), columns)

    columns = ["record_type", "record_id", "date", "url", "digest", "refers_to", "head", "payload"]
    return _files(spark, path).mapInPandas(
        parse,
        "record_type string, record_id string, date string, url string, digest string,"
        " refers_to string, head string, payload binary",
    )


def http_header(head: Column, name: str) -> Column:
    """Value of a line of an HTTP header, or null."""
    return F.nullif(F.regexp_extract(head, rf"(?im)^{name}: *([^\r\n]*)", 1), F.lit(""))
