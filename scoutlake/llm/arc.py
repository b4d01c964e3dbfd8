"""Legacy ARC archives converted to WARC.

ARC files come in two versions, whose record headers have five or ten fields
on one line and end with the length of what follows. Each record becomes a
WARC record with an identifier, timestamp, type and digests made up from what
the old header says. Of records with equal payloads the first stays a response
and the others become revisits that refer to it.

Files are read and written by Spark, compressed with gzip, and hold a bounded
number of records each. Empty payloads are kept. An archive that ends within a
record yields what is there of it.
"""

from __future__ import annotations

import gzip
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.session import ship_package

# Payloads below this size are never revisits: the reference costs as much.
LEAST_REVISIT_BYTES = 100
RECORDS_PER_FILE = 5000
SALTS = 16

# Fields of the header line before the length, by version of the format.
ARC_FIELDS = {1: ["url", "ip", "date", "mime"],
              2: ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename"]}
ARC_COLUMNS = ("archive string, position long, url string, ip string, date string, mime string, "
               "http binary, payload binary")
WARC_COLUMNS = ("record_id string, record_type string, date string, url string, refers_to_id string, "
                "payload_digest string, http string, payload binary")
HTTP_END = re.compile(rb"\r?\n\r?\n")


def open_archive(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def arc_records(data: bytes):
    """Yield (position, header fields, content) of each record, the version
    block first. The version block says how many fields a header has."""
    at, version = 0, 1
    while True:
        while data[at:at + 1] in (b"\n", b"\r"):
            at += 1
        end = data.find(b"\n", at)
        if end < 0:
            return
        line = data[at:end].decode("utf-8", "replace").strip()
        if line.startswith("filedesc:"):
            version = 2 if data[end + 1:end + 2] == b"2" else 1
            # The version block of either format ends with its length.
            fields = line.split(" ")
            head = dict(zip(ARC_FIELDS[1], fields))
        else:
            # Addresses may hold spaces: count the fields from the end.
            fields = line.rsplit(" ", len(ARC_FIELDS[version]))
            head = dict(zip(ARC_FIELDS[version], fields))
        if not fields[-1].isdigit():
            raise ValueError(f"no record length at byte {at}: {line[:80]!r}")
        size = int(fields[-1])
        yield at, head, data[end + 1:end + 1 + size]
        at = end + 1 + size


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files under ``path``, version blocks left out."""
    ship_package(spark)

    def parse(frames):
        for frame in frames:
            for name, content in zip(frame["path"], frame["content"]):
                rows = []
                for position, head, block in arc_records(open_archive(content)):
                    if head["url"].startswith("filedesc:"):
                        continue
                    cut = HTTP_END.search(block) if block.startswith(b"HTTP/") else None
                    rows.append((name, position, head["url"], head["ip"], head["date"], head["mime"],
                                 block[:cut.end()] if cut else b"", block[cut.end():] if cut else block))
                for first in range(0, len(rows), 1000):
                    yield pd.DataFrame(rows[first:first + 1000], columns=[c.split()[0] for c in ARC_COLUMNS.split(", ")])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(parse, ARC_COLUMNS)


def to_warc(records: DataFrame, order: Column) -> DataFrame:
    """WARC header fields of ARC records.

    ``order`` ranks records with equal payloads: the smallest is the response.
    Identifiers derive from archive and position, so a second conversion gives
    the same ones. Records without an HTTP response are resources.
    """
    place = F.sha2(F.concat_ws(" ", F.element_at(F.split("archive", "/"), -1), "position").cast("binary"), 256)
    uuid = F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        F.substring(place, 1, 32), "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-5$3-8$4-$5"), F.lit(">"))
    date = F.date_format(F.try_to_timestamp("date", F.lit("yyyyMMddHHmmss")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    known = records.withColumns({
        "record_id": uuid, "warc_date": F.coalesce(date, F.lit("1970-01-01T00:00:00Z")),
        "payload_digest": F.sha2("payload", 256), "order": order, "size": F.octet_length("payload")})
    # One row per payload that recurs. Each is spread over salts, so that the
    # copies of a very common payload do not meet in one task.
    first = (known.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("payload_digest")
             .agg(F.min(F.struct("order", "record_id")).alias("first"), F.count("*").alias("n")).where("n > 1")
             .select("payload_digest", F.col("first.record_id").alias("first_id"),
                     F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    known = known.withColumn("salt", F.pmod(F.xxhash64("record_id"), F.lit(SALTS)).cast("int"))
    joined = known.join(first, ["payload_digest", "salt"], "left")
    again = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("record_id"))
    return joined.withColumns({
        "record_type": F.when(again, "revisit").when(F.octet_length("http") > 0, "response").otherwise("resource"),
        "refers_to_id": F.when(again, F.col("first_id"))})


def write_warc(records: DataFrame, path: str) -> None:
    """Write WARC files. Revisits keep their HTTP header, not the payload."""
    crlf = "\r\n"
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit(crlf))).otherwise("")
    revisit = F.col("record_type") == "revisit"
    payload = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    length = F.octet_length("http") + F.octet_length(payload)
    kind = F.when(F.octet_length("http") > 0, "application/http; msgtype=response").otherwise(F.col("mime"))
    profile = F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head = F.concat(
        F.lit("WARC/1.1" + crlf), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("warc_date")), line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")), line("WARC-Profile", profile),
        line("WARC-Refers-To", F.col("refers_to_id")), line("Content-Type", kind),
        line("Content-Length", length.cast("string")), F.lit(crlf))
    # Records end with two line breaks, which is what the writer puts between rows.
    (records.select(F.concat(head.cast("binary"), "http", payload).cast("string").alias("value"))
     .write.option("lineSep", crlf * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def warc_records(data: bytes):
    """Yield (header fields by lower-case name, content) of each record."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        head = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(head["content-length"])
        yield head, data[end + 4:end + 4 + size]
        at = end + 4 + size


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files under ``path``."""
    ship_package(spark)

    def parse(frames):
        for frame in frames:
            for content in frame["content"]:
                rows = []
                for head, block in warc_records(open_archive(content)):
                    cut = HTTP_END.search(block) if block.startswith(b"HTTP/") else None
                    rows.append((head["warc-record-id"], head["warc-type"], head["warc-date"], head.get("warc-target-uri"),
                                 head.get("warc-refers-to"), head.get("warc-payload-digest", "").removeprefix("sha256:"),
                                 block[:cut.end()].decode("utf-8", "replace") if cut else "",
                                 block[cut.end():] if cut else block))
                for first in range(0, len(rows), 1000):
                    yield pd.DataFrame(rows[first:first + 1000], columns=[c.split()[0] for c in WARC_COLUMNS.split(", ")])

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, WARC_COLUMNS)
