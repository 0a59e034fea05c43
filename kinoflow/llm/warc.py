"""Web archives (WARC 1.1): pages written as records and read back in parallel.

Archives are plain text files of UTF-8 records, written by Spark's text writer,
so they go to any storage Spark can write.  Pages with equal content are stored
once: the one with the largest id as ``response``, the others as ``revisit``
records that refer to it.

Reading splits files into byte ranges.  A record begins with ``WARC/1.``, but a
payload may hold the same characters, so a range cannot tell by itself which
places are records.  Each task therefore emits, for every candidate in its
range, where the chain of records from there leaves the range.  Pointer jumping
from the start of each file, with doubled steps each round, finds the candidates
at which the true chain enters each range; only those chains are read.

A null page counts as empty, and empty pages equal each other.  A missing
address is left out of the record.  A chain that breaks off, as in a truncated
file, gives the records before the break.  An archive without records gives an
empty table.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.llm.scratch import materialise, scratch_path
from kinoflow.llm.text import text_or_empty
from kinoflow.sources.tables import read_table

MAGIC = b"WARC/1."
RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RANGE_BYTES = 8 << 20
# Bytes read past a range for the header of its last record; longer headers are read on.
HEADER_BYTES = 1 << 16
# Copies of one page are spread over this many tasks when each looks up its original.
COPY_PARTS = 64


def base32_sha1(content: Column) -> Column:
    """SHA-1 in upper-case base 32: five hex digits make four characters."""
    digest = F.sha1(content)
    fives = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", page: str = "html") -> None:
    """Write one record per page into the new folder ``path``."""
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), text_or_empty(page).alias("page"))
    rows = rows.withColumn("digest", base32_sha1(F.encode("page", "UTF-8")))
    names = rows.select("id", "digest", F.pmod(F.xxhash64("id"), F.lit(COPY_PARTS)).alias("part"))
    copied = (names.groupBy("digest").agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select("digest", "original", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.lit(COPY_PARTS - 1).cast("long"))).alias("part")))
    copies = names.join(copied, ["digest", "part"]).filter("id != original").select("id", "digest", "original")
    # stored first, so that Spark knows its size: while copies are few, pages are not shuffled
    rows = rows.join(materialise(copies.distinct(), "archive-copies"), ["id", "digest"], "left")
    revisit = F.col("original").isNotNull()
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("page")))
    line = lambda label, value: F.concat(F.lit(f"\r\n{label}: "), value)
    record = F.concat(
        F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("id")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", name("original")),
            line("X-Payload-Length", F.octet_length("page").cast("string")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


class _File:
    """Byte ranges of a file on local, Hadoop or object storage."""

    def __init__(self, uri: str):
        from pyarrow import fs

        storage, path = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
        self.file = storage.open_input_file(path)
        self.size = self.file.size()

    def read(self, start: int, end: int) -> bytes:
        return self.file.read_at(max(0, min(end, self.size) - start), start)


def _header(data: bytes, at: int, base: int, file: _File) -> tuple[dict[str, str], int, int] | None:
    """Fields of the record at ``at`` in ``data`` (which starts at ``base`` in the
    file), and where its block starts and the next record begins in the file."""
    end = data.find(b"\r\n\r\n", at)
    longer = HEADER_BYTES
    while end < 0 and base + at + longer // 2 < file.size:
        data, base, at = file.read(base + at, base + at + longer), base + at, 0
        end, longer = data.find(b"\r\n\r\n"), 4 * longer
    if end < 0:
        return None
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    length = fields.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        return None
    block = base + end + 4
    return fields, block, block + int(length) + len(RECORD_END)


def _chains(ranges: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every candidate of each range, where its chain of records leaves the range."""
    for batch in ranges:
        for path, start, end in zip(batch["path"], batch["start"], batch["end"]):
            file = _File(path)
            data = file.read(start, end + HEADER_BYTES)
            found = [m.start() for m in re.finditer(re.escape(MAGIC), data) if start + m.start() < end]
            leaves: dict[int, int] = {}
            for at in reversed(found):
                header = _header(data, at, start, file)
                following = header[2] if header else -1
                # a successor inside the range must itself be a candidate
                leaves[start + at] = following if following >= end else leaves.get(following, -1)
            yield pd.DataFrame({"path": path, "at": list(leaves), "next": list(leaves.values())})


def _records(range_bytes: int):
    def read(entries: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["path", "offset", "type", "record_id", "uri", "refers_to", "digest", "payload_length", "payload"]
        for batch in entries:
            for path, at in zip(batch["path"], batch["at"]):
                file, end = _File(path), (at // range_bytes + 1) * range_bytes
                base, data, rows, held = at, file.read(at, end + HEADER_BYTES), [], 0
                while at < min(end, file.size) and data[at - base:at - base + len(MAGIC)] == MAGIC:
                    header = _header(data, at - base, base, file)
                    if not header or header[2] - len(RECORD_END) > file.size:
                        break
                    fields, block, following = header
                    stop = following - len(RECORD_END)
                    content = data[block - base:stop - base] if stop <= base + len(data) else file.read(block, stop)
                    payload = content.partition(b"\r\n\r\n")[2]
                    rows.append((path, at, fields.get("warc-type"), fields.get("warc-record-id"),
                                 fields.get("warc-target-uri"), fields.get("warc-refers-to"),
                                 fields.get("warc-payload-digest"),
                                 int(fields.get("x-payload-length", len(payload))), payload))
                    at, held = following, held + len(payload)
                    if held > range_bytes // 4:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)
    return read


def read_archive(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records below ``path`` with their file, offset, header fields and payload."""
    files = spark.read.format("binaryFile").load(path).select("path", "length").filter("length > 0")
    size = F.lit(range_bytes).cast("long")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, size)).alias("start")
    ranges = files.select("path", "length", starts).select(
        "path", "start", F.least(F.col("start") + size, F.col("length")).alias("end"))
    # the rows that name ranges are tiny, so Spark would put them all in one task if it chose the number
    tasks = max(1, ranges.count())
    jumps = materialise(ranges.repartition(tasks, "path", "start").mapInPandas(
        _chains, "path string, at long, next long"), "archive-chains")
    reached = jumps.filter("at = 0").select("path", "at")
    longest = files.agg(F.max("length")).head()[0] or 0
    # after r rounds every entry within 2^r ranges of the start is known
    for _ in range(math.ceil(math.log2(max(1, math.ceil(longest / range_bytes))))):
        further = reached.join(jumps, ["path", "at"]).select("path", F.col("next").alias("at"))
        reached = materialise(reached.union(further).distinct(), "archive-entries")
        onward = jumps.select("path", F.col("at").alias("next"), F.col("next").alias("after"))
        jumps = materialise(jumps.join(onward, ["path", "next"]).select("path", "at", F.col("after").alias("next")),
                            "archive-chains")
    return reached.repartition(tasks, "path", "at").mapInPandas(
        _records(range_bytes), "path string, offset long, type string, record_id string, uri string, "
                               "refers_to string, digest string, payload_length long, payload binary")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page into an archive and describe the records read back from it."""
    path = scratch_path(spark, "archive")
    write_archive(read_table(spark, folder, "pages").select("page_id", "url", "html"), path)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    revisit = F.col("type") == "revisit"
    return read_archive(spark, path).select(
        number("record_id").alias("page_id"),
        F.when(revisit, F.col("payload_length")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index("digest", ":", -1)).otherwise(base32_sha1(F.col("payload"))).alias("payload_digest"),
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))
