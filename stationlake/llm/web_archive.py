"""Web archives: pages written as WARC records, and their captures merged into one ordered index.

Spark's own text writer makes the archives: a record is a line that ends in two
line breaks, so files appear whole or not at all. Pages with equal payloads
are stored once; the others become revisits. Each archive read back gives a run
of captures sorted by URL key and time. The runs are dealt out by ranges of
those keys, and each task merges its part of all runs with a loser tree.
Archives are read as streams, one record at a time, whatever their size.
"""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from io import BufferedReader, RawIOBase
from itertools import groupby
from math import ceil
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.batches import stored

RECORD_END = "\r\n\r\n"
# Records in an archive, at most; a reader sorts the captures of one, without their payloads.
ARCHIVE_RECORDS = 5000
# Captures that a task merges, about.
RANGE_CAPTURES = 200_000
CAPTURE = (
    "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long,"
    " payload_bytes long, payload_digest string, archive string, record_at long"
)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def base32(hexadecimal: Column) -> Column:
    """A SHA-1 of 40 hexadecimal digits in base 32, ten digits at a time."""
    parts = [F.lpad(F.conv(F.substring(hexadecimal, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), *_BASE32)


def _headers(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is NULL is left out."""
    lines = [F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit("")) for name, value in fields]
    return F.concat(*lines)


def _identity(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, captured_at: Column | None = None, revisit_from: int = 0) -> None:
    """Writes one record for each page (page_id, url, html) to gzip files under ``path``.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one
    with the largest id is the response and the others revisit it; a payload is
    the html in UTF-8, nothing for NULL. Pages without id are responses unless
    one with an id has their payload. ``captured_at`` is the time of capture,
    by default that of writing.
    """
    time = F.to_utc_timestamp(F.current_timestamp() if captured_at is None else captured_at, F.current_timezone())
    time = F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"), time.alias("time"))
    rows = rows.withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    copies = rows.where(F.octet_length("payload") >= revisit_from).groupBy("digest")
    copies = copies.agg(F.max("page_id").alias("latest"), F.count("*").alias("copies")).where("copies > 1")
    rows = rows.join(copies.select("digest", "latest"), "digest", "left")

    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("latest")) & F.col("latest").isNotNull(), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(RECORD_END),
    )
    payload = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    head = _headers(
        ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", _identity(F.col("page_id"))),
        ("WARC-Date", F.col("time")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("digest")))),
        ("WARC-Refers-To", F.when(revisit, _identity(F.col("latest")))),
        ("WARC-Profile", F.when(revisit, F.lit(_PROFILE))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", (F.octet_length(http) + F.octet_length(payload)).cast("string")),
    )
    records = rows.select(F.concat(F.lit("WARC/1.1"), head, F.lit(RECORD_END), http, payload).alias("value"))
    writer = records.write.option("lineSep", RECORD_END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def url_key(url: str | None) -> str:
    """The URL in the order of captures: host reversed and in lower case, then path and query."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # not a URL
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def _fields(stream: BufferedReader) -> dict[str, str]:
    """Header lines up to the empty one, by name."""
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _page(identity: str | None) -> int | None:
    number = (identity or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


class _Joined(RawIOBase):
    """The bytes of an archive that Spark hands over in parts, without the separators between them."""

    def __init__(self, parts: Iterator[bytes]):
        self.parts, self.rest, self.taken = parts, memoryview(b""), 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.taken

    def readinto(self, buffer: memoryview) -> int:
        if not self.rest:
            part = next(self.parts, None)
            self.rest = memoryview(b"" if part is None else part + RECORD_END.encode())
        size = min(len(buffer), len(self.rest))
        buffer[:size], self.rest = self.rest[:size], self.rest[size:]
        self.taken += size
        return size


def read_records(parts: Iterator[bytes]) -> Iterator[tuple[int, dict[str, str], int, bytes]]:
    """Each record's place, headers, full payload length and the payload that it holds.

    ``parts`` are the archive's bytes, split at every ``RECORD_END``.
    """
    with BufferedReader(_Joined(parts)) as stream:
        while version := stream.readline():
            if version == b"\r\n":  # what a payload's own line break leaves at the end
                continue
            at = stream.tell() - len(version)
            if not version.startswith(b"WARC/"):
                raise ValueError(f"no record begins at byte {at} of the archive")
            fields = _fields(stream)
            length = int(fields["content-length"])
            block = stream.read(length)
            if len(block) < length or stream.read(len(RECORD_END)) != RECORD_END.encode():
                raise ValueError(f"the record at byte {at} of the archive is cut off")
            http, _, payload = block.partition(RECORD_END.encode())
            full = int(http.lower().rpartition(b"content-length:")[2])
            yield at, fields, full, payload


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives under ``path``, a run sorted by URL key, time and id for each archive.

    A response whose payload doesn't have its digest fails the job.
    """

    def run(batches):
        parts = (part for batch in batches for part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for name, own in groupby(parts, lambda part: part[0]):
            captures = []
            for at, fields, full, payload in read_records(content for _, content in own):
                digest = fields["warc-payload-digest"].removeprefix("sha1:")
                kind, url = fields["warc-type"], fields.get("warc-target-uri")
                if kind == "response" and b32encode(sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"the payload at byte {at} of {name} is damaged")
                page, original = _page(fields["warc-record-id"]), _page(fields.get("warc-refers-to"))
                captures.append((url_key(url), fields["warc-date"], page, url, kind, original, full, digest, name, at))
            captures.sort(key=_order)
            columns = zip(*captures) if captures else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema(
        [(field.split()[0], pa.int64() if field.split()[1] == "long" else pa.string()) for field in CAPTURE.split(",")]
    )
    # A gzip file is never split, so its parts arrive in order in one task.
    archives = spark.read.option("lineSep", RECORD_END).option("pathGlobFilter", "*.gz").text(path)
    archives = archives.select("_metadata.file_path", F.col("value").cast("binary"))
    return archives.mapInArrow(run, CAPTURE)


def _order(capture: tuple) -> tuple:
    """URL key, time and id; captures without id come first."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


class LoserTree:
    """Merges sorted runs: each inner node keeps the run that lost there, so a step replays one path."""

    def __init__(self, runs: list[list]):
        self.runs = [iter(run) for run in runs]
        self.heads = [next(run, None) for run in self.runs]
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._replay(run)

    def _before(self, a: int, b: int) -> bool:
        first, second = self.heads[a], self.heads[b]
        return first is not None and (second is None or (first, a) < (second, b))

    def _replay(self, run: int) -> None:
        """Plays the run's new head against the losers on its way to the top."""
        node = (run + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:  # the first to come waits for the other side
                self.losers[node] = run
                return
            if self._before(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator:
        while self.runs and (best := self.heads[winner := self.losers[0]]) is not None:
            yield best
            self.heads[winner] = next(self.runs[winner], None)
            self._replay(winner)


def merge_captures(captures: DataFrame) -> DataFrame:
    """All captures in order of URL key, time and id, with ``place`` rising in that order.

    The key ends in the page's id, so captures of one popular URL spread over
    as many ranges as they need.
    """
    schema = captures.schema

    def run(batches):
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not len(rows):
            return
        runs: dict[str, list] = {}
        columns = (rows.column(name).to_pylist() for name in ("url_key", "captured_at", "page_id", "archive"))
        for i, (key, time, page, archive) in enumerate(zip(*columns)):
            runs.setdefault(archive, []).append((*_order((key, time, page)), i))
        # Sorting checks the order of a run's parts, which may arrive in any; sorted ones cost one look.
        merged = [entry[-1] for entry in LoserTree([sorted(part) for part in runs.values()])]
        yield from rows.take(pa.array(merged, pa.int64())).combine_chunks().to_batches()

    ranges, usual = ceil(captures.count() / RANGE_CAPTURES), int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    more = [ranges] if ranges > usual else []
    ranged = captures.repartitionByRange(*more, "url_key", "captured_at", "page_id")
    return ranged.mapInArrow(run, schema).withColumn("place", F.monotonically_increasing_id())


def archive_pages(pages: DataFrame, path: str, **options) -> DataFrame:
    """Writes the pages to archives under ``path`` and returns the ordered history of their captures."""
    write_archives(pages, path, **options)
    return merge_captures(stored(read_captures(pages.sparkSession, path), "captures"))
