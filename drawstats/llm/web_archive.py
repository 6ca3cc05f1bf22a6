"""Web archives in the WARC format, written and read by Spark tasks in parallel.

Writing: one record a page.  Of pages with the same payload the one with the
smallest id is a ``response``; the others are ``revisit`` records that refer to
it and carry no payload.

Reading: an archive is cut into byte ranges that tasks read side by side.  A
range shows where the record mark occurs, but the mark may also stand inside a
payload.  So every task emits, for each mark, where a record starting there would
end.  A mark is a record only if it is reached from the start of the file by
following these links.  Nearly all links lead to the very next mark; only the
others (the *leaps*) are chained, by pointer jumping, in a number of rounds
that grows with the logarithm of their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawstats.llm.common import read_columns, stored
from drawstats.session import run_folder, ship_package

MARK = "WARC/1.1\r\n"
GAP = "\r\n\r\n"  # ends a header block, and a record
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + GAP
PAGE_URN = "urn:page:"


def base32_of_hex(digits: Column) -> Column:
    """Upper-case base32 of a hex string whose length is a multiple of five digits of 20 bits."""
    parts = F.transform(F.sequence(F.lit(0), (F.length(digits) / 5).cast("int") - 1),
                        lambda i: F.lpad(F.conv(F.substr(digits, i * 5 + 1, F.lit(5)), 16, 32), 4, "0"))
    return F.translate(F.array_join(parts, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in base32, as archives state it."""
    return base32_of_hex(F.sha1(payload))


def write_archive(pages: DataFrame, folder: str, captured_at: str = "2026-01-01T00:00:00Z") -> None:
    """Write ``page_id``, ``url`` and ``html`` as WARC files, one a task, below a new folder.

    A null html is an empty payload, a null url leaves the address out, and line
    breaks in an address are percent-encoded.  ``page_id`` must not repeat.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("payload"), payload_digest(payload).alias("digest"),
                         F.octet_length(payload).alias("size"))
    # Only payloads that occur more than once matter here, usually few.
    first = stored(keyed.groupBy("digest", "size").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "web_archive_repeats")
    revisit = F.col("first_id") != F.col("page_id")
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("payload")))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{PAGE_URN}"), "page_id", F.lit(">")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("X-Payload-Length: "), "size"),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{PAGE_URN}"), "first_id", F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    record = F.concat(F.lit(MARK), fields, F.lit(GAP), block)
    keyed.join(first, ["digest", "size"], "left").select(record.alias("value")).write.option("lineSep", GAP).text(folder)


_PIECE = pa.schema([("file", pa.string()), ("range_start", pa.int64()), ("at", pa.int64()), ("size", pa.int64()),
                    ("record_size", pa.int64()), ("head_size", pa.int32()), ("content", pa.binary())])
_PIECE_DDL = ("file string, range_start bigint, at bigint, size bigint, record_size bigint, head_size int, "
              "content binary")


def _sizes(piece: bytes) -> tuple[int, int]:
    """Sizes of the record that a piece after a mark would start (-1: none), and of its header block."""
    head, gap, _ = piece.partition(GAP.encode())
    for line in head.split(b"\r\n") if gap else ():
        name, _, value = line.partition(b":")
        if name.strip().lower() == b"content-length" and value.strip().isdigit():
            return len(MARK) + len(head) + 2 * len(GAP) + int(value), len(head) + len(GAP)
    return -1, 0


def _pieces(with_content: bool):
    """A reader of text pieces that notes where each stands in its byte range."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, at = None, 0
        for batch in batches:
            rows = []
            for value, file, start in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, start) != place:
                    place, at = (file, start), 0
                size = len(value) + len(MARK)
                rows.append((file, start, at, size, *_sizes(value), value if with_content else None))
                at += size
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECE)], schema=_PIECE)
    return read


def _false_marks(marks: DataFrame) -> DataFrame:
    """``file``, ``start`` and ``owner`` of pieces that are not whole records of their own.

    ``marks`` holds ``file``, ``start``, ``next`` (where the next mark stands) and
    ``goal`` (where the record would end, null if it cannot be one).  ``owner`` is
    the start of the record that a piece belongs to, null behind a damaged record.
    """
    place = Window.partitionBy("file").orderBy("start")
    leaps = stored(marks.where("goal IS NULL OR goal <> next").select("file", "start", "goal"), "web_archive_leaps")
    files = leaps.select("file").distinct()
    near = marks.join(files, "file", "left_semi")
    # The leap that a reader arriving at `goal` comes to next, if a mark stands there.
    ahead = place.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    next_leap = (near.join(leaps.select("file", "start", F.lit(True).alias("leap")), ["file", "start"], "left")
                 .select("file", F.col("start").alias("goal"),
                         F.first(F.when(F.col("leap"), F.col("start")), ignorenulls=True).over(ahead).alias("to")))
    jumps = stored(leaps.join(next_leap, ["file", "goal"], "left").select("file", F.col("start").alias("from"), "to"),
                   "web_archive_jumps")
    reached = stored(leaps.groupBy("file").agg(F.min("start").alias("from")), "web_archive_reached")
    while jumps.where("to IS NOT NULL").limit(1).count():
        ahead_of = jumps.where("to IS NOT NULL")
        reached = stored(reached.unionByName(reached.join(ahead_of, ["file", "from"]).select(
            "file", F.col("to").alias("from"))).distinct(), "web_archive_reached")
        jumps = stored(ahead_of.join(jumps.select("file", F.col("from").alias("to"), F.col("to").alias("beyond")),
                                     ["file", "to"], "left").select("file", "from", F.col("beyond").alias("to")),
                       "web_archive_jumps")
    true_leaps = leaps.join(reached.withColumnRenamed("from", "start"), ["file", "start"], "left_semi")
    ends = near.groupBy("file").agg(F.max("next").alias("end"))
    known = near.select("file", F.col("start").alias("goal"), F.lit(True).alias("whole")).unionByName(
        ends.select("file", F.col("end").alias("goal"), F.lit(True).alias("whole")))
    owners = true_leaps.join(known, ["file", "goal"], "left").select("file", "start", F.struct(
        F.col("start").alias("owner"), F.when(F.col("whole"), F.col("goal")).alias("until")).alias("leap"))
    last = F.last("leap", ignorenulls=True).over(place)
    return (near.join(owners, ["file", "start"], "left").select("file", "start", last.alias("leap"))
            .where("leap IS NOT NULL AND (leap.until IS NULL OR start < leap.until)")
            .select("file", "start", F.when(F.col("leap.until").isNotNull(), F.col("leap.owner")).alias("owner")))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files in a folder: ``file``, ``start``, ``header`` and ``block``.

    ``start`` is the record's first byte, ``header`` its named fields, ``block``
    its content.  What follows a damaged record in its file is left out, as no
    link leads there; an empty folder of archives gives no rows.
    """
    ship_package(spark)
    pieces = (spark.read.option("lineSep", MARK).text(folder)
              .select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.file_block_start").alias("range_start")))
    light = stored(pieces.mapInArrow(_pieces(False), _PIECE_DDL).drop("head_size", "content"), "web_archive_marks")
    # Where each range's first piece stands: the sizes of all ranges before it.
    earlier = Window.partitionBy("file").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = stored(light.groupBy("file", "range_start").agg(F.sum("size").alias("total"))
                    .select("file", "range_start", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base")),
                    "web_archive_ranges")
    # A piece follows its mark, so its record starts one mark earlier; the piece before the first mark is no record.
    start = (F.col("base") + F.col("at") - len(MARK)).alias("start")
    marks = (light.join(ranges, ["file", "range_start"]).select("file", start, "size", "record_size")
             .where("start >= 0").withColumn("next", F.col("start") + F.col("size")))
    odd = stored(_false_marks(marks.select("file", "start", "next", F.when(
        F.col("record_size") >= 0, F.col("start") + F.col("record_size")).alias("goal"))), "web_archive_false_marks")

    full = (pieces.mapInArrow(_pieces(True), _PIECE_DDL).join(ranges, ["file", "range_start"])
            .select("file", start, "head_size", "content").where("start >= 0")
            .join(odd.withColumn("odd", F.lit(True)), ["file", "start"], "left"))
    records = full.where("odd IS NULL").select("file", "start", "head_size", "content")
    if odd.where("owner IS NOT NULL").limit(1).count():
        # Records whose payload holds marks are put together from their pieces.
        part = F.struct("start", "head_size", F.col("content").cast("string").alias("content"))
        joined = (full.where("owner IS NOT NULL").groupBy("file", "owner")
                  .agg(F.array_sort(F.collect_list(part)).alias("parts")))
        records = records.unionByName(joined.select(
            "file", F.col("owner").alias("start"), F.get("parts", F.lit(0))["head_size"].alias("head_size"),
            F.array_join("parts.content", MARK).cast("binary").alias("content")))
    return records.select("file", "start",
                          F.expr(f"substring(content, 1, head_size - {len(GAP)})").cast("string").alias("header"),
                          F.expr(f"substring(content, head_size + 1, length(content) - head_size - {len(GAP)})").alias("block"))


def header_field(name: str) -> Column:
    """The value of a named field of ``header``, null if it is absent."""
    return F.nullif(F.regexp_extract("header", rf"(?im)^{name}:[ \t]*(.*?)\r?$", 1), F.lit(""))


def archived_pages(records: DataFrame) -> DataFrame:
    """Page records of an archive with the length and digest of their full payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` (the page whose record holds the payload of a revisit).  Lengths
    and digests of responses are taken from the payload that was read.
    """
    page = lambda field: F.regexp_extract(field, rf"<{PAGE_URN}(-?\d+)>", 1)
    payload = F.expr(f"substring(block, {len(HTTP_HEAD) + 1}, length(block))")
    revisit = header_field("WARC-Type") == "revisit"
    return records.select(
        page(header_field("WARC-Record-ID")).cast("long").alias("page_id"),
        F.when(revisit, header_field("X-Payload-Length").cast("long")).otherwise(F.octet_length(payload)).alias("payload_bytes"),
        F.when(revisit, F.substring_index(header_field("WARC-Payload-Digest"), ":", -1))
        .otherwise(payload_digest(payload)).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        page(header_field("WARC-Refers-To")).try_cast("long").alias("refers_to"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as a web archive and list its records as read back."""
    folder = run_folder(spark, "web_archive")
    write_archive(read_columns(spark, data_dir, "pages", "page_id", "url", "html"), folder)
    return archived_pages(read_archive(spark, folder))
