"""Write pages as WARC archives and read them back by boundary-chain verification.

Writing: one record per page.  Pages with the same payload are stored once; the
others become ``revisit`` records that refer to it.  Records are built with
DataFrame functions and written by Spark's text sink, whose line separator is the
blank line pair that ends a WARC record, so any file system Spark knows will do.

Reading: Spark splits large archives at the record magic.  Payloads may hold that
magic too, so every piece is only a candidate.  Each task works out, for its
candidates, where the chain of successors (header length + content length) leaves
its split.  Pointer jumping over those exits, from the start of each file, finds
the true first record of every split; whatever no chain reaches is payload.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import scratch_folder

RECORD_END = "\r\n\r\n"
MAGIC = "WARC/1."
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
PART = "path string, record long, part long, whole boolean, bytes binary"


def base32_digest(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a binary column (five hex digits make four letters)."""
    groups = [
        F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)
    ]
    return F.translate(
        F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    date: str = "2026-01-10T00:00:00Z",
) -> None:
    """Write one record per row under ``folder``.

    Of rows with equal payloads the one with the largest id is the response, the
    others revisit it.  Rows that tie on that id are all responses, as are rows
    without an id when none of their group has one.  A null payload is empty; a
    null url leaves the header out.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    # An id is kept as text in the record id; line breaks in a url would end its header.
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.regexp_replace(url_col, r"\s", "%20").alias("url"), html.alias("html"),
    ).withColumn("digest", base32_digest(F.col("html").cast("binary")))
    first = rows.groupBy("digest").agg(F.max("id").alias("first_id"))
    rows = rows.join(first, "digest")
    revisit = ~F.equal_null("id", "first_id")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    header = lambda key, value: F.concat(F.lit(f"\r\n{key}: "), value)
    http = F.concat(F.lit(HTTP_HEAD), F.octet_length("html").cast("string"), F.lit(RECORD_END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", name("id")),
        F.coalesce(header("WARC-Target-URI", F.col("url")), F.lit("")),
        header("WARC-Date", F.lit(date)),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            header("WARC-Refers-To", name("first_id")),
            header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        )).otherwise(""),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length("block").cast("string")),
        F.lit(RECORD_END),
        F.col("block"),
    )
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", RECORD_END).text(folder)


def _exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: its length in pieces, and where each candidate's chain leaves it."""
    splits: dict[tuple, list] = {}
    for batch in batches:
        for path, start, size, total in zip(*(c.to_pylist() for c in batch.columns)):
            splits.setdefault((path, start), []).append((size, total))
    for (path, start), pieces in splits.items():
        places, at = [], 0
        for size, total in pieces:
            places.append((at, total))
            at += size
        leaves: dict[int, int | None] = {}
        for place, total in reversed(places):
            to = None if total is None else place + total
            leaves[place] = leaves.get(to) if to is not None and to < at else to
        yield pa.RecordBatch.from_pydict({
            "path": [path], "start": [start], "length": [at],
            "places": pa.array([list(leaves)], pa.list_(pa.int64())),
            "exits": pa.array([list(leaves.values())], pa.list_(pa.int64())),
        })


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Archive text cut before every magic, in file order within each split."""
    return spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("value").cast("binary").alias("value"),
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
    )


def _entries(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All splits with their offsets, and (path, start, entry): offset, within its split, of the first true record.

    A place counts bytes from the start of a piece; the piece after a magic begins
    with the version digit.  The empty piece before the first magic of a file is
    the start of every chain.
    """
    head = F.substring_index(F.col("value").cast("string"), RECORD_END, 1)
    length = F.regexp_extract(head, r"(?i)\r\nContent-Length: *(\d{1,18})\s*(?:\r\n|$)", 1)
    size = F.octet_length("value") + F.lit(len(MAGIC))
    # Header, blank line, block, blank line pair and the next magic.
    total = F.octet_length(head) + F.try_to_number(F.nullif(length, F.lit("")), F.lit("9" * 18)).cast("long") + F.lit(
        2 * len(RECORD_END) + len(MAGIC)
    )
    total = F.when(F.octet_length("value") == 0, F.lit(len(MAGIC))).otherwise(total)
    splits = (
        _pieces(spark, folder)
        .select("path", "start", size.cast("long").alias("size"), total.cast("long").alias("total"))
        .mapInArrow(_exits, "path string, start long, length long, places array<long>, exits array<long>")
    )
    shared = scratch_folder(spark, "archive-splits")
    splits.write.parquet(shared)
    splits = spark.read.parquet(shared)
    # Splits follow one another, so their lengths add up to absolute offsets.
    splits = splits.withColumn("base", F.expr(
        "coalesce(sum(length) OVER (PARTITION BY path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    ))
    chain = splits.select(
        "path", "start", "base", F.explode(F.arrays_zip("places", "exits")).alias("c")
    ).select("path", "start", "base", (F.col("base") + F.col("c.places")).alias("place"),
             (F.col("base") + F.col("c.exits")).alias("next"))
    # Only places that some chain enters from another split, and file starts, can be first records.
    entered = chain.select("path", F.col("next").alias("place")).where("place IS NOT NULL").distinct()
    nodes = chain.join(entered, ["path", "place"], "left_semi").select("path", "place", "next", "start", "base")
    nodes = nodes.unionByName(chain.where("place = 0").select("path", "place", "next", "start", "base")).distinct()
    nodes = nodes.checkpoint()
    most = splits.groupBy("path").count().agg(F.max("count")).first()[0] or 1
    reached = nodes.where("place = 0").select("path", "place")
    jump = nodes.select("path", "place", "next")
    for _ in range((most - 1).bit_length()):
        onward = reached.join(jump, ["path", "place"]).select("path", F.col("next").alias("place"))
        reached = reached.union(onward.where("place IS NOT NULL")).distinct().checkpoint()
        ahead = jump.select("path", F.col("place").alias("next"), F.col("next").alias("after"))
        jump = jump.join(ahead, ["path", "next"]).select("path", "place", F.col("after").alias("next")).checkpoint()
    first = nodes.join(reached, ["path", "place"], "left_semi").groupBy("path", "start")
    return splits, first.agg(F.min(F.col("place") - F.col("base")).alias("entry"))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the pieces of each record; ``whole`` is false where other splits hold the rest.

    ``record`` is the record's offset in its file, or null for pieces before the
    first true record of a split.
    """
    names = ["path", "record", "part", "whole", "bytes"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
    split, at, until, begun, pieces = None, 0, None, None, []

    def closed() -> tuple:
        return split[0], begun, at, at == until, MAGIC.encode().join(pieces)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        rows = []
        for value, path, start, entry, base in zip(*(c.to_pylist() for c in batch.columns)):
            if (path, start) != split:
                if pieces:
                    rows.append(closed())
                split, at, until, begun, pieces = (path, start), base, None, None, []
            if at == until or until is None and entry is not None and at == base + entry:
                if pieces:
                    rows.append(closed())
                head = value.partition(b"\r\n\r\n")[0]
                length = next((int(line.partition(b":")[2]) for line in head.split(b"\r\n")
                               if line.lower().startswith(b"content-length:")), 0)
                begun, pieces = at, []
                until = at + len(MAGIC) + (len(head) + length + 2 * len(RECORD_END) if value else 0)
            pieces.append(value)
            at += len(value) + len(MAGIC)
        if rows:
            yield table(rows)
    if pieces:
        yield table([closed()])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record of the uncompressed archives under ``folder``.

    Returns ``record_type``, ``record_id``, ``uri``, ``refers_to``, ``digest``
    (null where a record lacks the header) and ``block``, the record's whole
    content.  An archive without records gives no rows.
    """
    splits, entries = _entries(spark, folder)
    # One row per input split, a list that Spark's driver holds anyway to plan the scan.
    known = splits.select("path", "start", "base").join(entries, ["path", "start"], "left").checkpoint()
    pieces = _pieces(spark, folder).join(F.broadcast(known), ["path", "start"])
    parts = pieces.select("value", "path", "start", "entry", "base").mapInArrow(_records, PART)
    records = parts.where("whole").select("bytes")
    if not known.where("entry IS NULL OR entry > 0").isEmpty():
        # Some records reach into other splits: put their parts together.
        order = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
        torn = parts.where("NOT whole").withColumn("record", F.max("record").over(order))
        joined = torn.groupBy("path", "record").agg(F.array_sort(F.collect_list(F.struct("part", "bytes"))).alias("p"))
        magic = F.lit(MAGIC).cast("binary")
        whole = F.aggregate("p", F.lit(b""), lambda done, p: F.when(F.octet_length(done) == 0, p["bytes"]).otherwise(
            F.concat(done, magic, p["bytes"])))
        records = records.union(joined.select(whole.alias("bytes")))
    text = F.col("bytes").cast("string")
    head = F.substring_index(text, RECORD_END, 1)
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?i)\r\n{name}: *([^\r\n]*)", 1), F.lit(""))
    length = field("Content-Length").cast("int")
    return records.where("octet_length(bytes) > 0").withColumn("head", head).select(
        field("WARC-Type").alias("record_type"), field("WARC-Record-ID").alias("record_id"),
        field("WARC-Target-URI").alias("uri"), field("WARC-Refers-To").alias("refers_to"),
        field("WARC-Payload-Digest").alias("digest"),
        F.substring("bytes", F.octet_length("head") + len(RECORD_END) + 1, length).alias("block"),
    )
