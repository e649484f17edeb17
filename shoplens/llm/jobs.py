"""Training-data jobs over the tables of one folder, one function per published table.

Each takes (spark, data_dir), reads whole tables and returns a DataFrame.  Vocabulary
files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    decontaminate, fingerprints, licenses, packing, quality, search, secret_scan, sharding, simhash, token_counts, token_files, warc,
)
from shoplens.llm.tokens import MAX_KNOWN
from shoplens.session import scratch_folder

END_ID = 1


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of documents whose counts differ by one at most."""
    placed = sharding.assign_shards(read(spark, data_dir, "documents"), shards=16)
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and describe each record."""
    folder = scratch_folder(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder)
    number = lambda c: F.nullif(F.regexp_extract(c, r"<urn:page:(-?\d*)>", 1), F.lit("")).cast("long")
    head = F.substring_index(F.col("block").cast("string"), warc.RECORD_END, 1)
    size = F.regexp_extract(head, r"Content-Length: (\d+)", 1).cast("int")
    start = F.octet_length(head) + len(warc.RECORD_END) + 1
    kept = F.col("record_type") == "response"
    return records.select(
        number(F.col("record_id")).alias("page_id"),
        size.cast("long").alias("payload_bytes"),
        F.when(kept, warc.base32_digest(F.substring(F.col("block"), start, size)))
        .otherwise(F.substring_index("digest", ":", -1)).alias("payload_digest"),
        "record_type",
        number(F.col("refers_to")).alias("refers_to"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), words=4, bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token files and read them back."""
    folder = scratch_folder(spark, "token-files")
    token_files.write_token_files(read(spark, data_dir, "documents"), folder, vocabulary_file("word_bpe_49k.json"), END_ID)
    rows = token_files.read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_starts(rows, folder).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontaminate.find_overlaps(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens."""
    docs = read(spark, data_dir, "documents")
    pieces = packing.token_pieces(docs, vocabulary_file("word_bpe_49k.json"), END_ID, known_words=MAX_KNOWN)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and how much of it fits into 512 tokens."""
    counts = token_counts.token_counts(read(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.json"), budget=512)
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def held_out(id_col: str = "doc_id") -> Column:
    """Every fifth document by the checksum of its id is never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.Trees:
    return quality.train(docs, read(spark, data_dir, "labels"), "quality", ~held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of copies whose second half was replaced."""
    return fingerprints.splice_check(read(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: numbers by kind, their places, and a digest of those of the basic kinds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs, scratch_folder(spark, "secret-ledger"))
    basic = F.array(F.lit("assign"), F.lit("access"), F.lit("hex"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"), number("hex").alias("n_hex"),
        F.sha2(places(F.filter("secrets", lambda s: F.array_contains(basic, s["kind"]))).cast("binary"), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )
