"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written to
the session's shared folder and read again as the next stage's documents.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontaminate, jobs, packing, quality, simhash
from shoplens.session import scratch_folder

KEEP_FROM = 0.3  # quality score of the weakest document that stays


def _keyed(docs: DataFrame) -> DataFrame:
    """``_row`` (all columns as they are), ``text`` and a ``_key`` made of id and text, as texts may share an id.

    A document without an id goes by a negative number made from its text.
    """
    own = -F.abs(F.xxhash64("text") % (1 << 62)) - 1
    number = F.coalesce(F.col("doc_id").cast("long"), own)
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return docs.select(F.struct("*").alias("_row"), "text", F.struct(number.alias("number"), digest.alias("digest")).alias("_key"))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; null texts are judged as empty ones."""
    rows = docs.select(F.struct("*").alias("_row"), "text")
    scored = quality.score_quality(rows, jobs.quality_model(spark, docs, data_dir))
    return scored.where(F.col("score") >= KEEP_FROM).select("_row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    All texts without words, null ones included, are copies of each other.
    """
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, id_col="_key", words=4, bits=4)
    first = groups.where(F.col("_key") == F.col("component_id")).select("_key").distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; null and empty texts hold none."""
    keyed = _keyed(docs)
    found = decontaminate.find_overlaps(keyed, jobs.read(spark, data_dir, "benchmark"), id_col="_key")
    return keyed.join(found.select("_key").distinct(), "_key", "left_anti").select("_row.*")


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of at most 4096 tokens; an empty text is its end id."""
    return packing.pack(packing.token_pieces(docs, jobs.vocabulary_file("word_bpe_49k.json"), jobs.END_ID))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of one folder."""
    docs = jobs.read(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = scratch_folder(spark, "pipeline")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
