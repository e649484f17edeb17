"""Find credentials in every version of a set of files, scanning each content once.

A ledger in a shared folder remembers which contents (blobs, named by their SHA-256)
were scanned with which versions of which rules, and what was found.  A run looks up
its blobs there, scans only the missing pairs of blob and rule, adds them to the
ledger, and joins the findings back to all rows that hold the blob.  So a copied,
moved or unchanged file costs nothing, and a changed rule is applied alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A pattern whose last group (or whole match) must have ``least`` characters.

    Raise ``version`` with every change, or contents already scanned keep their old
    findings.  Each match holds one of ``hints`` in lower case; texts without them are
    passed over.
    """

    name: str
    version: int
    pattern: str
    least: int = 0
    hints: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


# In the order in which findings that start together are listed.
RULES = (
    Rule("assign", 1, r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         12, ("passw", "secret", "token", "api")),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 18, ("akia",)),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*", 0, ("-----begin ",)),
    Rule("web_token", 1, r"\beyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}", 0, ("eyj",)),
    Rule("code_host", 1, r"\bgh[oprsu]_[A-Za-z0-9]{36,}", 0, ("gho_", "ghp_", "ghr_", "ghs_", "ghu_")),
    Rule("chat_bot", 1, r"\bxox[abeoprs]-[A-Za-z0-9-]{20,}", 0, ("xox",)),
    Rule("url_login", 1, r"://[^\s/:@]*:([^\s/@]+)@", 6, ("://",)),
)
SPREAD = 32  # tasks that share the rows of one content when findings are joined back
LEDGER = "blob string, rules array<string>, spans array<struct<rule: string, start: int, end: int>>"


def find_spans(text: str, rules: Sequence[Rule]) -> list[dict]:
    """Leftmost matches of each rule that do not overlap, without those that are too short."""
    small, found = text.lower(), []
    for rule in rules:
        if rule.hints and not any(hint in small for hint in rule.hints):
            continue
        pattern = re.compile(rule.pattern)
        found += [
            {"rule": rule.key, "start": m.start(), "end": m.end()}
            for m in pattern.finditer(text) if len(m.group(pattern.groups)) >= rule.least
        ]
    return found


def open_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """What earlier runs scanned; a new folder becomes an empty ledger."""
    spark.createDataFrame([], LEDGER).coalesce(1).write.mode("append").parquet(folder)
    return spark.read.schema(LEDGER).parquet(folder)


def scan_unseen(versions: DataFrame, folder: str, rules: Sequence[Rule] = RULES) -> None:
    """Scan the ``blob`` and ``text`` pairs that the ledger lacks, and add them to it.

    Equal contents are merged in each task before they are shuffled.
    """
    rules = tuple(rules)
    seen = open_ledger(versions.sparkSession, folder).groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen")
    )
    wanted = F.array(*[F.lit(rule.key) for rule in rules])
    unseen = (
        versions.groupBy("blob").agg(F.any_value("text").alias("text")).join(seen, "blob", "left")
        .select("blob", "text", F.when(F.col("seen").isNull(), wanted)
                .otherwise(F.array_except(wanted, "seen")).alias("rules"))
        .where(F.size("rules") > 0)
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [
                find_spans(text.as_py(), [rule for rule in rules if rule.key in missing.as_py()])
                for text, missing in zip(batch["text"], batch["rules"])
            ]
            yield pa.RecordBatch.from_arrays([batch["blob"], batch["rules"], pa.array(spans, kind)], ["blob", "rules", "spans"])

    unseen.mapInArrow(scan, LEDGER).write.mode("append").parquet(folder)


def scan_secrets(
    versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Add ``secrets`` to every row: ``kind``, ``start`` and ``end`` of each finding.

    ``versions`` holds one row per version of a file, such as a path with its text at a
    commit; ``ledger`` is a folder that all executors share, kept from run to run.
    Places count characters from 0, the end exclusive; findings are in order of their
    start, then of their rule.  A null text counts as empty and has none.  Repeated rows
    stay, each with its findings; an existing column ``secrets`` is replaced.
    """
    rules = tuple(rules)
    text = F.coalesce(F.col(text_col), F.lit(""))
    blob = F.sha2(text.cast("binary"), 256)
    scan_unseen(versions.select(blob.alias("blob"), text.alias("text")), ledger, rules)
    order = F.array(*[F.lit(rule.key) for rule in rules])
    found = (
        open_ledger(versions.sparkSession, ledger).where(F.size("spans") > 0)
        .select("blob", F.filter("spans", lambda s: F.array_contains(order, s["rule"])).alias("spans"))
        .groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))
    )
    ranked = F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["rule"]).alias("rank"), s["end"].alias("end"), s["rule"].alias("rule")
    )))
    found = found.select(F.col("blob").alias("_blob"), F.transform(ranked, lambda s: F.struct(
        F.substring_index(s["rule"], "@", 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")
    )).alias("_secrets"))
    none = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    # One content may hold a third of all rows: these are dealt by the task they come from, too.
    found = found.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return (
        versions.withColumns({"_blob": blob, "_part": F.spark_partition_id() % SPREAD}).join(found, ["_blob", "_part"], "left")
        .withColumn("secrets", F.coalesce("_secrets", none)).drop("_blob", "_part", "_secrets")
    )
