"""A table that holds the latest row of every key while updates stream in.

A batch's rows go to one of ``MERGE_EVERY`` update slots.  When all slots are
used, they are merged with the table into a new copy, and the slots are filled
anew.  Two copies take turns, so a reader or a repeated merge always finds the
previous one whole.  The folder thus never holds more than two copies and a few
batches, and most batches cost no more than their own size.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGE_EVERY = 16


class CurrentTable:
    """Upserts by ``key`` under ``path``; rows with a NULL key are left out."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self.columns = schema.names
        self.schema = T.StructType([*schema.fields, T.StructField("_batch", T.LongType())])

    def _read(self, folder: str) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}").select(*self.schema.names)
        except AnalysisException:  # nothing has been written yet
            return self.spark.createDataFrame([], self.schema)

    def _merged(self, turn: int, first: int) -> DataFrame:
        """The copy made at the end of the turn before, with the updates from batch ``first`` on."""
        updates = self._read("updates").where((F.col("_batch") >= first) & F.col(self.key).isNotNull())
        latest = updates.groupBy(self.key).agg(F.max_by(F.struct(*updates.columns), "_batch").alias("_row")).select("_row.*")
        if turn == 0:
            return latest
        table = self._read(f"copy={(turn - 1) % 2}")
        return table.join(latest.select(self.key), self.key, "left_anti").select(*table.columns).unionByName(latest)

    def update(self, batch: DataFrame, number: int) -> None:
        """Take in one batch; a batch repeated after a failure replaces its own rows."""
        turn, slot = divmod(number, MERGE_EVERY)
        # A row without a key marks the batch, which may hold no rows.
        mark = batch.sparkSession.range(1).select(F.lit(number).cast("long").alias("_batch"))
        rows = batch.withColumn("_batch", F.lit(number).cast("long")).unionByName(mark, allowMissingColumns=True)
        rows.write.mode("overwrite").parquet(f"{self.path}/updates/slot={slot}")
        if slot == MERGE_EVERY - 1:
            self._merged(turn, turn * MERGE_EVERY).write.mode("overwrite").parquet(f"{self.path}/copy={turn % 2}")

    def read(self) -> DataFrame:
        """The latest row of every key."""
        newest = self._read("updates").agg(F.max("_batch")).first()[0]
        turn = 0 if newest is None else (newest + 1) // MERGE_EVERY
        return self._merged(turn, turn * MERGE_EVERY).select(*self.columns)
