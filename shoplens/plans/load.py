"""Loading a shop's CSV exports into the typed raw tables that all other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.quality import raw_quality_profile
from shoplens.sources.raw import RAW_TABLES, read_raw, read_raw_tables, table_path, write_table


def load_csv_exports(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load ``<csv_dir>/<table>.csv`` for all five raw tables and report what was loaded.

    The typed tables are written to ``out_dir`` as Parquet, where every job of
    ``shoplens.plans.tables`` can read them.  The report has one row per table
    and column: loaded rows, missing values and distinct other values.
    """
    exports = {name: read_raw(spark, csv_dir, name, "csv") for name in RAW_TABLES}
    for name, df in exports.items():
        write_table(df, table_path(out_dir, name))
    return raw_quality_profile(read_raw_tables(spark, out_dir)).select(
        "table_name", "column_name", "n_rows", F.col("n_null").alias("n_missing"), "n_distinct"
    )
