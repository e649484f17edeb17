"""Raw export tables: declared schemas, reading, column checks and writing.

The five raw exports land as they are produced by the shop: timestamps and
payment amounts are text, keys are strings.  Readers declare the schema they
rely on, fail early when a key column is missing, add absent optional columns
as typed NULLs and leave all cleaning to ``shoplens.functions.cleaning``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": T.StructType([
        T.StructField("order_id", S), T.StructField("customer_id", S), T.StructField("order_status", S),
        T.StructField("order_purchase_timestamp", S), T.StructField("order_approved_at", S),
        T.StructField("order_delivered_timestamp", S), T.StructField("order_estimated_delivery_date", S),
    ]),
    "order_lines": T.StructType([
        T.StructField("order_id", S), T.StructField("order_item_id", I), T.StructField("product_id", S),
        T.StructField("seller_id", S), T.StructField("price", D), T.StructField("shipping_charges", D),
    ]),
    "order_payments": T.StructType([
        T.StructField("order_id", S), T.StructField("payment_sequential", I), T.StructField("payment_type", S),
        T.StructField("payment_installments", I), T.StructField("payment_value", S),
    ]),
    "catalog_products": T.StructType([
        T.StructField("product_id", S), T.StructField("product_category_name", S),
        T.StructField("product_weight_g", D), T.StructField("product_length_cm", D),
        T.StructField("product_height_cm", D), T.StructField("product_width_cm", D),
    ]),
    "shop_customers": T.StructType([
        T.StructField("customer_id", S), T.StructField("customer_zip_code_prefix", S),
        T.StructField("customer_city", S), T.StructField("customer_state", S),
    ]),
}

# Columns without which a table cannot be used at all (its keys).
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "order_lines": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "catalog_products": ("product_id",),
    "shop_customers": ("customer_id",),
}

# The key of each raw table: the columns that identify one logical row.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "order_lines": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "catalog_products": ("product_id",),
    "shop_customers": ("customer_id",),
}

RAW_TABLES = tuple(RAW_SCHEMAS)


class MissingColumnsError(ValueError):
    """A table lacks columns that an operator needs."""


def require_columns(df: DataFrame, columns, what: str = "table") -> DataFrame:
    """Fail with the missing and the available columns; a no-op otherwise."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks columns {missing}; it has {sorted(df.columns)}")
    return df


def normalize_column_name(name: str) -> str:
    """Strip, turn spaces and '-' into '_', collapse one level of '__', lower-case.

    camelCase is not split: 'OrderId' becomes 'orderid'.
    """
    return name.strip().replace(" ", "_").replace("-", "_").replace("__", "_").lower()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with ``normalize_column_name`` (a projection, no job)."""
    return df.toDF(*[normalize_column_name(c) for c in df.columns])


# Values given to optional columns that an export lacks.
DEFAULT_VALUES = {
    "product_category_name": "Otros",
    "dominant_category": "Otros",
    "customer_state": "NA",
    "order_status": "delivered",
}

# Fields of a CSV export that stand for a missing value; case matters.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def with_default_columns(df: DataFrame, defaults: dict, types: dict | None = None) -> DataFrame:
    """Add each absent column of ``defaults`` as a typed constant (NULL allowed).

    Present columns are left as they are.  ``types`` gives the Spark type of
    a column (default: string for text values, double for numbers and NULL).
    """
    types = types or {}
    add = {}
    for name, value in defaults.items():
        if name in df.columns:
            continue
        kind = types.get(name) or ("string" if isinstance(value, str) else "double")
        add[name] = F.lit(value).cast(kind)
    return df.withColumns(add) if add else df


def conform(df: DataFrame, schema: T.StructType, required=(), what: str = "table") -> DataFrame:
    """Select ``schema``'s columns in order, cast to the declared types.

    Columns in ``required`` must exist; other absent columns become typed
    NULLs.  Extra columns are dropped.  Casts use ``try_cast`` so a value of
    the wrong type becomes NULL instead of failing the job.
    """
    require_columns(df, required, what)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name)
            # A column that fits stays as it is: renamed to itself, it would keep Spark from
            # seeing that two branches of a query deal out the same rows.
            if df.schema[field.name].dataType != field.dataType:
                c = c.try_cast(field.dataType).alias(field.name)
            cols.append(c)
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_csv_table(spark: SparkSession, path: str, name: str, missing=MISSING_TOKENS) -> DataFrame:
    """Read the CSV export of raw table ``name``: headed UTF-8, one file or a folder of part files.

    Header names are normalised, so ``Order ID`` is ``order_id``.  A field that
    is exactly one of ``missing`` is NULL; other text stays as it is, with its
    quotes, commas, line breaks and outer spaces, and codes keep their leading
    zeros.  Fails without the key columns; other absent columns get their value
    of ``DEFAULT_VALUES``, or NULL.

    A quoted line break can't be told from a row's end in the middle of a file,
    so each file is read by one task: large exports need several part files.
    """
    df = normalize_columns(spark.read.csv(path, header=True, quote='"', escape='"', multiLine=True))
    require_columns(df, REQUIRED_COLUMNS[name], name)
    known = df.select(*[F.when(~F.col(c).isin(*missing), F.col(c)).alias(c) for c in df.columns])
    defaults = {c: v for c, v in DEFAULT_VALUES.items() if c in RAW_SCHEMAS[name].names}
    return conform(with_default_columns(known, defaults), RAW_SCHEMAS[name], REQUIRED_COLUMNS[name], what=name)


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema.

    Parquet is read with the file's own schema (footer only), checked for the
    key columns and conformed; for CSV see ``read_csv_table``.
    """
    if fmt == "parquet":
        df = spark.read.parquet(table_path(data_dir, name))
    elif fmt == "csv":
        return read_csv_table(spark, f"{data_dir.rstrip('/')}/{name}.csv", name)
    else:
        raise ValueError(f"unknown format {fmt}")
    return conform(df, RAW_SCHEMAS[name], REQUIRED_COLUMNS[name], what=name)


@dataclass(frozen=True)
class RawTables:
    """The five raw exports of one snapshot."""

    orders: DataFrame
    lines: DataFrame
    payments: DataFrame
    products: DataFrame
    customers: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "shop_orders": self.orders, "order_lines": self.lines, "order_payments": self.payments,
            "catalog_products": self.products, "shop_customers": self.customers,
        }


def read_raw_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> RawTables:
    """Lazily read all five raw tables of ``data_dir``."""
    return RawTables(
        orders=read_raw(spark, data_dir, "shop_orders", fmt),
        lines=read_raw(spark, data_dir, "order_lines", fmt),
        payments=read_raw(spark, data_dir, "order_payments", fmt),
        products=read_raw(spark, data_dir, "catalog_products", fmt),
        customers=read_raw(spark, data_dir, "shop_customers", fmt),
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Overwrite ``path`` with ``df`` (Parquet by default, or headed UTF-8 CSV)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        # Spark's CSV writer trims outer white space unless told not to; values
        # such as ' delivered ' must be written as stored.
        (writer.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unknown format {fmt}")
