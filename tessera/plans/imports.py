"""Loading files whose columns and types nobody has declared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts keep their blanks, and quotes inside them are doubled.
CSV_OPTIONS = {"header": True, "nullValue": "?", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def type_name(kind: T.DataType) -> str:
    """A plain name for what a column holds: whole, fraction, time, boolean or text."""
    if isinstance(kind, T.IntegralType) or (isinstance(kind, T.DecimalType) and kind.scale == 0):
        return "whole"
    if isinstance(kind, T.NumericType):
        return "fraction"
    if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "time"
    return "boolean" if isinstance(kind, T.BooleanType) else "text"


def profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """What each column of CSV files holds: ``position, name, type, filled, missing, mean``.

    The types are found from all rows. ``?`` stands for a missing value; texts may contain line breaks."""
    rows = spark.read.options(**CSV_OPTIONS, inferSchema=True, multiLine=True).csv(path)
    fields = [(f.name, type_name(f.dataType), F.col(f"`{f.name}`")) for f in rows.schema]
    mean = lambda kind, c: F.avg(c.cast("double")) if kind in ("whole", "fraction") else F.lit(None).cast("double")
    one = lambda i, name, kind, c: F.struct(F.lit(i).alias("position"), F.lit(name).alias("name"), F.lit(kind).alias("type"), F.count(c).alias("filled"),
                                            (F.count("*") - F.count(c)).alias("missing"), mean(kind, c).alias("mean"))
    return rows.agg(F.array(*[one(i, *field) for i, field in enumerate(fields, 1)]).alias("columns")).select(F.inline("columns"))


def _field(rows: DataFrame, path: str, kind: str) -> Column:
    """A nested field as ``kind``, or null if no document has it."""
    schema = rows.schema
    for name in path.split("."):
        if not isinstance(schema, T.StructType) or name not in schema.names:
            return F.lit(None).cast(kind)
        schema = schema[name].dataType
    return F.col(path).cast(kind)


def flatten_orders(spark: SparkSession, path: str) -> DataFrame:
    """One typed row per line of each order in nested JSON documents, and one for an order without lines.

    A document has the object ``order`` (key, customer, priority) and the list ``lines`` (part, quantity,
    price). The schema is found from all documents; fields that are missing everywhere are null."""
    documents = spark.read.json(path)
    lines = F.explode_outer("lines") if "lines" in documents.columns else F.lit(None)
    rows = documents.withColumn("line", lines)
    fields = {"order_key": ("order.key", "long"), "customer": ("order.customer", "long"), "priority": ("order.priority", "string"),
              "part": ("line.part", "long"), "quantity": ("line.quantity", "double"), "price": ("line.price", "double")}
    return rows.select(*[_field(rows, *field).alias(name) for name, field in fields.items()])
