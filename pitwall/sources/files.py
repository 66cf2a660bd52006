"""Typed readers for the landing file formats.

Schemas are always declared, never inferred.  Parsing is permissive: a bad
value becomes NULL, a short CSV row is NULL-padded and a broken JSON line
becomes an all-NULL row, so one bad line never fails a load (validation
decides later what to keep).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

Schema = StructType | str


def scan_csv_header(spark: SparkSession, path: str, schema: Schema,
                    options: dict[str, str] | None = None) -> DataFrame:
    """A CSV file with a header row; columns bind by position, not by header name."""
    reader = spark.read.schema(schema).options(**(options or {}))
    return reader.option("header", "true").option("mode", "PERMISSIVE").csv(path)


def scan_csv_folder(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """A folder of headerless CSV files read as one table."""
    return spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE").csv(folder)


def scan_json_lines(spark: SparkSession, path: str, schema: Schema,
                    aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """JSON lines, one object per line, bound by (case-sensitive) field name.

    ``aliases`` maps a declared field to other spellings the producer has used;
    the first non-null spelling fills the declared field.
    """
    if not aliases:
        return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    by_name = {f.name: f for f in declared.fields}
    text = spark.read.text(path)
    parsed = text.select(F.from_json("value", declared).alias("row"),
                         *[F.from_json("value", StructType([StructField(a, by_name[name].dataType, True)]))
                           .alias(f"alias_{name}_{i}")
                           for name, spellings in aliases.items() for i, a in enumerate(spellings)])
    columns = []
    for f in declared.fields:
        col = F.col(f"row.{f.name}")
        for i, spelling in enumerate(aliases.get(f.name, [])):
            col = F.coalesce(col, F.col(f"alias_{f.name}_{i}.{spelling}"))
        columns.append(col.alias(f.name))
    return parsed.select(*columns)


def scan_json_multiline(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Whole-file JSON documents; a top-level array gives one row per element.

    A whole-file document cannot be split, so parallelism comes from the
    number of files.
    """
    return spark.read.schema(schema).option("multiLine", "true").option("mode", "PERMISSIVE").json(path)


def scan_json_multiline_folder(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """A folder of whole-file JSON documents read as one table."""
    return scan_json_multiline(spark, folder, schema)
