"""Table writes on plain Parquet catalog tables.

* :func:`overwrite_table` - full load, replacing the table;
* :func:`create_partitioned_table` - first load of a partitioned table;
* :func:`replace_partitions` - replace the listed partitions, emptying those without rows;
* :func:`overwrite_partitions` - replace only the partitions present in the
  frame (dynamic partition overwrite, set as a session setting because the
  per-write option is ignored by ``insertInto``);
* :func:`upsert_rows` - replace rows with matching keys and insert the rest,
  rewriting only the touched partitions;
* :func:`upsert_columns` - on a match update only some columns and stamp
  ``updated_date``; on insert stamp ``created_date``.

A Parquet overwrite is not atomic across partitions and assumes one writer per
table; the upserts are idempotent, so a step interrupted mid-write is repaired
by running it again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import session_conf


class DuplicateKeyError(ValueError):
    """The frame to merge holds two rows for one key."""


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Full load: replace the table's contents (an existing table keeps its schema)."""
    with session_conf(df.sparkSession):
        if table_exists(df.sparkSession, table):
            cast_to_table(df, table).write.mode("overwrite").insertInto(table)
            return
        df.write.mode("overwrite").format("parquet").saveAsTable(table)


def create_partitioned_table(df: DataFrame, table: str, partition_by: Sequence[str]) -> bool:
    """Create a partitioned table from ``df`` if it does not exist; True if created."""
    if table_exists(df.sparkSession, table):
        return False
    with session_conf(df.sparkSession):
        df.write.format("parquet").partitionBy(*partition_by).saveAsTable(table)
    return True


def write_declared_schema(spark: SparkSession, table: str, ddl: str, partition_by: Sequence[str] = ()) -> None:
    """Create an empty typed table if absent; later writes are cast to its types.

    If the table's folder already holds files of an earlier process, the table
    is registered over them with all their partitions.
    """
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    create = f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet{part}"
    try:
        spark.sql(create)
    except SparkRuntimeException as exc:
        if exc.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        database, name = table.split(".")
        spark.sql(f"{create} LOCATION '{spark.catalog.getDatabase(database).locationUri}/{name}'")
        if partition_by:
            spark.catalog.recoverPartitions(table)


def empty_table(spark: SparkSession, table: str) -> None:
    """Overwrite the whole table with no rows, every partition included."""
    none = spark.createDataFrame([], spark.table(table).schema)
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
        none.write.mode("overwrite").insertInto(table)


def empty_partitions(spark: SparkSession, table: str, column: str, values: Sequence) -> None:
    """Overwrite the listed partitions of a table partitioned by ``column`` with no rows.

    An insert cannot name the NULL partition, so that one is dropped from the table.
    """
    rest = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(table).schema if f.name != column)
    for v in values:
        if v is None:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column} = NULL)")
            continue
        literal = f"'{v}'" if isinstance(v, str) else str(v)
        spark.sql(f"INSERT OVERWRITE {table} PARTITION ({column} = {literal}) SELECT {rest} WHERE false")


def replace_partitions(df: DataFrame, table: str, column: str, values: Sequence) -> None:
    """Make ``df`` the whole contents of the listed partitions; those it has no rows for end empty."""
    df = df.persist()
    try:
        present = {r[0] for r in df.select(column).distinct().collect()}
        overwrite_partitions(df, table, [column])
        empty_partitions(df.sparkSession, table, column, [v for v in values if v not in present])
    finally:
        df.unpersist()


def cast_to_table(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df``'s columns into the table's column order and types."""
    target = df.sparkSession.table(table).schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def overwrite_partitions(df: DataFrame, table: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; others keep their files.

    Creates the table on first use.  A frame with no rows changes nothing.
    """
    if create_partitioned_table(df, table, partition_by):
        return
    with session_conf(df.sparkSession):
        # Rows of one partition meet in as few tasks as their size allows, so they make few files.
        cast_to_table(df, table).hint("rebalance", *partition_by).write.mode("overwrite").insertInto(table)


def _touched(df: DataFrame, partition_by: Sequence[str]) -> list[tuple]:
    """Distinct partition values of ``df`` (one per partition, so a short list)."""
    return [tuple(r) for r in df.select(*partition_by).distinct().collect()]


def in_partitions(partition_by: Sequence[str], values: list[tuple]) -> Column:
    """Rows of the listed partitions; a NULL partition value matches the NULL partition."""
    if len(partition_by) == 1:
        col = F.col(partition_by[0])
        present = [v[0] for v in values if v[0] is not None]
        cond = col.isin(present) if present else F.lit(False)
        return cond | col.isNull() if len(present) < len(values) else cond
    cond = F.lit(False)
    for v in values:
        one = F.lit(True)
        for c, x in zip(partition_by, v):
            one = one & F.col(c).eqNullSafe(F.lit(x))
        cond = cond | one
    return cond


def check_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise before writing if two source rows share a key."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"source holds several rows for key {dict(zip(keys, dup[0][:len(keys)]))}")


def _and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def upsert_rows(df: DataFrame, table: str, keys: Sequence[str], partition_by: Sequence[str],
                verify_unique: bool = True) -> None:
    """Replace target rows whose key matches a source row, insert the rest, delete nothing.

    Keys match null-safely, so a replayed batch never duplicates a row.  The
    partition column must be a function of the key.  Only the partitions the
    source touches are read and rewritten.  ``verify_unique=False`` skips the
    duplicate-key check for sources that are unique by construction.
    """
    if verify_unique:
        check_unique(df, keys)
    if create_partitioned_table(df, table, partition_by):
        return
    spark = df.sparkSession
    touched = _touched(df, partition_by)
    if not touched:
        return
    target = spark.table(table).filter(in_partitions(partition_by, touched))
    src = cast_to_table(df, table)
    source_keys = src.select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    kept = target.join(source_keys, _and([F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys]), "left_anti")
    with session_conf(spark):
        cast_to_table(kept.unionByName(src), table).write.mode("overwrite").insertInto(table)


def upsert_columns(df: DataFrame, table: str, keys: Sequence[str], update_cols: Sequence[str],
                   partition_by: Sequence[str], now: Column | None = None, verify_unique: bool = True) -> list[tuple]:
    """Column-level merge: matched rows get ``update_cols`` and ``updated_date``.

    Inserted rows get ``created_date`` and a NULL ``updated_date``.  Matches are
    detected with a marker column, not ``coalesce``, so an update to NULL sticks.
    A key that is stored under another partition than its source row names is
    found and updated there.  Returns the partitions that were rewritten.
    """
    now = F.current_timestamp() if now is None else now
    if verify_unique:
        check_unique(df, keys)
    spark = df.sparkSession
    src = df.withColumn("created_date", now).withColumn("updated_date", F.lit(None).cast("timestamp"))
    if create_partitioned_table(src, table, partition_by):
        return _touched(df, partition_by)
    source_keys = df.select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    held = spark.table(table).join(source_keys, _and([F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys]), "left_semi")
    touched = _touched(df.select(*partition_by).unionByName(held.select(*partition_by)), partition_by)
    if not touched:
        return []
    cols = spark.table(table).columns
    target = spark.table(table).filter(in_partitions(partition_by, touched)).withColumn("_in_t", F.lit(True))
    source = df.select(*[F.col(c).alias(f"_s_{c}") for c in df.columns]).withColumn("_in_s", F.lit(True))
    joined = target.join(source, _and([F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys]), "full_outer")
    matched = F.col("_in_t").isNotNull() & F.col("_in_s").isNotNull()
    inserted = F.col("_in_t").isNull()

    def value(c: str) -> Column:
        if c == "created_date":
            return F.when(inserted, now).otherwise(F.col(c))
        if c == "updated_date":
            return F.when(matched, now).when(inserted, F.lit(None).cast("timestamp")).otherwise(F.col(c))
        if c in update_cols:
            return F.when(F.col("_in_s").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(c))
        if c in df.columns:
            return F.when(inserted, F.col(f"_s_{c}")).otherwise(F.col(c))
        return F.col(c)

    merged = joined.select(*[value(c).alias(c) for c in cols])
    with session_conf(spark):
        cast_to_table(merged, table).write.mode("overwrite").insertInto(table)
    return touched
