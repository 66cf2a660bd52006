"""The landing zone: where dated batches of the eight feeds arrive.

Two layouts are supported:

* ``tables`` - one Parquet table per feed holding every batch, with the batch
  id in a ``file_date`` column (``<root>/<feed>.parquet``);
* ``batches`` - one folder per batch, ``<root>/<file_date>/<feed file>``, with
  the feed's own text format (CSV, JSON lines or whole-file JSON).

Either way :meth:`Landing.feed` returns the declared columns plus ``file_date``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pitwall.functions.columns import stamp_batch
from pitwall.sources import files
from pitwall.sources.schemas import FACTS, FEEDS, Feed

# Another spelling of the constructor reference field seen in landing files.
CONSTRUCTOR_REF_ALIASES = {"constructorRef": ["constructorREF"]}


def with_file_date(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("file_date", StringType(), True)])


def scan_batch(spark: SparkSession, root: str, file_date: str, feed: Feed | str) -> DataFrame:
    """Read one batch's folder of a feed in the ``batches`` layout, stamped with its date."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    path = f"{root}/{file_date}/{feed.raw_path}"
    if feed.raw_format == "csv":
        if feed.raw_options.get("header") == "true":
            df = files.scan_csv_header(spark, path, feed.schema, feed.raw_options)
        else:
            df = files.scan_csv_folder(spark, path, feed.schema)
    elif feed.raw_options.get("multiLine") == "true":
        df = files.scan_json_multiline(spark, path, feed.schema)
    elif feed.name == "constructors":
        df = files.scan_json_lines(spark, path, feed.schema, CONSTRUCTOR_REF_ALIASES)
    else:
        df = files.scan_json_lines(spark, path, feed.schema)
    return stamp_batch(df, file_date)


def list_folder(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """The names directly in a folder, and whether each is a folder itself."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [(entry.getPath().getName(), entry.isDirectory()) for entry in fs.listStatus(path)]


@dataclass
class Landing:
    """Read access to the landing feeds under ``root``."""

    spark: SparkSession
    root: str
    layout: str = "tables"
    as_of: str | None = None   # ignore batches after this one, as if they never landed

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def feed(self, name: str, file_date: str | None = None) -> DataFrame:
        """All rows of a feed (or of one batch) with the declared schema and ``file_date``."""
        feed = FEEDS[name]
        if self.layout == "tables":
            df = self.spark.read.schema(with_file_date(feed.schema)).parquet(self.path(name))
            if self.as_of is not None:
                df = df.filter(F.col("file_date") <= self.as_of)
            return df if file_date is None else df.filter(F.col("file_date") == file_date)
        if file_date is not None:
            return scan_batch(self.spark, self.root, file_date, feed)
        frames = [scan_batch(self.spark, self.root, d, feed) for d in self.batches(name)]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def batches(self, name: str = "results") -> list[str]:
        """The feed's batch ids in load order (ascending date).  The list is
        small metadata: one entry per landing batch."""
        if self.layout == "tables":
            rows = (self.spark.read.schema(StructType([StructField("file_date", StringType(), True)]))
                    .parquet(self.path(name)).distinct().collect())
            return sorted(r.file_date for r in rows
                          if r.file_date is not None and (self.as_of is None or r.file_date <= self.as_of))
        names = sorted(entry for entry, is_folder in list_folder(self.spark, self.root) if is_folder)
        return [n for n in names if self.as_of is None or n <= self.as_of]

    def fact_batches(self) -> list[str]:
        """Every date on which any fact feed landed, in load order."""
        return sorted({d for name in FACTS for d in self.batches(name)})

    def first_batch(self, name: str) -> str:
        return self.batches(name)[0]


def export_batches(landing: Landing, root: str, rows_per_document: int = 20_000) -> Landing:
    """Write every feed's batches as folders of its own text format under ``root``.

    A feed of whole JSON documents gets arrays of about ``rows_per_document`` rows, one to a file.
    """
    for name, feed in FEEDS.items():
        columns = [field.name for field in feed.schema.fields]
        for file_date in landing.batches(name):
            rows = landing.feed(name, file_date).select(*columns)
            path = f"{root}/{file_date}/{feed.raw_path}"
            if feed.raw_format == "csv":
                blanks = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
                rows.write.options(**feed.raw_options, **blanks).csv(path)
            elif feed.raw_options.get("multiLine") == "true":
                documents = rows.count() // rows_per_document + 1
                number = F.floor(F.rand(0) * documents)     # repeated rows are spread as well
                (rows.groupBy(number.alias("number")).agg(F.to_json(F.collect_list(F.struct(*columns))).alias("value"))
                 .select("value").write.option("maxRecordsPerFile", 1).text(path))
            else:
                rows.write.json(path)
    return Landing(landing.spark, root, layout="batches")
