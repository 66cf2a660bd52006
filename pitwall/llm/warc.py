"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Reading plans one task per archive file.  Conditions on the record type and other headers
are pushed down: a record's headers are parsed first, and the payload of a record that
does not match is skipped without being read or decoded.  Writing rolls to a new file
at a fixed size; only files of tasks that were committed are read back, so a retried
task leaves nothing behind that counts.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    IsNotNull, StringStartsWith, WriterCommitMessage)

from pitwall.session import checkpoint_root, session_conf

FILE_BYTES = 128_000_000
MIN_REVISIT_BYTES = 100      # shorter payloads are stored again rather than referred to
COMMITTED = "_committed"     # prefix of the lists of finished files
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Data-source columns and the WARC headers that hold them.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload binary"
ARROW_SCHEMA = pa.schema([(name, pa.string()) for name in HEADERS] + [("payload", pa.binary())])


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def record_bytes(row: dict) -> bytes:
    """One WARC record.  A response's payload is compressed by itself, so that it can be skipped whole."""
    block = b""
    if row["payload"] is not None:
        body = gzip.compress(row["payload"], 6, mtime=0)
        block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\n"
                 b"Content-Length: %d\r\n\r\n" % len(body)) + body
    head = "WARC/1.1\r\n" + "".join(f"{header}: {re.sub('[\r\n]', ' ', row[name])}\r\n"
                                    for name, header in HEADERS.items() if row[name] is not None)
    head += f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}\r\n"
    if block:
        head += "Content-Type: application/http; msgtype=response\r\n"
    if row["record_type"] == "revisit":
        head += f"WARC-Profile: {REVISIT_PROFILE}\r\n"
    return f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def read_headers(file) -> dict[str, str] | None:
    """The headers up to the next empty line; None at the end of the file."""
    line = file.readline()
    if not line:
        return None
    headers = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        headers[name.decode().lower()] = value.strip().decode()
    return headers


class Files(WriterCommitMessage):
    def __init__(self, names: list[str]):
        self.names = names


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, folder = _open(self.path)
        names, file, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None or size >= FILE_BYTES:
                    if file is not None:
                        file.close()
                    names.append(f"{uuid.uuid4()}.warc")
                    file, size = system.open_output_stream(f"{folder}/{names[-1]}"), 0
                record = record_bytes(row)
                file.write(record)
                size += len(record)
        if file is not None:
            file.close()
        return Files(names)

    def commit(self, messages) -> None:
        system, folder = _open(self.path)
        system.create_dir(folder)
        with system.open_output_stream(f"{folder}/{COMMITTED}-{uuid.uuid4()}") as file:
            file.write(json.dumps([name for message in messages if message for name in message.names]).encode())


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path
        self.conditions: list[tuple[str, str, object]] = []

    def pushFilters(self, filters):
        for condition in filters:
            name = condition.attribute[0] if len(getattr(condition, "attribute", ())) == 1 else None
            if name in HEADERS and isinstance(condition, (EqualTo, In, StringStartsWith, IsNotNull)):
                self.conditions.append((name, type(condition).__name__, getattr(condition, "value", None)))
            else:
                yield condition

    def wanted(self, record: dict) -> bool:
        tests = {"EqualTo": lambda own, value: own == value, "In": lambda own, value: own in value,
                 "StringStartsWith": lambda own, value: own.startswith(value), "IsNotNull": lambda own, value: True}
        return all(record[name] is not None and tests[kind](record[name], value) for name, kind, value in self.conditions)

    def partitions(self) -> list[InputPartition]:
        system, folder = _open(self.path)
        names = [info.path for info in system.get_file_info(fs.FileSelector(folder))]
        lists = [name for name in names if name.rpartition("/")[2].startswith(COMMITTED)]
        if lists:  # written by this source; else any archives found in the folder
            names = [f"{folder}/{name}" for each in lists for name in json.loads(system.open_input_stream(each).read())]
        return [InputPartition(name) for name in sorted(names) if name.endswith(".warc")]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:      # no archive at all
            return
        system, _ = _open(self.path)
        rows, size = [], 0
        with io.BufferedReader(system.open_input_file(partition.value), 1 << 16) as file:
            while (headers := read_headers(file)) is not None:
                length = int(headers["content-length"])
                record = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
                if not self.wanted(record):
                    file.seek(length + 4, 1)
                    continue
                end = file.tell() + length
                if length:
                    http = headers.get("content-type", "").startswith("application/http")
                    inner = read_headers(file) if http else {}
                    body = file.read(end - file.tell())
                    record["payload"] = gzip.decompress(body) if inner.get("content-encoding") == "gzip" else body
                file.seek(end + 4)
                rows.append(record)
                size += len(record.get("payload") or b"")
                if size > 8_000_000 or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)


class WarcSource(DataSource):
    """Options: ``path``, a folder of archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        system, folder = _open(self.options["path"])
        system.create_dir(folder)
        return WarcWriter(self.options["path"])


def archive_records(pages: DataFrame) -> DataFrame:
    """WARC records of ``pages`` (page_id, url, html); a repeated payload becomes a revisit of its first page.

    The first page is the one with the smallest id.  Rows without an id, and payloads under
    100 bytes, are always stored whole; a null payload counts as empty.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = (rows.filter(F.length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    revisit = F.coalesce(F.col("page_id") > F.col("first_id"), F.lit(False))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    return rows.join(first, "digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), name("page_id").alias("record_id"),
        F.col("url").alias("target_uri"), F.when(revisit, name("first_id")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), F.when(~revisit, F.col("payload")).alias("payload"))


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to archives under ``folder`` and read back what each page's record holds."""
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    archive_records(pages).write.format("warc").mode("append").save(folder)
    number = lambda column: F.regexp_extract(column, "<urn:page:(-?\\d+)>", 1)
    page = lambda column: F.when(number(column) != "", number(column)).cast("long")
    with session_conf(spark, {"spark.sql.python.filterPushdown.enabled": "true"}):
        records = spark.read.format("warc").load(folder)
        responses = (records.filter("record_type = 'response'")
                     .select(page("record_id").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
                             F.sha2("payload", 256).alias("payload_digest"), "record_type",
                             F.lit(None).cast("long").alias("refers_to")).checkpoint())
        revisits = (records.filter("record_type = 'revisit'")
                    .select(page("record_id").alias("page_id"), F.substring_index("payload_digest", ":", -1)
                            .alias("payload_digest"), "record_type", page("refers_to").alias("refers_to")).checkpoint())
    sizes = responses.groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    return responses.unionByName(revisits.join(sizes, "payload_digest", "left"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``pages`` table written to WARC archives in the session's shared folder and read back."""
    return archived_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), f"{checkpoint_root(spark)}/warc-{uuid.uuid4()}")
