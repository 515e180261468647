"""Readers for the raw inputs of the warehouse.

An input location is a folder holding one table per raw input: ``traffic_counts``,
``weather_log``, ``authorities``, ``regions`` and, for analyses of past region
boundaries, the yearly ``authority_files``. Each is
read with its declared schema, so columns bind by name and no pass is spent on
schema inference. Parquet folders or files (``<name>.parquet``) are read
directly; regional CSV deliveries are read shard by shard with
:class:`DeliveredInputs` and unioned by name.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar.operators.reshape import union_all
from roadstar.schemas import RAW_TABLES, TRAFFIC_COUNTS
from roadstar.session import use_utc
from roadstar.sources.files import CSV_FORMAT, scan_large_csv, scan_text


def table_path(location: str, name: str) -> str:
    """Path of a raw table below an input location."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema; fails if the table lacks a declared column."""
    path = table_path(location, name)
    _require(RAW_TABLES[name].fieldNames(), spark.read.parquet(path).columns, path)
    return spark.read.schema(RAW_TABLES[name]).parquet(path)


def _require(columns: list[str], present: list[str], path: str) -> None:
    if missing := [c for c in columns if c not in present]:
        raise ValueError(f"{path}: columns {missing} are missing")


BUILT_FROM = ["traffic_counts", "weather_log", "authorities", "regions"]


@dataclass
class RawInputs:
    """The raw inputs at one location, read lazily."""

    spark: SparkSession
    location: str

    @classmethod
    def at(cls, spark: SparkSession, location: str, **options) -> RawInputs:
        use_utc(spark)
        return cls(spark, location, **options)

    def counts(self) -> DataFrame:
        return read_table(self.spark, self.location, "traffic_counts")

    def weather_lines(self) -> DataFrame:
        return read_table(self.spark, self.location, "weather_log")

    def authorities(self) -> DataFrame:
        return read_table(self.spark, self.location, "authorities")

    def regions(self) -> DataFrame:
        return read_table(self.spark, self.location, "regions")

    def files(self) -> DataFrame:
        """The files of the four tables that a warehouse is built from: ``path, length, modificationTime``.

        Only the listing is read, not the files' content.
        """
        listing = self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
        return listing.load([self._path(name) for name in BUILT_FROM]).select("path", "length", "modificationTime")

    def _path(self, name: str) -> str:
        return table_path(self.location, name)

    def authority_files(self) -> DataFrame:
        return read_table(self.spark, self.location, "authority_files")

    def deliveries(self) -> DataFrame:
        return read_table(self.spark, self.location, "count_deliveries")

    def delivered_records(self) -> DataFrame:
        return read_table(self.spark, self.location, "delivered_records")

    def station_reports(self) -> DataFrame:
        return read_table(self.spark, self.location, "station_reports")


# Spark reads empty text as NULL unless it is given another value, which no file holds.
EMPTY_TEXT = "\0empty text\0"


def read_count_shards(
    spark: SparkSession,
    paths: dict[str, str],
    schema: T.StructType = TRAFFIC_COUNTS,
    file_format: str = "csv",
) -> DataFrame:
    """Read one delivery per shard with a declared schema and union by name.

    ``paths`` maps a shard name to its file or folder of files. Columns are bound by
    header name, so a shard whose columns are reordered yields the same rows; a file
    that lacks a column (other than ``shard``) fails, as does a count column holding
    text that is no integer. The shard name is kept in a ``shard`` column. A large CSV
    file is read by many tasks, though its values may hold line breaks.
    """
    frames = []
    declared = {f.name: f for f in schema.fields}
    for shard, path in paths.items():
        if file_format == "csv":
            # CSV binds columns by position, so order the declared types as this file's header does.
            header = spark.read.options(**CSV_FORMAT).csv(path).columns
            unknown = [c for c in header if c not in declared]
            if unknown:
                raise ValueError(f"{path}: columns {unknown} are not in the declared schema")
            _require([c for c in declared if c != "shard"], header, path)
            file_schema = T.StructType([declared[c] for c in header])
            df = scan_large_csv(spark, path, file_schema, emptyValue=EMPTY_TEXT)
            texts = [f.name for f in file_schema if f.dataType == T.StringType()]
            df = df.replace(EMPTY_TEXT, "", texts)
        else:
            _require([c for c in declared if c != "shard"], spark.read.format(file_format).load(path).columns, path)
            df = spark.read.format(file_format).schema(schema).load(path)
        frames.append(df.withColumn("shard", F.lit(shard)).select(*schema.fieldNames()))
    return union_all(*frames)


@dataclass
class DeliveredInputs(RawInputs):
    """The raw inputs as delivery files: headed CSV per regional shard and a text log.

    ``location`` holds ``traffic_counts``, ``authorities`` and ``regions``, each with one
    folder ``shard=<name>`` of CSV files per shard, and ``weather_log`` with text files of
    one log line per record. Log lines are numbered by their place in the log and count as
    received when their file was written.
    """

    record_separator: str = "\n"

    def _path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"

    def _shards(self, name: str) -> DataFrame:
        folder = self._path(name)
        # Only the listing is read, not the files' content.
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
        names = files.select(F.regexp_extract("path", "/shard=([^/]+)/", 1)).distinct().collect()
        paths = {unquote(r[0]): f"{folder}/shard={r[0]}" for r in sorted(names) if r[0]}
        if not paths:
            raise ValueError(f"{folder}: no folder named shard=<name> with files")
        return read_count_shards(self.spark, paths, RAW_TABLES[name])

    def counts(self) -> DataFrame:
        return self._shards("traffic_counts")

    def authorities(self) -> DataFrame:
        return self._shards("authorities")

    def regions(self) -> DataFrame:
        return self._shards("regions")

    def weather_lines(self) -> DataFrame:
        log = scan_text(self.spark, self._path("weather_log"), self.record_separator)
        received = F.col("_metadata.file_modification_time").alias("received_at")
        return log.select(F.monotonically_increasing_id().alias("line_id"), "value", received)
