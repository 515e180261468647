"""Raw-file sources: per-shard CSV deliveries bound by header name, and text scans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from roadstar.schemas import SHARDS, TRAFFIC_COUNTS
from roadstar.sources import catalog, read_count_shards
from roadstar.sources.raw import read_table
from tests.compare import rows_of_spark
from tests.rows import count_row, counts, ts


def test_shards_read_by_header_name_equal_the_table(spark, sf001, scratch):
    counts = read_table(spark, sf001, "traffic_counts")
    paths = {}
    for i, shard in enumerate(SHARDS):
        cols = [c for c in counts.columns if c != "shard"]
        if i == 2:
            cols = list(reversed(cols))
        path = os.path.join(scratch, "csv-shards", shard)
        counts.where(F.col("shard") == shard).select(*cols).write.option("header", True).mode("overwrite").csv(path)
        paths[shard] = path
    read = read_count_shards(spark, paths)
    assert rows_of_spark(read.select(*counts.columns)) == rows_of_spark(counts)


def test_non_integer_count_text_fails_the_read(spark, scratch):
    path = os.path.join(scratch, "csv-bad")
    os.makedirs(path, exist_ok=True)
    header = [f.name for f in TRAFFIC_COUNTS.fields if f.name != "shard"]
    values = ["" for _ in header]
    values[header.index("pedal_cycles")] = "many"  # made-up corrupt entry for the test
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write(",".join(header) + "\n" + ",".join(values) + "\n")
    with pytest.raises(Exception):
        read_count_shards(spark, {"north_england": path}).collect()


@pytest.fixture
def small_pieces(spark):
    """Cut files into pieces of a few bytes, as large files are cut into large ones."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_tables_are_stored_without_text_dictionaries(spark, monkeypatch):
    options, store = {}, DataFrameWriter.option

    def noted(self, key, value):
        options[key] = value
        return store(self, key, value)

    monkeypatch.setattr(DataFrameWriter, "option", noted)
    catalog.create_table(spark, "src_texts", "texts", [("text", "string")])
    catalog.replace_table(spark, spark.createDataFrame([("a",), ("a",), (None,)], "text string"), "src_texts", "texts")
    assert options["orc.dictionary.key.threshold"] == 0
    assert sorted(str(r[0]) for r in spark.table("src_texts.texts").collect()) == ["None", "a", "a"]
