"""The warehouse catalog: create, fill, replace, list and drop its tables.

Tables are ORC, created with a fixed column order and types and no keys or
NOT NULL constraints. Every table is external: its rows live in a versioned
folder below the database location. Replacing a table writes the new rows to
a fresh folder and only then points the table at it, so a reader (or a build
that stops half-way) never sees a partly written table.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar.operators.reshape import conform_schema
from roadstar.schemas import PROTOTYPE_COLUMNS, WAREHOUSE_COLUMNS

BUILD_PROPERTY = "roadstar.build"


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create the database if missing; return its location."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{table}")


def create_table(
    spark: SparkSession,
    database: str,
    table: str,
    columns: list[tuple[str, str]],
    partitioned_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> bool:
    """Create one ORC table if missing; True if it was created. Partition columns are the last of ``columns``.

    ``options`` are kept with the table and hold for everything written to it.
    """
    if table_exists(spark, database, table):
        return False
    location = ensure_database(spark, database)
    cols = ", ".join(f"`{n}` {t}" for n, t in columns)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partitioned_by)}) " if partitioned_by else ""
    kept = f"OPTIONS ({', '.join(f"'{k}' '{v}'" for k, v in options.items())}) " if options else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(database)}.`{table}` ({cols}) USING orc {kept}{parts}"
        f"LOCATION '{location}/{table}/v-{uuid.uuid4().hex}'"
    )
    return True


def create_warehouse_tables(spark: SparkSession, database: str) -> DataFrame:
    """Create the six star-schema tables if missing and describe their columns.

    Existing tables and their rows are left untouched; running it twice gives
    the same result. Returns one row per column: table, position from 1,
    column name and lower-case type name.
    """
    for table, columns in WAREHOUSE_COLUMNS.items():
        create_table(spark, database, table, columns)
    return describe_tables(spark, database, list(WAREHOUSE_COLUMNS))


def describe_tables(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """Columns of catalog tables, read from the catalog (not from the rows)."""
    rows = []
    for table in tables:
        for pos, col in enumerate(spark.catalog.listColumns(f"{database}.{table}"), start=1):
            rows.append((table, pos, col.name, col.dataType.lower()))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def conform_to_table(spark: SparkSession, df: DataFrame, qualified: str) -> DataFrame:
    """Select the table's columns by name, in its order, cast to its types."""
    return conform_schema(df, spark.table(qualified).schema)


def append_table(spark: SparkSession, df: DataFrame, database: str, table: str, by_position: bool = False) -> None:
    """Append rows to a table; repeated appends accumulate.

    By default columns are matched by name and cast to the table's types. With
    ``by_position`` the frame's columns are taken in order, as a plain insert
    does, and only cast.
    """
    qualified = f"{database}.{table}"
    if by_position:
        target = spark.table(qualified).schema
        if len(df.columns) != len(target.fields):
            raise ValueError(f"{qualified}: expected {len(target.fields)} columns, got {len(df.columns)}")
        df = df.select([F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)])
    else:
        df = conform_to_table(spark, df, qualified)
    df.write.insertInto(qualified)


def replace_table(spark: SparkSession, df: DataFrame, database: str, table: str, build: str | None = None) -> None:
    """Replace a table's rows atomically.

    The rows are written to a new folder; the table is then pointed at it and,
    when ``build`` is given, marked as complete for that build. A failure before
    the switch leaves the previous content in place.
    """
    qualified = f"{database}.{table}"
    location = ensure_database(spark, database)
    df = conform_to_table(spark, df, qualified)
    target = f"{location}/{table}/v-{uuid.uuid4().hex}"
    # Zstandard finds repeated texts by itself: a dictionary takes time and saves no space.
    df.write.option("orc.dictionary.key.threshold", 0).mode("errorifexists").orc(target)
    spark.sql(f"ALTER TABLE {_quote(qualified)} SET LOCATION '{target}'")
    if build is not None:
        spark.sql(f"ALTER TABLE {_quote(qualified)} SET TBLPROPERTIES ('{BUILD_PROPERTY}' = '{build}')")
    spark.catalog.refreshTable(qualified)


def build_mark(spark: SparkSession, database: str, table: str) -> str | None:
    """The build a table was last completed by, if any."""
    if not table_exists(spark, database, table):
        return None
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(database)}.`{table}`").collect()}
    return props.get(BUILD_PROPERTY)


def reload_table(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    table: str,
    columns: list[tuple[str, str]],
    partitioned_by: Sequence[str] = (),
    by_position: bool = False,
) -> None:
    """Drop a table if present, recreate it and fill it."""
    drop_tables(spark, database, [table])
    create_table(spark, database, table, columns, partitioned_by)
    append_table(spark, df, database, table, by_position)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Permanent tables of a database, lower-case names; temporary views excluded."""
    names = sorted(t.name.lower() for t in spark.catalog.listTables(database) if not t.isTemporary)
    schema = T.StructType([T.StructField("table_name", T.StringType())])
    return spark.createDataFrame([(n,) for n in names], schema)


def drop_tables(spark: SparkSession, database: str, tables: list[str]) -> None:
    """Drop each named table if it exists; missing tables are not an error."""
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(database)}.`{table}`")


def drop_warehouse_tables(spark: SparkSession, database: str) -> DataFrame:
    """Drop the six warehouse tables and the prototype tables, then list what remains."""
    drop_tables(spark, database, list(WAREHOUSE_COLUMNS) + list(PROTOTYPE_COLUMNS))
    return list_tables(spark, database)
