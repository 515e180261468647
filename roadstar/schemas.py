"""Declared schemas of the raw inputs and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The vehicle dimension: id, vehicle type (also the name of the count column
# that holds it), vehicle category and whether the vehicle has an engine.
VEHICLES = [
    (1, "pedal_cycles", "pedal_cycles", False),
    (2, "two_wheeled_motor_vehicles", "two_wheeled_motor_vehicles", True),
    (3, "cars_and_taxis", "cars_and_taxis", True),
    (4, "buses_and_coaches", "buses_and_coaches", True),
    (5, "lgvs", "lgvs", True),
    (6, "hgvs_2_rigid_axle", "hgvs", True),
    (7, "hgvs_3_rigid_axle", "hgvs", True),
    (8, "hgvs_4_or_more_rigid_axle", "hgvs", True),
    (9, "hgvs_3_or_4_articulated_axle", "hgvs", True),
    (10, "hgvs_5_articulated_axle", "hgvs", True),
    (11, "hgvs_6_articulated_axle", "hgvs", True),
]

COUNT_COLUMNS = [v[1] for v in VEHICLES]
# All vehicles with an engine: every count column but pedal cycles.
MOTOR_COLUMNS = [v[1] for v in VEHICLES if v[3]]
HGV_COLUMNS = [v[1] for v in VEHICLES if v[2] == "hgvs"]

# Axle classes of the heavy-goods report; the labels overlap at four axles.
LESS_THAN_4_AXLES = ["hgvs_2_rigid_axle", "hgvs_3_rigid_axle", "hgvs_3_or_4_articulated_axle"]

SHARDS = ["north_england", "south_england", "scotland"]

TRAFFIC_COUNTS = T.StructType(
    [
        T.StructField("count_point_id", T.LongType()),
        T.StructField("direction_of_travel", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("count_date", T.TimestampType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("local_authoirty_ons_code", T.StringType()),
        T.StructField("road_name", T.StringType()),
        T.StructField("road_category", T.StringType()),
        T.StructField("road_type", T.StringType()),
        T.StructField("start_junction_road_name", T.StringType()),
        T.StructField("end_junction_road_name", T.StringType()),
        T.StructField("easting", T.IntegerType()),
        T.StructField("northing", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("link_length_km", T.DoubleType()),
        T.StructField("link_length_miles", T.DoubleType()),
        *[T.StructField(c, T.IntegerType()) for c in COUNT_COLUMNS],
        T.StructField("all_hgvs", T.IntegerType()),
        T.StructField("all_motor_vehicles", T.IntegerType()),
        T.StructField("shard", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

WEATHER_LOG = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

AUTHORITIES = T.StructType(
    [
        T.StructField("local_authority_ons_code", T.StringType()),
        T.StructField("local_authority_id", T.LongType()),
        T.StructField("local_authority_name", T.StringType()),
        T.StructField("region_ons_code", T.StringType()),
        T.StructField("shard", T.StringType()),
    ]
)

REGIONS = T.StructType(
    [
        T.StructField("region_id", T.LongType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("region_ons_code", T.StringType()),
        T.StructField("shard", T.StringType()),
    ]
)

AUTHORITY_FILES = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("local_authority_ons_code", T.StringType()),
        T.StructField("local_authority_name", T.StringType()),
        T.StructField("region_ons_code", T.StringType()),
        T.StructField("shard", T.StringType()),
        T.StructField("issued_at", T.TimestampType()),
    ]
)

COUNT_DELIVERIES = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("withdraws", T.LongType()),
    ]
)

DELIVERED_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

STATION_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("local_authority_ons_code", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("local_time", T.StringType()),
        T.StructField("conditions", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RAW_TABLES = {
    "traffic_counts": TRAFFIC_COUNTS,
    "weather_log": WEATHER_LOG,
    "authorities": AUTHORITIES,
    "regions": REGIONS,
    "authority_files": AUTHORITY_FILES,
    "count_deliveries": COUNT_DELIVERIES,
    "delivered_records": DELIVERED_RECORDS,
    "station_reports": STATION_REPORTS,
}

# Warehouse tables: fixed column order and types. The fact column
# ``local_authoirty_ons_code`` keeps the spelling of the count files, and
# ``f_facts.road_category`` holds the d_roads id, not the category text.
WAREHOUSE_COLUMNS = {
    "d_time": [("timestamp", "timestamp"), ("year", "int"), ("month", "int"), ("day", "int"), ("hour", "int")],
    "d_weather": [("index", "bigint"), ("conditions", "string")],
    "d_geography": [
        ("local_authority_ons_code", "string"),
        ("local_authority_name", "string"),
        ("region_ons_code", "string"),
        ("region_name", "string"),
    ],
    "d_roads": [("id", "bigint"), ("road_category", "string"), ("road_type", "string")],
    "d_vehicle": [("id", "int"), ("vehicle_type", "string"), ("vehicle_category", "string"), ("has_engine", "boolean")],
    "f_facts": [
        ("timestamp", "timestamp"),
        ("local_authoirty_ons_code", "string"),
        ("road_category", "bigint"),
        ("vehicle_id", "int"),
        ("weather_id", "bigint"),
        ("vehicle_count", "int"),
    ],
}

WAREHOUSE_TABLES = list(WAREHOUSE_COLUMNS)

# Prototype tables: a time dimension keyed by a numeric id with a date string
# and the raw hour, and a road dimension with consecutive int ids.
PROTOTYPE_COLUMNS = {
    "p_time": [("id", "bigint"), ("date", "string"), ("year", "int"), ("month", "int"), ("day", "int"), ("hour", "int")],
    "p_roads": [("id", "int"), ("road_category", "string"), ("road_type", "string")],
}


_SQL_TYPES = {
    "timestamp": T.TimestampType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
}


def ddl_schema(columns: list[tuple[str, str]]) -> T.StructType:
    """StructType of a ``[(name, sql_type)]`` column list."""
    return T.StructType([T.StructField(n, _SQL_TYPES[t]) for n, t in columns])


FACT_SCHEMA = ddl_schema(WAREHOUSE_COLUMNS["f_facts"])
