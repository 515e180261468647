"""Readers of the raw inputs and the warehouse catalog."""
from roadstar.sources.raw import RawInputs, read_count_shards, read_table, table_path

__all__ = ["RawInputs", "read_count_shards", "read_table", "table_path"]
