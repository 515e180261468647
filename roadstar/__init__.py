"""roadstar: a Spark-native road-traffic warehouse.

The package loads hourly manual vehicle counts, two geography lookups and a
free-text weather log into a star schema (time, geography, road, vehicle and
weather dimensions around one fact table), attaches the weather reported
nearest in time to every count, and answers reports over the result.

Layout:

* ``sources``   readers for the raw inputs and the warehouse catalog.
* ``functions`` column expressions shared by the jobs (count hour, sums of
  vehicle columns, the weather line pattern ...).
* ``operators`` domain-free DataFrame operators (unpivot by a dimension,
  nearest-in-time join, dense keys, exact medians ...).
* ``plans``     the load jobs, reports and analyses, each a function from
  DataFrames to a DataFrame plus an entry point taking an input location.
* ``streaming`` Structured Streaming versions of the incremental loads.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
