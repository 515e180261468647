"""The star schema built in memory from raw inputs, for reports and analyses."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.functions.time import count_hour
from roadstar.plans.dimensions import dim_geography, dim_roads, dim_time, dim_vehicle
from roadstar.plans.facts import facts, facts_with_weather
from roadstar.plans.weather import dim_weather
from roadstar.session import measured
from roadstar.sources.raw import RawInputs


# Columns of d_time as facts carry them; counts have columns named year and hour of their own.
CALENDAR = {"_year": "year", "_month": "month", "_day": "day", "_hour": "hour"}


@dataclass
class Star:
    """Dimensions and facts derived from one input location, each built once per instance."""

    inputs: RawInputs
    _cache: dict = field(default_factory=dict)

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def counts(self) -> DataFrame:
        return self._get("counts", self.inputs.counts)

    def weather_lines(self) -> DataFrame:
        return self._get("weather_lines", self.inputs.weather_lines)

    def use_weather_lines(self, lines: DataFrame) -> None:
        """Read the weather from these lines instead of the inputs' own."""
        self._cache["weather_lines"] = lines

    def d_vehicle(self) -> DataFrame:
        return self._get("d_vehicle", lambda: dim_vehicle(self.inputs.spark, self.counts().columns))

    def d_roads(self) -> DataFrame:
        return self._get("d_roads", lambda: measured(dim_roads(self.counts())))

    def d_time(self) -> DataFrame:
        return self._get("d_time", lambda: measured(dim_time(self.counts())))

    def d_weather(self) -> DataFrame:
        return self._get("d_weather", lambda: measured(dim_weather(self.weather_lines())))

    def d_geography(self) -> DataFrame:
        return self._get("d_geography", lambda: dim_geography(self.inputs.authorities(), self.inputs.regions()))

    def f_facts(self, timed: bool = False) -> DataFrame:
        """Facts of the load without weather; ``timed`` ones have a count hour and carry its ``CALENDAR``.

        Counts meet d_time before each becomes eleven facts, so that facts need not move for it.
        """
        if not timed:
            return self._get("f_facts", lambda: facts(self.counts(), self.d_roads(), self.d_vehicle()))
        hours = self.d_time().select(F.col("timestamp").alias("_timestamp"), *[F.col(c).alias(n) for n, c in CALENDAR.items()])
        counts = self.counts().join(hours, count_hour() == F.col("_timestamp"))
        return self._get("f_facts_timed", lambda: facts(counts, self.d_roads(), self.d_vehicle(), list(CALENDAR)))

    def f_facts_with_weather(self) -> DataFrame:
        """Facts of the load with the nearest weather."""
        return self._get(
            "f_facts_with_weather",
            lambda: facts_with_weather(
                self.counts(), self.weather_lines(), self.d_roads(), self.d_vehicle(), self.d_weather()
            ),
        )
