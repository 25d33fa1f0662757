"""Registry of the weather variables to fetch, with their valid ranges and derived measures.

This registry drives fetching, parsing, validation and the Silver and Gold schemas, so adding a variable only takes
a new entry in the tuple that the lake is configured with.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType

from isohyet.functions import units
from isohyet.functions.numbers import whole_number


@dataclass(frozen=True)
class Measure:
    """A Silver column derived from a variable. The value passes through unchanged unless ``convert`` is set."""

    name: str
    convert: Callable[[Column], Column] | None = None
    data_type: DataType = DoubleType()

    def of(self, value: Column) -> Column:
        return (self.convert(value) if self.convert else value).alias(self.name)


@dataclass(frozen=True)
class DailyStatistic:
    """An extra daily summary column that aggregates a measure. Defaults to ``without_values`` on days with no data."""

    name: str
    aggregate: Callable[[str], Column]
    measure: str
    data_type: DataType = DoubleType()
    without_values: float | None = None


@dataclass(frozen=True)
class Variable:
    """A time series in the archive's responses. Both bounds of ``valid_range`` are inclusive."""

    name: str
    measures: Sequence[Measure]
    valid_range: tuple[float, float] | None = None
    daily_statistics: Sequence[DailyStatistic] = ()


# The archive's hourly variables with their Silver columns and valid ranges, in Silver schema order.
VARIABLES = (
    Variable(
        "temperature_2m",
        [
            Measure("temperature_c"),
            Measure("temperature_f", units.celsius_to_fahrenheit),
        ],
        valid_range=(-90.0, 60.0),
    ),
    Variable(
        "relative_humidity_2m", [Measure("humidity_pct")], valid_range=(0.0, 100.0)
    ),
    Variable(
        "precipitation",
        [Measure("precipitation_mm"), Measure("precipitation_in", units.mm_to_inches)],
        valid_range=(0.0, 500.0),
    ),
    Variable("rain", [Measure("rain_mm"), Measure("rain_in", units.mm_to_inches)]),
    Variable(
        "snowfall", [Measure("snowfall_cm"), Measure("snowfall_in", units.cm_to_inches)]
    ),
    Variable(
        "wind_speed_10m",
        [
            Measure("wind_speed_kmh"),
            Measure("wind_speed_mph", units.kmh_to_mph),
            Measure("wind_speed_ms", units.kmh_to_ms),
        ],
        valid_range=(0.0, 400.0),
    ),
    Variable("wind_direction_10m", [Measure("wind_direction_deg")]),
    Variable(
        "wind_gusts_10m",
        [Measure("wind_gusts_kmh"), Measure("wind_gusts_mph", units.kmh_to_mph)],
    ),
    Variable(
        "pressure_msl",
        [Measure("pressure_hpa"), Measure("pressure_inhg", units.hpa_to_inhg)],
        valid_range=(870.0, 1085.0),
    ),
    Variable("cloud_cover", [Measure("cloud_cover_pct")]),
    Variable("weather_code", [Measure("weather_code", whole_number, IntegerType())]),
    Variable(
        "et0_fao_evapotranspiration",
        [Measure("et0_mm"), Measure("et0_in", units.mm_to_inches)],
    ),
)

DEW_POINT = Variable(
    "dew_point_2m",
    [Measure("dew_point_c"), Measure("dew_point_f", units.celsius_to_fahrenheit)],
    daily_statistics=[
        DailyStatistic(
            "dew_point_records", count, "dew_point_c", LongType(), without_values=0
        ),
        DailyStatistic("avg_dew_point_c", avg, "dew_point_c"),
        DailyStatistic("max_dew_point_f", F.max, "dew_point_f"),
    ],
)

# Additional variables that can be enabled for a lake, keyed by name.
OPTIONAL_VARIABLES = {DEW_POINT.name: DEW_POINT}


def get_measures(variables: Sequence[Variable]) -> list[Measure]:
    return [measure for variable in variables for measure in variable.measures]


def get_daily_statistics(variables: Sequence[Variable]) -> list[DailyStatistic]:
    return [
        statistic for variable in variables for statistic in variable.daily_statistics
    ]


VARIABLE_NAMES = tuple(variable.name for variable in VARIABLES)
MEASURE_NAMES = tuple(measure.name for measure in get_measures(VARIABLES))
MEASURE_RANGES = {
    variable.measures[0].name: variable.valid_range
    for variable in VARIABLES
    if variable.valid_range
}
