"""Thresholds for detecting weather events in readings."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Extreme weather thresholds. Daily rainfall thresholds are inclusive; those for other measures are exclusive."""

    heat_c: float = 35.0
    cold_c: float = -10.0
    downpour_mm: float = 10.0
    strong_wind_kmh: float = 89.0
    violent_gust_kmh: float = 117.0
    rainy_day_mm: float = 1.0
    heavy_rain_day_mm: float = 50.0
    heatwave_days: int = 3
    dry_spell_days: int = 3


THRESHOLDS = Thresholds()
