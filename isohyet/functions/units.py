"""Unit conversions. Results are not rounded, and nulls are preserved."""

from pyspark.sql import Column

# Conversion factors.
MM_PER_INCH = 25.4
CM_PER_INCH = 2.54
MPH_PER_KMH = 0.621371
KMH_PER_MS = 3.6
INHG_PER_HPA = 0.02953


def celsius_to_fahrenheit(celsius: Column) -> Column:
    return celsius * 9.0 / 5.0 + 32.0


def mm_to_inches(mm: Column) -> Column:
    return mm / MM_PER_INCH


def cm_to_inches(cm: Column) -> Column:
    return cm / CM_PER_INCH


def kmh_to_mph(kmh: Column) -> Column:
    return kmh * MPH_PER_KMH


def kmh_to_ms(kmh: Column) -> Column:
    return kmh / KMH_PER_MS


def hpa_to_inhg(hpa: Column) -> Column:
    return hpa * INHG_PER_HPA
