"""Unit conversion constants for energy statistics."""

KWH_PER_MWH = 1000
GJ_PER_KWH = 0.0036
LITRES_PER_BARREL = 159
KWH_PER_LITRE_OF_OIL = 10
MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1440
SECONDS_PER_HOUR = 3600
SQUARE_METRES_PER_HECTARE = 10_000
ZERO_CELSIUS_IN_KELVIN = 273.15
