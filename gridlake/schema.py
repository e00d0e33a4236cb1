"""Column names and constants for grid readings."""

from __future__ import annotations

GRID = "grid_id"
TIME = "datetime"
REMARKS = "remarks"
READING_KEY = (GRID, TIME)

# Measure columns, all in MW, in source file order.
TOTALS = ("generation_mw", "demand_mw", "load_shedding")
FOSSIL_SOURCES = ("gas", "liquid_fuel", "coal")
RENEWABLE_SOURCES = ("hydro", "solar", "wind")
IMPORT_LINKS = ("india_bheramara_hvdc", "india_tripura", "india_adani", "nepal")

HOME_SOURCES = FOSSIL_SOURCES + RENEWABLE_SOURCES
SOURCES = HOME_SOURCES + IMPORT_LINKS
MEASURES = TOTALS + SOURCES
READING_COLUMNS = (TIME, *MEASURES, REMARKS)
SILVER_COLUMNS = (GRID, *READING_COLUMNS)

# Strict schema: non-nullable columns, and measures that must be formatted as integers.
REQUIRED_COLUMNS = (TIME, *TOTALS)
INTEGER_MEASURES = (
    "demand_mw",
    "load_shedding",
    "gas",
    "liquid_fuel",
    "coal",
    "hydro",
    "india_bheramara_hvdc",
    "india_tripura",
)

# Strings that represent null in bronze (exact match).
NULL_STRINGS = ("", "nan", "NULL")

# Standard values that operators are expected to use in the remarks column.
EVENING_PEAK = "Evening_Peak"
DAY_PEAK = "Day_Peak"

# Holds the fields of a record whose headers don't match any reading column.
EXTRA_FIELDS = "extra_fields"

# Files loaded together form one delivery. Later deliveries never rank ahead, regardless of IDs.
DELIVERY = "delivery"

# Sorting by these columns ascending, nulls first, gives arrival order: rows of unknown origin,
# then rows appended with a sequence number, then records from inbox files.
ARRIVAL_COLUMNS = (DELIVERY, "file_id", "record_no", "seq")
