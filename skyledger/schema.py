"""Column names and schemas shared by all jobs. Timestamps are timezone-naive and hold UTC."""

STATION_ID = "station_id"
STATION_KEY = (STATION_ID,)

# A reading is only valid if it has all four core measures.
CORE_MEASURES = (
    "temperature_c",
    "apparent_temperature_c",
    "humidity",
    "wind_speed_kmh",
)
MEASURES = (*CORE_MEASURES, "wind_bearing_deg", "visibility_km", "pressure_millibars")
VALUE_COLUMNS = ("note", "precip_type", *MEASURES)
SOURCE_COLUMNS = ("formatted_date", *VALUE_COLUMNS)

# Rows that match on all of these columns are duplicates.
READING_DEDUP_KEY = (STATION_ID, "observed_at", *VALUE_COLUMNS)

# Maps each source column to its header in a station's CSV log.
CSV_HEADERS = {
    "formatted_date": "Formatted Date",
    "note": "Note",
    "precip_type": "Precip Type",
    "temperature_c": "Temperature (C)",
    "apparent_temperature_c": "Apparent Temperature (C)",
    "humidity": "Humidity",
    "wind_speed_kmh": "Wind Speed (km/h)",
    "wind_bearing_deg": "Wind Bearing (deg)",
    "visibility_km": "Visibility (km)",
    "pressure_millibars": "Pressure (millibars)",
}
OPTIONAL_HEADERS = (CSV_HEADERS["note"], CSV_HEADERS["wind_bearing_deg"])
REQUIRED_HEADERS = tuple(
    name for name in CSV_HEADERS.values() if name not in OPTIONAL_HEADERS
)

WET_PRECIP_TYPES = ("rain", "snow", "sleet", "hail")
PRECIP_TYPES = ("none", *WET_PRECIP_TYPES)

DAILY_TABLE = "daily_weather"
MONTHLY_TABLE = "monthly_weather"

VALUE_FIELDS = "note string, precip_type string, " + ", ".join(
    f"{m} double" for m in MEASURES
)
DAILY_MEAN_FIELDS = (
    "avg_temperature_c double, avg_humidity double, avg_wind_speed_kmh double"
)
DAILY_FIELDS = (
    "formatted_date timestamp_ntz, precip_type string, temperature_c double, "
    "apparent_temperature_c double, humidity double, wind_speed_kmh double, "
    f"visibility_km double, pressure_millibars double, wind_strength string, {DAILY_MEAN_FIELDS}"
)
MONTHLY_FIELDS = (
    "month date, avg_temperature_c double, avg_apparent_temperature_c double, "
    "avg_humidity double, avg_visibility_km double, avg_pressure_millibars double, "
    "mode_precip_type string"
)
TABLE_SCHEMAS = {
    DAILY_TABLE: f"id bigint, {DAILY_FIELDS}",
    MONTHLY_TABLE: f"id bigint, {MONTHLY_FIELDS}",
}
