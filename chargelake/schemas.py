"""Explicit schemas for the source feeds and silver tables. Schemas are never inferred from text."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
INSTANT = TimestampType()
WALL_TIME = TimestampNTZType()

# Maps meter log header names to bronze column names, in file order.
# These columns follow the reading timestamp, which has a blank header.
LOG_COLUMNS = {
    "Charging Current (A)": "charging_current_a",
    "Actual Pilot (A)": "actual_pilot_a",
    "Voltage (V)": "voltage_v",
    "Charging State": "charging_state",
    "Energy Delivered (kWh)": "energy_delivered_kwh",
    "Power (kW)": "power_kw",
}
LOG_HEADER = ",".join(["", *LOG_COLUMNS])

MEASURES = (
    "charging_current_a",
    "actual_pilot_a",
    "voltage_v",
    "energy_delivered_kwh",
    "power_kw",
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# In bronze, session_id holds the station ID. A session's key is its site, station and raw start timestamp string.
BRONZE_READINGS = _build_schema(
    site=STRING,
    session_id=STRING,
    session_start_ts=STRING,
    session_dt=DATE,
    reading_ts_raw=STRING,
    **dict.fromkeys(LOG_COLUMNS.values(), STRING),
)

SILVER_READINGS = _build_schema(
    session_uid=STRING,
    site=STRING,
    station_id=STRING,
    session_start_ts=WALL_TIME,
    reading_ts=INSTANT,
    session_dt=DATE,
    charging_current_a=DOUBLE,
    actual_pilot_a=DOUBLE,
    voltage_v=DOUBLE,
    charging_state=STRING,
    energy_delivered_kwh=DOUBLE,
    power_kw=DOUBLE,
)

SILVER_SESSIONS = _build_schema(
    session_uid=STRING,
    site=STRING,
    station_id=STRING,
    session_start_ts=WALL_TIME,
    session_dt=DATE,
    session_end_ts=INSTANT,
    duration_min=DOUBLE,
    n_readings=LONG,
    energy_delivered_kwh=DOUBLE,
    peak_power_kw=DOUBLE,
    avg_power_kw=DOUBLE,
    peak_current_a=DOUBLE,
)

SESSION_FILES = _build_schema(file_path=STRING, file_text=STRING, modified_at=INSTANT)

SESSION_METADATA = _build_schema(doc_id=LONG, payload=STRING)

SESSION_UPDATES = _build_schema(
    update_id=LONG,
    session_uid=STRING,
    site=STRING,
    station_id=STRING,
    user_id=LONG,
    connected_at=INSTANT,
    disconnected_at=INSTANT,
    billed_kwh=DOUBLE,
    session_status=STRING,
    updated_at=INSTANT,
    load_dt=DATE,
)

STATION_CHANGES = _build_schema(
    change_id=LONG,
    site=STRING,
    station_id=STRING,
    updated_at=INSTANT,
    max_current_a=INT,
    firmware=STRING,
    station_status=STRING,
    replaces_station_id=STRING,
    remarks=STRING,
)

CHARGER_MESSAGES = _build_schema(
    message_id=LONG,
    site=STRING,
    station_id=STRING,
    message_type=STRING,
    transaction_id=LONG,
    event_ts=INSTANT,
    received_at=INSTANT,
    meter_wh=LONG,
    connector_status=STRING,
)

PV_READINGS = _build_schema(
    system_id=LONG,
    measured_at=INSTANT,
    ac_power_kw=DOUBLE,
    irradiance_w_m2=DOUBLE,
    module_temp_c=DOUBLE,
    loaded_at=INSTANT,
)

SOLAR_READINGS = _build_schema(
    system_id=LONG,
    measured_at=INSTANT,
    measured_dt=DATE,
    ac_power_kw=DOUBLE,
    irradiance_w_m2=DOUBLE,
    module_temp_c=DOUBLE,
)

PV_SYSTEMS = _build_schema(
    system_id=LONG,
    system_name=STRING,
    site=STRING,
    dc_capacity_kw=STRING,
    tilt_deg=STRING,
    installed_on=STRING,
    remarks=STRING,
)

GRID_PRICES = _build_schema(
    price_node=STRING, hour_start=INSTANT, usd_per_mwh=DOUBLE, published_at=INSTANT
)

CHARGING_SITES = _build_schema(site=STRING, time_zone=STRING, price_node=STRING)

FEEDS = {
    "meter_readings": BRONZE_READINGS,
    "session_files": SESSION_FILES,
    "session_metadata": SESSION_METADATA,
    "session_updates": SESSION_UPDATES,
    "station_changes": STATION_CHANGES,
    "charger_messages": CHARGER_MESSAGES,
    "pv_readings": PV_READINGS,
    "pv_systems": PV_SYSTEMS,
    "grid_prices": GRID_PRICES,
    "charging_sites": CHARGING_SITES,
}
