"""Schemas of the raw input tables and the tables derived from them."""

# The inputs originate as CSV, so numeric fields such as the model year are strings until a job casts them.
TABLE_SCHEMAS = {
    "registrations": """
        record_id bigint, vehicle_id bigint, vin_prefix string, county string, city string, state string,
        model_year string, make string, model string, electric_vehicle_type string, postal_code string,
        electric_range string, base_price string, vehicle_location string, electric_utility string,
        registered_at timestamp, received_at timestamp""",
    "registration_updates": """
        update_id bigint, vehicle_id bigint, change_kind string, vin_prefix string, county string,
        city string, state string, model_year string, make string, model string,
        electric_vehicle_type string, changed_at timestamp, received_at timestamp""",
    "registration_files": "file_id bigint, file_name string, received_at timestamp, content string",
    "vehicle_specs": """
        spec_id bigint, model string, model_year string, manufacturer string, transmission_type string,
        engine_type string, engine_size string, category string, fuel string, notes string,
        listed_at timestamp""",
    "state_population": "state_name string, popestimate2019 string, lat string, lon string",
    "state_codes": "state_name string, abbrev string, code string",
    "purchase_history": "purchase_id bigint, county string, state string, registered_at timestamp",
}

# Column name to CSV header mapping for every column used to build the wide tables.
CSV_HEADERS = {
    "registrations": {
        "vin_prefix": "VIN (1-10)",
        "county": "County",
        "city": "City",
        "state": "State",
        "model_year": "Model Year",
        "make": "Make",
        "model": "Model",
        "electric_vehicle_type": "Electric Vehicle Type",
    },
    "vehicle_specs": {
        "model": "Model",
        "model_year": "Model Year",
        "manufacturer": "Manufacturer",
        "transmission_type": "Transmission Type",
        "engine_type": "Engine Type",
        "engine_size": "Engine Size",
        "category": "Category",
        "fuel": "Fuel",
    },
    "state_population": {"state_name": "STATE", "popestimate2019": "POPESTIMATE2019"},
    "state_codes": {"state_name": "state", "code": "code"},
}

# Vehicle attributes shared by registrations and updates.
DESCRIPTION_COLUMNS = tuple(CSV_HEADERS["registrations"])
DESCRIPTION_SCHEMA = ", ".join(f"{name} string" for name in DESCRIPTION_COLUMNS)

# Required columns: cleaning rejects raw rows that are missing any of these values.
REGISTRATION_REQUIRED = ("state", "model_year", "make", "model")
CATALOG_REQUIRED = ("model", "model_year", "manufacturer")

# Keys for a model and for a model in a given year, and the catalog attributes of each variant.
MODEL_KEY = ("manufacturer", "model_name")
CATALOG_KEY = (*MODEL_KEY, "model_year")
SPECIFICATION_COLUMNS = (
    "transmission_type",
    "engine_type",
    "engine_size",
    "category",
    "fuel",
)

# The two recognized values of electric_vehicle_type.
BATTERY = "Battery Electric"
PLUG_IN = "Plug-in Hybrid"

# A valid five-digit postal code. Truncated and extended codes are not usable as locations.
POSTAL_CODE_PATTERN = "[0-9]{5}"

COUNTY_TABLE_SCHEMA = """
    county string, state string, model_year string, manufacturer string, model_name string,
    electric_vehicle_type string, population bigint, ratio double, transmission_type string,
    engine_type string, engine_size string, category string, fuel string, catalog_matched boolean"""

CITY_TABLE_SCHEMA = """
    vin_prefix string, city string, state string, model_year string, manufacturer string, model_name string,
    electric_vehicle_type string, population bigint, ratio double, transmission_type string,
    engine_type string, engine_size string, category string, fuel string"""

WAREHOUSE_SCHEMA = """
    state string, model_name string, electric_vehicle_type string, model_year string, manufacturer string,
    population bigint, ratio double, transmission_type string, engine_type string, engine_size string,
    category string, fuel string"""


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string, in order."""
    return [field.split()[0] for field in schema.split(",")]


def table_columns(table_name: str) -> list[str]:
    return column_names(TABLE_SCHEMAS[table_name])
