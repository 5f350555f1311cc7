"""Factories for synthetic raw rows, with defaults so that tests specify only the relevant values."""

import itertools
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from registry_mart.schemas import CSV_HEADERS, TABLE_SCHEMAS
from registry_mart.sources.tables import RawInputs, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

DEFAULT_POPULATION_ROWS = [
    {"state_name": "Alder", "popestimate2019": "750", "lat": "40", "lon": "-100"},
    {"state_name": "Birch", "popestimate2019": "250", "lat": "30", "lon": "-90"},
]
DEFAULT_STATE_CODE_ROWS = [
    {"state_name": "Alder", "code": "AA"},
    {"state_name": "Birch", "code": "BB"},
]

DEFAULT_VEHICLE = {
    "vin_prefix": "VIN0000001",
    "county": "Elm",
    "city": "Oakton",
    "state": "AA",
    "model_year": "2020",
    "make": "ACME",
    "model": "BOLT",
    "electric_vehicle_type": "Battery Electric",
}

_id_counter = itertools.count(1_000_001)


def utc_timestamp(text: str) -> datetime:
    """Parse a string such as ``2020-03-01`` or ``2020-03-01 12:30`` as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_registration(**overrides) -> dict:
    row_id = next(_id_counter)
    timestamps = {
        "registered_at": utc_timestamp("2020-01-10"),
        "received_at": utc_timestamp("2020-01-11"),
    }
    return {
        "record_id": row_id,
        "vehicle_id": row_id,
        **DEFAULT_VEHICLE,
        **timestamps,
        **overrides,
    }


def update(vehicle_id: int, changed_at: str, **overrides) -> dict:
    timestamps = {
        "changed_at": utc_timestamp(changed_at),
        "received_at": utc_timestamp(changed_at),
    }
    return {
        "update_id": next(_id_counter),
        "vehicle_id": vehicle_id,
        "change_kind": "change",
        **DEFAULT_VEHICLE,
        **timestamps,
        **overrides,
    }


def make_vehicle_spec(**overrides) -> dict:
    defaults = {
        "model": "Bolt",
        "model_year": "2020",
        "manufacturer": "Acme",
        "fuel": "Electric",
    }
    return {"spec_id": next(_id_counter), **defaults, **overrides}


def delivery(
    file_id: int, content: str | None, received_at: str = "2020-01-01"
) -> dict:
    return {
        "file_id": file_id,
        "file_name": f"{file_id}.csv",
        "received_at": utc_timestamp(received_at),
        "content": content,
    }


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, ARROW_TYPES[data_type]) for column, data_type in fields]),
    )


def make_dataframe(
    spark: SparkSession, rows: Sequence[dict], table_name: str = "registrations"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_raw_inputs(
    spark: SparkSession, registrations: Sequence[dict], **tables: Sequence[dict]
) -> RawInputs:
    """Build the four raw inputs, defaulting to two states and one spec for the default vehicle."""
    rows_by_table = {
        "vehicle_specs": [make_vehicle_spec()],
        "state_population": DEFAULT_POPULATION_ROWS,
        "state_codes": DEFAULT_STATE_CODE_ROWS,
        **tables,
    }
    rows_by_table["registrations"] = registrations
    return RawInputs(
        **{
            name: make_dataframe(spark, rows_by_table[name], name)
            for name in CSV_HEADERS
        }
    )


def write_raw_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all raw tables to ``folder`` as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()
