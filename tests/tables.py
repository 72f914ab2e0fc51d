"""Row builders and writers for source tables. All IDs, vendors, carriers and places are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from idpair.sources import schemas
from idpair.sources.schemas import HOME_MONTH, REGION_COLUMNS, Table, homes_table

TABLES = {
    "pairs": schemas.PAIRS,
    "telco": schemas.TELCO,
    "affluence": schemas.AFFLUENCE,
    "lists": schemas.LISTS,
    "homes_my": homes_table("MY", REGION_COLUMNS["MY"]),
    "homes_th": homes_table("TH", REGION_COLUMNS["TH"]),
    "households": schemas.HOUSEHOLDS,
    "cells": schemas.CELLS,
}


def uuid(number: int) -> str:
    """Return a valid UUID that ends with ``number`` in hexadecimal."""
    return f"abcdef00-0000-4000-8000-{number:012x}"


def device(vendor: str | None = "Acme", **fields) -> dict:
    return {"device_vendor": vendor, **fields}


def make_delivery_fields(
    month: int = 202101, market: str = "MY", landed: str = "2021-02-03"
) -> dict:
    return {
        "market": market,
        "data_month": month,
        "landed_at": datetime.fromisoformat(landed),
    }


def pair(old_ifa, new_ifa, old=None, new=None, **delivery) -> dict:
    devices = {"device_old": old or device(), "device_new": new or device()}
    return {
        "old_ifa": old_ifa,
        "new_ifa": new_ifa,
        **devices,
        **make_delivery_fields(**delivery),
    }


def profile(
    ifa, carriers=None, gender=None, age=None, connection=None, requests=1, **delivery
):
    return {
        "ifa": ifa,
        "gender": gender,
        "age_cat": age,
        "cellular_carriers": carriers,
        "connection_type": connection,
        "ad_requests": requests,
        **make_delivery_fields(**delivery),
    }


def band(ifa, affluence, **delivery) -> dict:
    return {
        "ifa": ifa,
        "final_affluence": affluence,
        **make_delivery_fields(**delivery),
    }


def entry(ifa, lifestage="single", month=202101, market="MY") -> dict:
    return {"ifa": ifa, "lifestage": lifestage, "market": market, "data_month": month}


def home(
    ifa,
    geohash=None,
    point=(None, None),
    areas=("R", "D", "A"),
    days=1,
    month=HOME_MONTH,
):
    """Build a home location row compatible with either market's schema."""
    region_fields = {
        column: area
        for columns in REGION_COLUMNS.values()
        for column, area in zip(columns, areas)
    }
    return {
        "ifa": ifa,
        "home_geohash": geohash,
        "home_latitude": point[0],
        "home_longitude": point[1],
        "home_total_days": days,
        "data_month": month,
        **region_fields,
    }


def household(number, members, geohash=None, size=2, market="MY") -> dict:
    return {
        "household_id": number,
        "household_members": members,
        "home_geohash": geohash,
        "household_size": size,
        "market": market,
    }


def make_cell_row(
    geohash, point=(None, None), region="R", area_type="core", market="MY"
) -> dict:
    return {
        "geohash6": geohash,
        "cell_latitude": point[0],
        "cell_longitude": point[1],
        "cell_region": region,
        "area_type": area_type,
        "market": market,
    }


def write_file(path: Path, table: Table, rows: list[dict]) -> None:
    """Write ``rows`` to a single Parquet file using the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all ``TABLES`` to ``data_dir`` and return its path. Omitted tables are written empty."""
    assert rows.keys() <= TABLES.keys()
    for name, table in TABLES.items():
        write_file(data_dir / f"{table.name}.parquet", table, rows.get(name, []))
    return str(data_dir)


def rewrite_parquet_file(path: Path, transform) -> None:
    """Apply ``transform`` to a Parquet file's Arrow table and overwrite the file."""
    pq.write_table(transform(pq.ParquetFile(path).read()), path)


def get_file_mtimes(root_dir: str) -> dict[str, int]:
    """Return the modification time of every file under ``root_dir``, keyed by relative path."""
    files = (path for path in Path(root_dir).rglob("*") if path.is_file())
    return {str(path.relative_to(root_dir)): path.stat().st_mtime_ns for path in files}
