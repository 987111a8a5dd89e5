"""Builders for small input tables. All customers, orders and files here are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronage.operators.shaping import create_local_dataframe
from patronage.schema import SUMMARY_COLUMNS
from patronage.sources.tables import SCHEMAS

HEADER = ",".join(SUMMARY_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def frame(spark: SparkSession, schema: str, rows: Sequence[Sequence[Any]]) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def values(spark: SparkSession, numbers: Sequence[float | None]) -> DataFrame:
    """Create a DataFrame with a single double column ``v``."""
    return frame(spark, "v double", [(number,) for number in numbers])


def table(
    spark: SparkSession, name: str, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    return create_local_dataframe(spark, rows, SCHEMAS[name])


def add_parquet_file(
    data_dir: Path, name: str, rows: Sequence[Mapping[str, Any]]
) -> None:
    """Add one Parquet file to an input table."""
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"part-{part_number:03d}.parquet",
    )


def customer(
    master_id: str | None,
    channel: str | None = "web",
    first: str | None = "2020-01-01",
    last: str | None = "2021-01-01",
    orders: tuple[float | None, float | None] = (2.0, 1.0),
    spend: tuple[float | None, float | None] = (20.0, 10.0),
    interests: str | None = "[KADIN]",
) -> dict[str, Any]:
    """Build a customer summary row. ``orders`` and ``spend`` are ``(online, offline)`` pairs."""
    row_values = (master_id, channel, first, last, *orders, *reversed(spend), interests)
    return dict(zip(SUMMARY_COLUMNS, row_values))


def order(
    order_id: int,
    master_id: str | None,
    ordered_at: str | None,
    amount_minor: int | None = 10_000,
    channel: str | None = "web",
    categories: list[str | None] | None = None,
    received_at: str | None = None,
) -> dict[str, Any]:
    return {
        "order_id": order_id,
        "master_id": master_id,
        "order_channel": channel,
        "ordered_at": ordered_at and datetime.fromisoformat(ordered_at),
        "received_at": datetime.fromisoformat(
            received_at or ordered_at or "2021-01-01"
        ),
        "amount_minor": amount_minor,
        "categories": categories,
    }


def update(
    update_id: int,
    change_type: str | None,
    changed_at: str | None,
    row: Mapping[str, Any],
) -> dict[str, Any]:
    return {
        "update_id": update_id,
        "change_type": change_type,
        "changed_at": changed_at and datetime.fromisoformat(changed_at),
        "received_at": datetime(2021, 9, 1),
        **row,
    }


def csv_line(master_id: str, online_orders: str = "2", last: str = "2021-01-01") -> str:
    return (
        f'{master_id},web,2020-01-01,{last},{online_orders},1,10.5,20,"[ERKEK, KADIN]"'
    )
