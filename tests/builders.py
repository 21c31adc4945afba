"""Builders for small test tables. All funds, AMCs and prices are synthetic."""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from navmill.operators import returns, schemes
from navmill.sources import schemas

START = dt.date(2024, 1, 1)
PROFILE_METRICS = "scheme_code bigint, cagr_3y double, annualized_volatility double, maximum_drawdown double"
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(value: str | int) -> dt.date:
    """Convert an ISO string or a day offset from :data:`START` to a date."""
    return (
        dt.date.fromisoformat(value)
        if isinstance(value, str)
        else START + dt.timedelta(value)
    )


def to_price(value) -> Decimal | None:
    return None if value is None else Decimal(f"{value:.4f}")


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that actions need no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def create_daily_prices(spark: SparkSession, histories: dict) -> DataFrame:
    """Create prices per scheme code from a list (consecutive days) or dict (:func:`day` keys)."""
    rows = [
        (code, day(nav_date), to_price(nav))
        for code, history in histories.items()
        for nav_date, nav in (
            history.items() if isinstance(history, dict) else enumerate(history)
        )
    ]
    return create_df(
        spark, "scheme_code bigint, nav_date date, nav decimal(18,4)", rows
    )


def daily_returns(spark: SparkSession, histories: dict) -> DataFrame:
    return returns.daily_returns(create_daily_prices(spark, histories))


def scheme(code: int | None, **cells) -> dict:
    """A raw master row: an active Direct Growth equity scheme unless ``cells`` say otherwise."""
    defaults = {
        "scheme_code": code,
        "scheme_name": f"Fund {code}",
        "amc": "Alder",
        "category": "Diversified",
        "category_group_clean": "Equity Scheme",
        "scheme_plan": "Direct",
        "scheme_option": "Growth",
        "is_active": True,
    }
    return dict.fromkeys(schemas.SCHEME_MASTER) | defaults | cells


def nav_row(code, nav_date, nav, isin=None) -> tuple:
    """Build a raw price row. ``nav_date`` is a raw string or a day offset from :data:`START`."""
    date_str = day(nav_date).isoformat() if isinstance(nav_date, int) else nav_date
    return code, date_str, None if nav is None else str(nav), None, isin


def feed_row(feed_id: int, hours: int, code, nav_date, nav) -> tuple:
    """Build a raw feed message received ``hours`` hours after :data:`START`."""
    received_at = dt.datetime.combine(START, dt.time(), dt.timezone.utc) + dt.timedelta(
        hours=hours
    )
    return feed_id, received_at, *nav_row(code, nav_date, nav)[:3]


def create_raw_table(name: str, rows) -> pa.Table:
    columns = schemas.TABLES[name]
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def raw(spark: SparkSession, name: str, rows) -> DataFrame:
    return spark.createDataFrame(create_raw_table(name, rows))


def master(spark: SparkSession, *rows: dict) -> DataFrame:
    return schemes.typed_schemes(raw(spark, "scheme_master", rows))


def universe(spark: SparkSession, *codes: int) -> DataFrame:
    return schemes.fund_universe(master(spark, *map(scheme, codes)))


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables to ``data_dir``; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            create_raw_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_large_tables(data_dir: Path, megabytes: int) -> str:
    """Write a dataset of 1,200 prices for one scheme, padded to ``megabytes`` with random names."""
    rng, num_days = random.Random(3), 1200
    name_bytes = (megabytes << 20) // num_days // 2
    rows = [
        (1, str(day(n)), str(100 + n % 7), rng.randbytes(name_bytes).hex(), None)
        for n in range(num_days)
    ]
    return write_tables(data_dir, nav_history=rows, scheme_master=[scheme(1)])


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_key(df: DataFrame, key: str = "scheme_code") -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key
