"""Helpers for building small input tables. All companies, prices and figures are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quarterlight.market import STATEMENT_TYPES
from quarterlight.plans.dataset.features import FEATURE_MEASURES
from quarterlight.plans.model.settings import ModelSettings
from quarterlight.sources.schemas import FLAG_FEATURES, RANK_INPUTS, SCHEMAS

OLD_TIMESTAMP = datetime(2024, 6, 1, tzinfo=timezone.utc)
NEW = datetime(2025, 6, 1, tzinfo=timezone.utc)

SMALL_MODEL_SETTINGS = ModelSettings(
    min_split_rows=50,
    random_forest=replace(ModelSettings.random_forest, trees=2),
    extra_trees=replace(ModelSettings.extra_trees, trees=2),
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def _make_measure_mapping(kind: str, measure: str, key: str, priority: int = 1) -> dict:
    return dict(
        map_key=f"{kind}.{key}",
        statement_type=kind,
        payload_key=key,
        measure=measure,
        priority=priority,
    )


# Each measure maps to the payload key of the same name. The balance sheet total also has a fallback key.
MEASURE_MAP = [
    *[
        _make_measure_mapping(kind, name, name)
        for kind in STATEMENT_TYPES
        for name in [*FEATURE_MEASURES.get(kind, []), "total"]
    ],
    _make_measure_mapping("balance_sheet", "total", "grand_total", priority=2),
]


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except measure_map, which uses MEASURE_MAP."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows = tables.get(name, MEASURE_MAP if name == "measure_map" else [])
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def _to_date(day: date | str | None) -> date | None:
    return date.fromisoformat(day) if isinstance(day, str) else day


def _make_raw_row(ticker: str, **columns) -> dict:
    return {
        "exchange_code": "NYSE",
        "ticker": ticker,
        "source_file_id": 1,
        "row_no": 2,
        **columns,
    }


def make_bar(
    raw_id: int, ticker: str, day: date | str | None, adj_close: float | None, **others
) -> dict:
    price = None if adj_close is None else Decimal(f"{adj_close:.4f}")
    return (
        _make_raw_row(
            ticker,
            raw_price_id=raw_id,
            trade_date=_to_date(day),
            adj_close=price,
            close=price,
        )
        | others
    )


def make_daily_bars(
    start_id: int,
    ticker: str,
    start_date: str,
    prices: Iterable[float | None],
    **others,
) -> list[dict]:
    """Build one price bar per calendar day, beginning on start_date."""
    start = date.fromisoformat(start_date)
    return [
        make_bar(start_id + n, ticker, start + timedelta(n), price, **others)
        for n, price in enumerate(prices)
    ]


def make_statement(
    raw_id: int,
    kind: str,
    ticker: str,
    day: date | str | None,
    payload: Mapping | str,
    **others,
) -> dict:
    text = payload if isinstance(payload, str) else json.dumps(payload)
    fields = {
        "raw_statement_id": raw_id,
        "statement_type": kind,
        "report_date": _to_date(day),
        "period": "quarterly",
    }
    return _make_raw_row(ticker, **fields, payload=text) | others


def make_profile(raw_id: int, ticker: str, **fields) -> dict:
    return _make_raw_row(ticker, raw_profile_id=raw_id, payload="{}") | fields


def make_sheet(path: str, content: str, modified_at: datetime = NEW) -> dict:
    return {
        "file_path": path,
        "modified_at": modified_at,
        "sheet_name": "Sheet1",
        "content": content,
    }


def make_price_sheet(ticker: str, prices: Mapping[str, float]) -> dict:
    lines = "".join(f"{day},{price}\n" for day, price in prices.items())
    return make_sheet(
        f"NYSE/data/{ticker}/price/{ticker}_price.xlsx", f"date,adj_close\n{lines}"
    )


def source_file(
    file_id: int, path: str, loaded_at: datetime = OLD_TIMESTAMP, batch: int = 1
) -> dict:
    metadata = {
        "sheet_name": "Sheet1",
        "file_size_bytes": 1,
        "source_modified_at": loaded_at,
        "loaded_at": loaded_at,
    }
    return {
        "source_file_id": file_id,
        "import_batch_id": batch,
        "file_path": path,
        **metadata,
    }


def make_response(
    response_id: int,
    ticker: str,
    body: str | None,
    status_code: int | None = 200,
    **others,
) -> dict:
    fields = {
        "response_id": response_id,
        "fetched_at": NEW,
        "status_code": status_code,
        "body": body,
    }
    return {"exchange_code": "NYSE", "ticker": ticker, **fields, **others}


def listed(symbol: str | None, **others) -> dict:
    defaults = {
        "exchange_code": "NYSE",
        "exchange_name": "New York Stock Exchange",
        "security_type": "stock",
    }
    return {"symbol": symbol, **defaults, **others}


def make_trainer_lines(rows_per_year: Mapping[int, int]) -> list[dict]:
    """Generate trainer input rows for one quarter per year.

    Returns correlate with earnings yield, and about a third of the other rank inputs are tied at 0.
    """
    rng, rows = random.Random(8), []
    for year, n_rows in rows_per_year.items():
        for company in range(n_rows):
            signal = rng.gauss(0, 1)
            values = {name: rng.randint(0, 1) for name in FLAG_FEATURES}
            values |= {
                name: rng.choice([0, rng.random(), -rng.random()])
                for name in RANK_INPUTS
            }
            values |= {
                "earnings_yield": signal,
                "quick_ratio": 1,
                "target_return": signal + rng.gauss(0, 1.5),
            }
            dates = {
                "report_date": date(year, 3, 31),
                "entry_quarter": date(year, 4, 1),
                "target_trade_date": date(year + 1, 6, 1),
            }
            key = {
                "line_no": len(rows) + 2,
                "exchange_code": "NYSE",
                "ticker": f"T{company}",
            }
            rows.append(
                key | dates | {name: str(value) for name, value in values.items()}
            )
    return rows
