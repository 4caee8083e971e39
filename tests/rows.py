"""Builders for small test tables. All data is synthetic, and much of it is deliberately dirty."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cartscore.schemas import MEASURES, ORDER_TIMESTAMP_COLUMNS, TABLE_SCHEMAS
from cartscore.session import create_small_df

Rows = Iterable[Mapping[str, Any]]

EDGE_CASE_TEXTS = (
    " leading and trailing ",
    "\ttabs\t",
    " ",
    "a,b",
    '"',
    '""',
    '"quoted"',
    'say "hi", then "bye"',
    "back\\slash",
    "ends in backslash \\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo",
    "\n",
    "\r\n",
    "lone\rreturn",
    '",\n"',
    "# no comment",
    "nul\0inside",
    "😀 cafe\u0301",
    "\ufeffmark",
    "na",
    "NA ",
    "long " * 5000,
)


def frame(spark: SparkSession, table: str, rows: Rows) -> DataFrame:
    """Create a DataFrame with the table's schema, filling omitted columns with null."""
    return create_small_df(spark, rows, TABLE_SCHEMAS[table])


def write_rows(path: Path, table: str, rows: Rows) -> str:
    """Write rows to a single Parquet file using the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table])), path
    )
    return str(path)


def write_data_dir(data_dir: Path, **tables: Rows) -> str:
    """Write the given tables to a data directory; all other tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def make_profile(customer_key: str, **overrides: Any) -> dict[str, Any]:
    """Build a complete customer profile from typical defaults and the given overrides."""
    defaults = dict(
        zip(MEASURES, (1, 80.0, 80.0, 1.0, 1.0, 5.0, 0.0, 9.0, 0.0, 1.0, 200, 200))
    )
    return (
        {"customer_unique_id": customer_key, "region": "Sul", "propenso_credito": 0}
        | defaults
        | overrides
    )


def make_request(
    request_id: int, body: Any, sent_at: datetime = datetime(2018, 10, 2)
) -> dict[str, Any]:
    """Build a request log row, serialising the body as JSON if it is a dict."""
    payload = json.dumps(body) if isinstance(body, dict) else body
    return {"request_id": request_id, "sent_at": sent_at, "body": payload}


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict[str, Any]]]:
    """Generate all tables except checkpoints, with nulls, duplicates, orphan rows and hot keys."""
    rng = random.Random(seed)
    tables = _generate_dirty_raw_tables(rng)
    tables["score_requests"] = [
        _generate_dirty_request(rng, request_id) for request_id in range(150)
    ]
    for name in (
        "shop_orders",
        "order_items",
        "order_payments",
        "order_reviews",
        "score_requests",
    ):
        rows = tables[name]
        rows += rng.sample(rows, 10) + [rows[0]] * (len(rows) // 2)
        rng.shuffle(rows)
    same_feature_profiles = [
        make_profile(f"twin{n}", propenso_credito=int(n % 9 == 0)) for n in range(100)
    ]
    return tables | {
        "stored_profiles": [_generate_dirty_profile(rng, n) for n in range(200)]
        + same_feature_profiles
    }


def _random_skewed_key(rng: random.Random, prefix: str, num_keys: int) -> str | None:
    """Sample a key: the hot key about a third of the time, occasionally an unknown key or null."""
    uniform_keys = [f"{prefix}{rng.randrange(num_keys)}" for _ in range(10)]
    return rng.choice([f"{prefix}0"] * 6 + uniform_keys + [f"{prefix}?", None])


def _random_dirty_timestamp(rng: random.Random) -> str | None:
    timestamp = datetime(2017, 9, 1) + timedelta(hours=rng.randrange(410 * 24))
    edge_cases = ["2018-07-01 00:00:00", "2018-10-01 00:00:00", "2017-10-15 00:30:00"]
    malformed = [
        None,
        "soon",
        "2018-02-30 10:00:00",
        "2018-03-01",
        " 2018-03-01 10:00:00",
        "NA",
    ]
    return rng.choice([str(timestamp)] * 25 + edge_cases + malformed)


def _generate_dirty_raw_tables(rng: random.Random) -> dict[str, list[dict[str, Any]]]:
    choice = rng.choice
    prices = [29.9, 89.7, 0.1, 0.2, 0.0, 1234.56, None]
    rows_by_table = {
        "shop_customers": [
            (
                f"c{n}",
                _random_skewed_key(rng, "p", 40) if n else "p1",
                choice([1, 1, 2, 3, 4, 5, 99, None]),
            )
            for n in range(90)
        ],
        "shop_orders": [
            (
                f"o{n}",
                _random_skewed_key(rng, "c", 90),
                "delivered",
                *(_random_dirty_timestamp(rng) for _ in ORDER_TIMESTAMP_COLUMNS),
            )
            for n in range(120)
        ],
        "order_items": [
            (
                _random_skewed_key(rng, "o", 120) or "o?",
                n,
                _random_skewed_key(rng, "x", 9),
                _random_skewed_key(rng, "s", 3),
            )
            + (choice(prices), choice(prices))
            for n in range(250)
        ],
        "order_payments": [
            (_random_skewed_key(rng, "o", 120) or "o?", n)
            + (
                choice(
                    [
                        "credit_card",
                        "credit_card",
                        "boleto",
                        "CREDIT_CARD",
                        " voucher",
                        None,
                    ]
                ),
            )
            + (choice([-1, 0, 1, 10, None]), choice([*prices, -29.9]))
            for n in range(250)
        ],
        "order_reviews": [
            (f"r{n % 150}", _random_skewed_key(rng, "o", 120))
            + (
                choice(
                    [
                        "1",
                        "2",
                        "5",
                        "0",
                        "10",
                        "2.5",
                        " 4 ",
                        "4,5",
                        "NaN",
                        "1e0",
                        "good",
                        None,
                    ]
                ),
            )
            + (choice([None, "", "title"]), choice([None, "", "NA", *EDGE_CASE_TEXTS]))
            + (_random_dirty_timestamp(rng), _random_dirty_timestamp(rng))
            for n in range(200)
        ],
        "products": [
            (f"x{n}", category)
            for n, category in enumerate(
                ["a", "b", "c", "d", "A", " a", "new", None, "a"]
            )
        ],
        "sellers": [(f"s{n}", n, None, "SP") for n in range(3)],
        "geolocation": [
            (
                zip_prefix,
                choice([-23.5, -3.25, 80.0, None]),
                None if zip_prefix == 4 else -46.5,
                "x",
                state,
            )
            for zip_prefix, states in [
                (1, ["SP"] * 20),
                (2, ["RS", "BA"]),
                (3, ["sp", "SC"]),
                (4, ["AM", "AM"]),
                (5, ["DF", None, "XX"]),
                (None, ["SP", "SP "]),
            ]
            for state in states
        ],
        "category_translation": [
            ("a", "art"),
            ("b", "books"),
            ("c", "books"),
            ("d", "unknown"),
        ],
    }
    return {
        table: [dict(zip(TABLE_SCHEMAS[table].names, row)) for row in rows]
        for table, rows in rows_by_table.items()
    }


def _generate_dirty_profile(rng: random.Random, index: int) -> dict[str, Any]:
    order_count = rng.choice([1, 1, 2, 3, 8, 40])
    avg_order_value = round(rng.expovariate(0.01), 2)
    max_order_value = avg_order_value * (
        1 if order_count == 1 else rng.choice([1.1, 2, 5])
    )
    row = make_profile(
        f"{rng.choice(['p', 'P', 'é', '😀', 'ﬁ', 'a, "b"'])}{index}",
        total_ordenes=order_count,
        ticket_promedio_historico=avg_order_value,
        ticket_maximo=1e7 if index == 5 else max_order_value,
        cuotas_maximas_historico=rng.choice([0.0, 9.0, 10.0]),
        reviews_negativas=rng.choice([0.0, 0.0, 3.0, 4.0]),
        retrasos_promedio=rng.choice([0.0, 1 / 3, 12.0]),
        antiguedad_dias=rng.choice([0, 29, 45, 700]),
        region=rng.choice(
            ["Sudeste", "Sudeste", "Norte", "sudeste", " Sul", "", "São", None]
        ),
        primera_compra=rng.choice([datetime(2017, 10, 15, 0, 30, 0, 999999), None]),
        propenso_credito=int(max_order_value > 1.5 * avg_order_value),
    )
    return row | dict.fromkeys(
        rng.sample(MEASURES, rng.choice([0] * 10 + [1, 1, 3, 12]))
    )


def _generate_dirty_request(rng: random.Random, request_id: int) -> dict[str, Any]:
    fields = {
        k: v
        for k, v in _generate_dirty_profile(rng, request_id).items()
        if k in (*MEASURES, "region")
    }
    body = {k: v for k, v in fields.items() if v is not None}
    body["customer_unique_id"] = _random_skewed_key(rng, "p", 60)
    if request_id % 3 == 1:
        body[rng.choice(list(fields))] = rng.choice(
            [None, "4", " 2.5 ", True, "x", [1], 4.5]
        )
    payload = json.dumps(body)
    malformed = [None, "", payload[:-9], f"[{payload}]"] if request_id else []
    sent_at = datetime(2018, 10, 1) + timedelta(hours=12 * rng.randrange(8))
    return make_request(request_id, rng.choice([payload] * 20 + malformed), sent_at)
