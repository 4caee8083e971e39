"""Fuzz tests for CSV files and request bodies, using synthetic, deliberately malformed text."""

import json
import math
import random
import re
from typing import Any

from cartscore.functions.request_bodies import REQUEST_FIELDS, REQUEST_DEFAULTS
from cartscore.operators.requests import validate_requests
from cartscore.schemas import MEASURES, CUSTOMER_KEY, RAW_TABLE_SCHEMAS
from cartscore.sources.csv_exports import NULL_MARKERS, read_export, write_csv
from cartscore.sources.profile_store import (
    export_documents,
    read_documents,
    save_profiles,
)
from tests.comparing import assert_same_rows, index_by_key
from tests.rows import frame, make_profile, make_request

CASES = 5000
PIECES = [*'""\\,\n\r \t#\'aé\0\x1a\x85\u2028\ufeff\uffff😀', "\r\n", "NA"]
DECIMAL = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def random_text(rng: random.Random, tokens=PIECES) -> str:
    return "".join(rng.choices(tokens, k=rng.randrange(1, 6)))


def test_random_text_round_trips_through_csv_export(spark, tmp_path):
    rng = random.Random(1)
    columns = RAW_TABLE_SCHEMAS["order_reviews"].names
    rows = [{name: random_text(rng) for name in columns} for _ in range(CASES)]
    rows[9]["review_comment_message"] = "".join(rng.choices(PIECES, k=1_500_000))
    write_csv(frame(spark, "order_reviews", rows), str(tmp_path))
    expected = [
        {k: None if v in NULL_MARKERS else v for k, v in row.items()} for row in rows
    ]
    assert_same_rows(read_export(spark, str(tmp_path), "order_reviews"), expected)


def test_random_profiles_round_trip_through_backup_and_document_export(spark, tmp_path):
    rng = random.Random(2)
    columns = (CUSTOMER_KEY, "region", "ticket_maximo")
    rows = [
        make_profile(
            random_text(rng),
            region=random_text(rng),
            ticket_maximo=math.ldexp(rng.uniform(-1, 1), rng.randrange(-1070, 1024)),
        )
        for _ in range(CASES)
    ]
    profiles_df = frame(spark, "stored_profiles", rows)
    (tmp_path / "file").touch()
    saved = save_profiles(
        profiles_df, str(tmp_path / "file" / "store"), str(tmp_path / "backup")
    )
    export_documents(profiles_df, str(tmp_path / "documents"))
    expected = sorted(profiles_df.select(*columns).collect())
    for reloaded_df in (
        saved.profiles,
        read_documents(spark, str(tmp_path / "documents")),
    ):
        assert sorted(reloaded_df.select(*columns).collect()) == expected


def random_body(rng: random.Random) -> str:
    def random_value() -> str:
        numeric_text = random_text(rng, "0123456789" * 2 + "+-..eE ")
        edge_cases = [
            None,
            True,
            False,
            [],
            {"region": 1},
            numeric_text,
            random_text(rng),
        ]
        valid_numbers = [str(rng.randrange(9)), repr(rng.gauss(0, 99))]
        return rng.choice(
            [*valid_numbers, numeric_text, json.dumps(rng.choice(edge_cases))]
        )

    names = rng.choices(
        [*REQUEST_FIELDS, "total_ordenes", "other", "seal"], k=rng.randrange(4)
    )
    members = [f'"{CUSTOMER_KEY}": {json.dumps(random_text(rng), ensure_ascii=False)}']
    body = (
        "{" + ",".join(members + [f'"{name}":{random_value()}' for name in names]) + "}"
    )
    if rng.random() < 0.3:
        position = rng.choice([0, len(body), rng.randrange(len(body))])
        noise = rng.choice([*PIECES, *"{}[]:", ""])
        return body[:position] + noise + body[position + rng.randrange(2) :]
    return body


def parse_member_value(name: str, value: Any) -> Any:
    if name not in MEASURES:
        return value if isinstance(value, str) else None
    if not (
        isinstance(value, int | float)
        or isinstance(value, str)
        and DECIMAL.fullmatch(value)
    ):
        return None
    number = float(value)
    fits_type = name != "total_ordenes" or number.is_integer() and abs(number) < 2**63
    return number if math.isfinite(number) and fits_type else None


def compute_expected_validation(body: str) -> dict[str, Any]:
    try:
        payload = json.loads(body)
    except ValueError:
        return {"status": "malformed", "bad_field": None}
    values = {
        name: parse_member_value(name, (REQUEST_DEFAULTS | payload).get(name))
        for name in REQUEST_FIELDS
    }
    if invalid_fields := [name for name, value in values.items() if value is None]:
        return {"status": "invalid", "bad_field": invalid_fields[0]}
    return {
        "status": "ok",
        "defaulted": len(set(REQUEST_FIELDS) - set(payload)),
        **values,
    }


def test_validation_matches_python_reference_implementation(spark):
    rng = random.Random(3)
    bodies = [random_body(rng) for _ in range(CASES)]
    requests_df = frame(
        spark,
        "score_requests",
        [make_request(n, body) for n, body in enumerate(bodies)],
    )
    actual = index_by_key(validate_requests(requests_df), "request_id")
    assert {row["status"] for row in actual.values()} == {"ok", "invalid", "malformed"}
    for request_id, body in enumerate(bodies):
        expected = compute_expected_validation(body)
        assert {name: actual[request_id][name] for name in expected} == expected, repr(
            body
        )
