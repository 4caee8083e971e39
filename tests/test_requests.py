"""Test request validation and responses with synthetic bodies, many deliberately invalid."""

import json
from pathlib import Path

from pyspark.sql.functions import avg, expr

from cartscore.functions.request_bodies import parse_flat_body, with_parsed_body
from cartscore.jobs.scoring import answer_requests
from cartscore.operators import requests
from cartscore.plans.inputs import model_path
from cartscore.schemas import MEASURES, CUSTOMER_KEY, RESPONSE_SCHEMA
from cartscore.sources.tables import read_table
from tests.comparing import index_by_key, to_records
from tests.rows import frame, make_request, write_rows

VALID_BODY = '{"customer_unique_id": "p"}'


def with_members(members: str) -> str:
    return f'{{"customer_unique_id": "p", {members}}}'


def validate(spark, bodies) -> list[dict]:
    requests_df = frame(
        spark,
        "score_requests",
        [make_request(n, body) for n, body in enumerate(bodies)],
    )
    results = index_by_key(requests.validate_requests(requests_df), "request_id")
    return [results[request_id] for request_id in range(len(results))]


def test_body_must_be_exactly_one_json_object(spark):
    malformed = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        f"[{VALID_BODY}]",
        VALID_BODY[:-1],
    ]
    malformed += [
        VALID_BODY + suffix
        for suffix in ("x", "}", "]", ",", VALID_BODY, f",{VALID_BODY}", "\0")
    ]
    malformed += [
        f'{VALID_BODY},{{"seal":"0"}}]',
        VALID_BODY.replace('"', "'"),
        '{customer_unique_id: "p"}',
    ]
    malformed_values = (
        "NaN",
        "Infinity",
        "01",
        "1.",
        ".5",
        "+1",
        "True",
        "[1,]",
        '"\\x"',
        '"\n"',
        "",
    )
    for name in ("ticket_maximo", "other"):
        malformed += [with_members(f'"{name}": {value}') for value in malformed_values]
    malformed += map(
        with_members, ("", '/* note */ "other": 1', '"region": "unclosed\n')
    )
    for body, row in zip(malformed, validate(spark, malformed), strict=True):
        assert (row["status"], row["bad_field"], row["body"]) == (
            "malformed",
            None,
            body,
        )


def test_reports_first_invalid_field(spark):
    bad_field_by_body = {
        "{}": CUSTOMER_KEY,
        '{"Customer_Unique_Id": "p"}': CUSTOMER_KEY,
        '{"other": {"customer_unique_id": "p"}}': CUSTOMER_KEY,
        '{"region": 1, "customer_unique_id": 7}': CUSTOMER_KEY,
        with_members('"customer_unique_id": null'): CUSTOMER_KEY,
        with_members(
            '"region": 1, "antiguedad_dias": "x", "ticket_maximo": {}'
        ): "ticket_maximo",
        with_members('"region": null'): "region",
        with_members('"region": true'): "region",
        with_members('"region": ["Sul"]'): "region",
        with_members('"region": "Sul", "region": {"a": 1, "a": 2}'): "region",
    }
    results = [
        (row["status"], row["bad_field"]) for row in validate(spark, bad_field_by_body)
    ]
    assert results == [("invalid", field) for field in bad_field_by_body.values()]


def test_measures_must_be_finite_numbers_in_supported_formats(spark):
    accepted = {
        "2.5": 2.5,
        "-1E2": -100,
        "1e-400": 0,
        "true": 1,
        "false": 0,
        "1" + "0" * 60: 1e60,
    }
    accepted |= {'" +.5e1 "': 5, '"7."': 7, '"007"': 7, '"\\u0034"': 4}
    accepted |= {"0.1234567890123456789": 0.1234567890123456789}
    rejected = [
        "null",
        "1e400",
        '"1e400"',
        '"NaN"',
        '"inf"',
        '"true"',
        '""',
        '" "',
        '"4d"',
        '"0x1"',
    ]
    rejected += [
        '"1_0"',
        '"4,5"',
        '"\\t4"',
        '"\\"4\\""',
        '"٤"',
        "[4]",
        '{"a": 1, "a": 2}',
    ]
    expected = accepted | dict.fromkeys(rejected)
    rows = validate(
        spark, [with_members(f'"ticket_maximo": {value}') for value in expected]
    )
    assert dict(zip(expected, (row["ticket_maximo"] for row in rows))) == expected
    assert [row["status"] == "ok" for row in rows] == [
        value in accepted for value in expected
    ]


def test_order_count_must_be_64_bit_integer(spark):
    expected = {"4.0": 4, '"4e0"': 4, "true": 1, "-3": -3, "1e18": 10**18}
    expected |= {str(number): number for number in (2**53 + 1, 2**63 - 1, -(2**63))}
    expected |= {f'" {2**62 + 1}"': 2**62 + 1}
    expected |= dict.fromkeys(
        ["4.5", '"4.5"', "1e19", "1e300", str(2**63), str(-(2**63) - 1)]
    )
    rows = validate(
        spark, [with_members(f'"total_ordenes": {value}') for value in expected]
    )
    assert dict(zip(expected, (row["total_ordenes"] for row in rows))) == expected


def test_missing_fields_use_defaults_and_duplicate_keys_use_last_value(spark):
    duplicates = '"region": 1, "region": " S\\u00e3o ", '
    duplicates += '"ticket_maximo": null, "ticket_\\u006daximo": 9'
    ignored = '"seal": 1, "Region": 1, "other": {"region": 1, "region": [null]}'
    minimal, populated = validate(
        spark, [f"\r\n\t {VALID_BODY} \n", with_members(f"{duplicates}, {ignored}")]
    )
    defaults = dict.fromkeys(MEASURES, 0) | {
        "total_ordenes": 1,
        "score_promedio_historico": 3,
    }
    assert (
        defaults | {"region": "Desconocido", "defaulted": 13}
    ).items() <= minimal.items()
    assert (
        populated["region"],
        populated["ticket_maximo"],
        populated["defaulted"],
    ) == (" São ", 9, 11)


def test_typical_bodies_are_parsed_without_python_fallback(spark, small_dir):
    requests_df = read_table(spark, small_dir, "score_requests")
    is_parsed_natively = parse_flat_body("body")[CUSTOMER_KEY].isNotNull()
    valid_df = with_parsed_body(requests_df).filter("parsed.status = 'ok'")
    assert valid_df.agg(avg(is_parsed_natively.cast("int"))).first()[0] > 0.9


def test_adversarial_bodies_do_not_fail_job(spark):
    expected = {
        "[" * 200_000: "malformed",
        with_members(f'"ticket_maximo": {"9" * 400}'): "invalid",
        with_members(f'"ticket_maximo": "{"9" * 50_000}x"'): "invalid",
        with_members(f'"total_ordenes": "1e{"9" * 30}"'): "invalid",
        with_members(f'"total_ordenes": "0e{"9" * 30}"'): "ok",
        with_members('"region": "\\ud800"'): "ok",
        with_members(f'"other": {"9" * 5000}'): "ok",
        with_members(f'"total_ordenes": {"9" * 5000}'): "invalid",
        with_members(f'"other": {"[" * 200_000}{{"]": 1}}{"]" * 200_000}'): "ok",
        with_members(f'"region": {"[" * 200_000}{"]" * 200_000}'): "invalid",
        with_members(f'"other": {"[" * 200_000}1,{"]" * 200_000}'): "malformed",
    }
    assert [row["status"] for row in validate(spark, expected)] == list(
        expected.values()
    )
    requests_df = frame(spark, "score_requests", [make_request(1, None)])
    invalid_utf8_df = requests_df.withColumn("body", expr("string(X'7BFF7D')"))
    assert requests.validate_requests(invalid_utf8_df).select("status").first() == (
        "malformed",
    )


def test_extreme_values_produce_valid_responses(spark, checkpoint):
    extreme_bodies = [
        {
            CUSTOMER_KEY: "p",
            **dict.fromkeys(MEASURES, value),
            "total_ordenes": order_count,
        }
        for value in (1.7e308, -1.7e308, 5e-324)
        for order_count in (2**63 - 1, -(2**63))
    ]
    requests_df = frame(
        spark,
        "score_requests",
        [make_request(n, body) for n, body in enumerate(extreme_bodies)],
    )
    responses = to_records(
        requests.build_responses(requests.validate_requests(requests_df), checkpoint)
    )
    assert len(responses) == len(extreme_bodies)
    assert all(
        None not in row.values() and 0 <= row["probabilidad"] <= 1 for row in responses
    )


def test_job_deduplicates_requests_and_quarantines_rejects(
    spark, tiny_dir, tmp_path: Path
):
    rows = [
        make_request(1, {CUSTOMER_KEY: " Zoë "}),
        make_request(2, "{"),
        make_request(3, {CUSTOMER_KEY: 3}),
    ] * 2
    log_path = write_rows(tmp_path / "log.parquet", "score_requests", rows)
    output_dir = tmp_path / "out"
    answer_requests(spark, log_path, model_path(tiny_dir), str(output_dir))
    files = output_dir.glob("responses/*.json")
    [response] = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert list(response) == RESPONSE_SCHEMA.names
    assert (response["request_id"], response[CUSTOMER_KEY]) == (1, " Zoë ")
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine")).drop("sent_at")
    assert sorted(quarantine_df.collect()) == [
        (2, "malformed", None, "{"),
        (3, "invalid", CUSTOMER_KEY, rows[2]["body"]),
    ]
