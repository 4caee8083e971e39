"""Test URL rules and the Markov models trained on their verdicts. All URLs are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cartscore.llm.queries import URL_RULES, url_verdicts
from cartscore.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_rules, classify_urls
from tests.llm.samples import frame, collect_sorted, random_texts

LONG_PATH = "/en/" + "x" * 200_000
CASES = [
    (
        "https://A.Example.NET/en/x?q=/",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/#top", "example.net", "/EN/", "net/", BLOCK),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
    ("http://example.net?to=http://b.org/fr/", "example.net", "", None, None),
    ("http://planet/", "planet", "/", None, None),
    ("://org/fr/a\nb", "org", "/fr/a\nb", "org/fr/", ALLOW),
    ("://org/fr/a\nb", "org", "/fr/a\nb", "org/fr/", ALLOW),
    ("http://É.example.com:80/de/", "É.example.com:80", "/de/", None, None),
    (
        "http://example.net" + LONG_PATH,
        "example.net",
        LONG_PATH,
        "example.net/en/",
        ALLOW,
    ),
    ("example.net/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_pages_df(spark, urls):
    return frame(spark, enumerate(urls), "page_id bigint, url string")


def test_classifies_edge_case_urls_by_rule_with_model_fallback(spark):
    pages_df = make_pages_df(spark, (case[0] for case in CASES))
    colliding_df = pages_df.withColumns(
        {name: lit(7) for name in ("host", "verdict", "margin")}
    )
    for row, case in zip(
        collect_sorted(classify_urls(colliding_df, URL_RULES), "page_id"),
        CASES,
        strict=True,
    ):
        model_verdict = ALLOW if row["allow_probability"] >= 0.5 else BLOCK
        assert (row["url"], row["host"], row["path"], row["rule"]) == case[:4]
        assert row["verdict"] == (case[4] or model_verdict)


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule(BLOCK, "org", "/a/"), UrlRule(ALLOW, "b.org")]
    assert (
        apply_rules(make_pages_df(spark, ["http://b.org/a/"]), rules).first().verdict
        == BLOCK
    )


def test_model_classifies_urls_with_no_matching_rule(spark):
    allowed_paths = random_texts(["history/", "science/", "wiki/"], 150, 4)
    blocked_paths = random_texts(["casino-", "bonus777-", "free$$-"], 150, 4)
    urls = [
        "http://new.com/wiki/science/history/",
        "http://new.com/free$$-casino-bonus777-",
    ]
    urls += [f"http://h{n}.org/{path}" for n, path in enumerate(allowed_paths)]
    urls += [f"http://h{n}.biz/{path}" for n, path in enumerate(blocked_paths)]
    rules = [UrlRule(ALLOW, "org"), UrlRule(BLOCK, "biz")]
    benign_row, spam_row, *matched_rows = collect_sorted(
        classify_urls(make_pages_df(spark, urls), rules), "page_id"
    )
    assert (benign_row["rule"], benign_row["verdict"], spam_row["verdict"]) == (
        None,
        ALLOW,
        BLOCK,
    )
    assert np.mean([row["allow_probability"] for row in matched_rows]) == pytest.approx(
        0.5, abs=0.05
    )


def test_defaults_to_allow_without_training_examples(spark):
    [row] = classify_urls(make_pages_df(spark, ["http://a.com/"]), URL_RULES).collect()
    assert (row.verdict, row.allow_probability) == (ALLOW, 0.5)
    assert classify_urls(make_pages_df(spark, []), URL_RULES).isEmpty()


def test_model_agrees_with_rules_on_sample_pages(spark, small_dir):
    matched_rows = url_verdicts(spark, small_dir).filter("rule IS NOT NULL").collect()
    assert (
        np.mean(
            [(r.allow_probability >= 0.5) == (r.verdict == ALLOW) for r in matched_rows]
        )
        > 0.9
    )
