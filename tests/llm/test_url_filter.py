"""Tests for URL rule matching and the underlying Bloom filter cascade."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tabsync.llm.bloom_cascade import build_cascade, contains, key_hashes
from tabsync.llm.queries import SQL_FOLDER, url_verdicts
from tabsync.llm.url_filter import classify_urls
from tabsync.plans.statements import load_sql
from tests.comparing import assert_matches_sql, assert_rows_equal

RULES_SCHEMA = "verdict STRING, host STRING, path STRING"
PAGES_SCHEMA = "page_id BIGINT, url STRING, keys STRING, row STRING, verdict STRING"


def reference_url_verdict(url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("unlisted", None))
    return host, path, rule, verdict


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        url_verdicts(spark, sample_dir), load_sql("judged_urls", SQL_FOLDER), sample_dir
    )


def test_applies_longest_matching_rule_without_join(frame):
    rng = random.Random(1)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "É"], k=rng.randint(1, 4)))

    def random_path():
        return "".join(rng.choices(["/x", "/y", "/X", "/"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(150)
    ]
    urls = [
        f"http://{random_host().replace('b', 'B')}{random_path()}{rng.choice(['', '?q=/x', '#/y'])}"
        for _ in range(1500)
    ]
    urls += [None, "", "a/x", "://", "x://a:80/x", "x://a./x", "x://a\n/x"]
    urls.append("x://" + "a." * 50_000 + "a" + "/x" * 50_000)
    pages = [
        (i % 1000 or None, url, "kept", None, "replaced") for i, url in enumerate(urls)
    ] * 2
    invalid_rules = [
        (None, "a", "/"),
        ("block", None, "/"),
        ("maybe", "a", "/"),
        ("block", "", ""),
        ("block", "a", "b"),
    ]

    classified_df = classify_urls(
        frame(PAGES_SCHEMA, pages),
        frame(RULES_SCHEMA, rules + invalid_rules),
        default="unlisted",
    )
    assert_rows_equal(
        classified_df,
        [(*page[:4], *reference_url_verdict(page[1], rules)) for page in pages],
    )
    assert "Join" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_handles_empty_pages_or_rules(frame):
    page = (1, "http://a/x", None, None, None)
    rule = ("block", "A", None)
    assert classify_urls(frame(PAGES_SCHEMA, []), frame(RULES_SCHEMA, [rule])).isEmpty()
    assert classify_urls(frame(PAGES_SCHEMA, [page]), frame(RULES_SCHEMA, [])).first()[
        -2:
    ] == (None, "allow")
    assert classify_urls(
        frame(PAGES_SCHEMA, [page]), frame(RULES_SCHEMA, [rule])
    ).first()[-2:] == ("a", "block")


def test_cascade_is_exact_over_universe_and_within_size_budget(spark):
    universe_df = spark.range(200_000).selectExpr("id", "string(id) AS key")
    members_df = universe_df.where("id % 20 = 0")
    cascade = build_cascade(members_df, universe_df)
    hashed_keys = universe_df.select(
        "id", key_hashes(col("key")).alias("key")
    ).toArrow()
    assert (
        contains(cascade, hashed_keys["key"].combine_chunks())
        == (hashed_keys["id"].to_numpy() % 20 == 0)
    ).all()
    assert len(cascade) > 2
    assert sum(8 * bits.nbytes for _, bits in cascade) < 13 * 10_000
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(members_df, universe_df, max_bytes=100)
