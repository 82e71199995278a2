"""Tests for URL parsing, rule matching and classifier accuracy on held-out data."""

import random

from martwright.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)

RULES = [
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
    UrlRule("a.org", "/f", BLOCK),
]
CASES = {
    "http://Shop.Example.NET/en/A?x=/y#z": (
        "shop.example.net",
        "/en/A",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
    "x://net/": ("net", "/", "net/", BLOCK),
    "http://example.net": ("example.net", "", None, ALLOW),
    "http://example.net?/en/": ("example.net", "", None, ALLOW),
    "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
    "http://planet/": ("planet", "/", None, ALLOW),
    "://É.example.com/de/\n://b/": (
        "É.example.com",
        "/de/\n://b/",
        "example.com/de/",
        BLOCK,
    ),
    "http://a.org/fr/tie": ("a.org", "/fr/tie", "org/fr/", ALLOW),
    "http:///path#x": ("", "/path", None, ALLOW),
    "example.net/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
    f"http://{'a.' * 50_000}net/{'é' * 100_000}": (
        f"{'a.' * 50_000}net",
        f"/{'é' * 100_000}",
        "net/",
        BLOCK,
    ),
}


def generate_labelled_urls(spark, seed, count):
    """Generate synthetic labelled URLs. Blocked URLs have a spam keyword in the host or path."""
    rng, rows = random.Random(seed), []
    for index in range(count):
        parts = ["".join(rng.choices("abcdefghiklmnoprstu", k=6)) for _ in range(2)]
        if blocked := index % 3 == 0:
            parts[index % 2] += rng.choice(["casino", "pills", "-ads-"])
        rows.append((f"https://{parts[0]}.example.org/{parts[1]}", blocked))
    return spark.createDataFrame(
        [*rows, (None, True), ("a://b", None)], "url string, blocked boolean"
    )


def test_url_parsing_and_rule_matching(spark):
    untrained_model = train_url_model(generate_labelled_urls(spark, 0, 0))
    pages_df = spark.createDataFrame(
        [(url, 1, 2) for url in [*CASES] * 2], "url string, host int, _rule int"
    )
    rows = classify_urls(pages_df, RULES, untrained_model).collect()
    assert len(rows) == 2 * len(CASES) and {row["_rule"] for row in rows} == {2}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == CASES
    assert classify_urls(pages_df.limit(0), RULES, untrained_model).isEmpty()


def test_held_out_accuracy_without_python_udf_or_shuffle(spark):
    model = train_url_model(generate_labelled_urls(spark, 1, 900), max_rows=800)
    classified_df = classify_urls(
        generate_labelled_urls(spark, 2, 300).dropna(), [], model
    )
    rows = classified_df.collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in rows) >= 0.97 * len(
        rows
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "Exchange" not in plan


def test_rule_overrides_classifier(spark):
    model = train_url_model(generate_labelled_urls(spark, 1, 300))
    pages_df = spark.createDataFrame(
        [(f"http://casino.example.org/{lang}/casino",) for lang in ("fr", "it")],
        "url string",
    )
    assert [row.verdict for row in classify_urls(pages_df, RULES, model).collect()] == [
        ALLOW,
        BLOCK,
    ]
