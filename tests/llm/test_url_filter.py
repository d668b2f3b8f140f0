"""Test URL filter rules and the tree ensemble's accuracy on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from rowpress.llm.url_filter import Rule, UrlModel
from tests.llm import corpus

PAGES = "page_id long, url string"
LABELLED = "page_id long, url string, label int"


def generate_labelled_urls(seed: int) -> list[tuple[int, str, int]]:
    """Generate URLs, labelled as blocked if they have a random host, or both a cheap TLD and many query parameters."""
    rng, rows = random.Random(seed), []
    for page_id in range(600):
        has_random_host, has_cheap_tld, has_many_params = (
            rng.random() < 0.2,
            rng.random() < 0.4,
            rng.random() < 0.4,
        )
        domain = (
            f"{rng.getrandbits(64):016x}"
            if has_random_host
            else rng.choice(["news", "library", "cooking-school"])
        )
        query = "&".join(
            f"p{n}=v"
            for n in range(rng.randint(4, 7) if has_many_params else rng.randint(0, 2))
        )
        url = f"https://{domain}.{'test' if has_cheap_tld else 'example'}{'/page' * rng.randint(0, 4)}?{query}"
        rows.append(
            (page_id, url, int(has_random_host or has_cheap_tld and has_many_params))
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_urls(1) + [
        (None, None, 1),
        (1, "https://news.example/", None),
    ]
    return UrlModel.train(corpus.frame(spark, rows, LABELLED), n_trees=4)


def test_held_out_accuracy_without_python_udfs(spark, model):
    rows = generate_labelled_urls(2)
    predictions_df = model.judge(corpus.frame(spark, rows, LABELLED))
    assert sum(
        (row.verdict == "block") == rows[row.page_id][2]
        for row in predictions_df.collect()
    ) > 0.98 * len(rows)
    assert "Python" not in corpus.physical_plan(
        predictions_df
    ) and "Arrow" not in corpus.physical_plan(predictions_df)


def test_longest_matching_rule_takes_precedence(spark, model):
    rules = [
        Rule("block", "net", "/"),
        Rule("allow", "example.net", "/en/"),
        Rule("allow", "org", "/fr/"),
    ]
    cases = [
        (
            "https://WWW.Example.NET/en/1?x=/de/#y",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("x://É.org/fr/\n://b", "É.org", "/fr/\n://b", "org/fr/", "allow"),
        ("http://example.net?q=/", "example.net", "", None, None),
        ("http://example.net:80/", "example.net:80", "/", None, None),
        ("http://planet/" + "a" * 100_000, "planet", "/" + "a" * 100_000, None, None),
        ("example.net/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = [(page_id, case[0]) for page_id, case in enumerate(cases)]
    predictions = model.judge(corpus.frame(spark, pages * 2, PAGES), rules).collect()
    assert len(predictions) == 2 * len(cases)
    for row in predictions:
        _, host, path, rule, verdict = cases[row.page_id]
        assert row[1:5] == (
            host,
            path,
            rule,
            verdict or ("block" if row.block_chance > 0.5 else "allow"),
        )


def test_empty_input(spark):
    untrained = UrlModel.train(corpus.frame(spark, [], LABELLED))
    assert (
        untrained.judge(corpus.frame(spark, [(None, "a://b")], PAGES)).first().verdict
        == "allow"
    )
    assert untrained.judge(corpus.frame(spark, [], PAGES)).isEmpty()
