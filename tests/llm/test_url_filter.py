"""Test URL rules on hand-written cases, features against plain Python, and the model on held-out URLs. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest

from cabrank.llm import queries
from cabrank.llm.sql_boosting import fit_boosted_trees
from cabrank.llm.url_filter import (
    apply_rules,
    fit_url_classifier,
    classify_urls,
    label_by_host_words,
    parse_urls,
)
from cabrank.sources.inputs import create_local_df
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import get_physical_plan, collect_sorted_tuples

URL_RULE_CASES = [
    (None, "", "", None),
    ("example.com/en/", "", "", None),
    ("http://example.com", "example.com", "", None),
    ("http://example.com?x=/en/", "example.com", "", None),
    ("http://example.com/en", "example.com", "/en", "com/"),
    ("http://EXAMPLE.com/EN/", "example.com", "/EN/", "com/"),
    ("https://a.Example.com/en/x#y?z", "a.example.com", "/en/x", "example.com/en/"),
    (
        "https://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("https://badexample.com/en/", "badexample.com", "/en/", "com/"),
    ("https://example.com:80/en/", "example.com:80", "/en/", None),
    ("x://net/fr/a://b\nc", "net", "/fr/a://b\nc", "net/fr/"),
    ("://É.internet/es/", "É.internet", "/es/", None),
]


def make_pages_df(spark, rows):
    schema = {"page_id": "bigint", "url": "string", "verdict": "string"}
    return create_local_df(spark, [(*row, None)[:3] for row in rows], schema)


def make_labelled_rows(page_ids):
    """Yield labelled URL rows. Blocked URLs have a .invalid TLD, or both a random hex path and over two query parameters."""
    for page_id in page_ids:
        rng = random.Random(page_id)
        tld = rng.choice(["example", "test", "invalid"])
        has_hex_path = rng.random() < 0.5
        num_params = rng.randrange(6)
        path = (
            rng.randbytes(12).hex()
            if has_hex_path
            else generate_text(page_id, 3).replace(" ", "/")
        )
        url = f"https://{generate_text(-page_id, 1)}.{tld}/{path}?{'&'.join(['k=v'] * num_params)}"
        yield page_id, url, (
            "block"
            if tld == "invalid" or (has_hex_path and num_params > 2)
            else "allow"
        )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_rows(range(1500)),
        (None, None, "block"),
        (-1, "http://a.test/", None),
    ]
    return fit_url_classifier(
        with_clashing_columns(make_pages_df(spark, rows)), max_examples=1000, trees=6
    )


def test_longest_matching_rule_takes_precedence(spark):
    result_df = apply_rules(
        make_pages_df(spark, [(n, row[0]) for n, row in enumerate(URL_RULE_CASES)]),
        queries.URL_RULES,
    )
    assert collect_sorted_tuples(result_df) == [
        (n, *row, queries.URL_RULES.get(row[3])) for n, row in enumerate(URL_RULE_CASES)
    ]


def test_extracts_url_features(spark, model):
    url = "https://a.b.invalid:8080/x/y//z9.php?p=1&q=22#r&s"
    row = model.suffixes.features(parse_urls(make_pages_df(spark, [(1, url)]))).first()
    entropy = -sum(
        count / len(url) * math.log2(count / len(url))
        for count in Counter(url).values()
    )
    assert (row.length, row.host_depth, row.path_depth, row.parameters) == (
        len(url),
        3,
        3,
        2,
    )
    assert (row.digit_ratio, row.entropy) == pytest.approx((8 / len(url), entropy))
    assert (row.tld, row.extension, row.extension_share) == ("invalid", "php", 0)
    assert row.tld_block_rate > 0.95


def test_held_out_accuracy_without_python_udfs(spark, model):
    rows = list(make_labelled_rows(range(5000, 5500)))
    classified_df = classify_urls(make_pages_df(spark, rows), {}, model)
    assert sum(
        prediction[4] == row[2]
        for prediction, row in zip(
            collect_sorted_tuples(classified_df), rows, strict=True
        )
    ) >= 0.97 * len(rows)
    assert not any(
        keyword in get_physical_plan(classified_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_labelling_matches_only_whole_words_in_the_host(spark):
    urls = [
        None,
        "casino",
        "http://a.test/casino",
        "http://alphabets.test/",
        "http://m.Top-BETS24.test/",
    ]
    pages_df = with_clashing_columns(make_pages_df(spark, list(enumerate(urls))))
    verdicts = [None, None, "allow", "allow", "block"]
    assert collect_sorted_tuples(
        label_by_host_words(pages_df, ["bets", "casino"])
    ) == list(zip(urls, verdicts, strict=True))
    assert label_by_host_words(pages_df, []).where("verdict = 'block'").isEmpty()


def test_query_blocks_only_spam_like_hosts_when_no_rule_matches(spark, tmp_path):
    verdict_by_suffix = {
        "news.org": "allow",
        "library.net": "allow",
        "-casino.org": "block",
        "-pills.net": "block",
    }
    rows = [
        (f"http://{generate_text(n, 1)}{suffix}/en/{n}", verdict)
        for suffix, verdict in verdict_by_suffix.items()
        for n in range(200)
    ]
    rows += [
        (f"http://{generate_text(50, 1)}-lottos.org/en/50", "block"),
        ("http://library.net/fr/1", "block"),
    ]
    make_pages_df(spark, [(n, *row) for n, row in enumerate(rows)]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert [
        row[4]
        for row in collect_sorted_tuples(queries.url_verdicts(spark, str(tmp_path)))
    ] == [row[1] for row in rows]


def test_stump_leaf_values_equal_newton_steps(spark):
    rows = (
        [(0.0, False)] * 30
        + [(0.0, True)] * 10
        + [(1.0, False)] * 10
        + [(None, True)] * 10
        + [(1.0, True)] * 20
    )
    (tree,) = fit_boosted_trees(
        create_local_df(spark, rows, {"x": "double", "label": "boolean"}),
        ["x"],
        1,
        1,
        1.0,
    ).trees
    assert tree.splits == {1: ("x", 0.0)}
    assert tree.values == pytest.approx({2: -10 / 11, 3: 10 / 11})


def test_edge_case_rows_are_classified_and_rules_override_the_model(
    spark, model, as_if_large
):
    blocked_url = "https://a.invalid/"
    rows = [
        (None, blocked_url),
        (1, None),
        (2, ""),
        (3, blocked_url + "ok"),
        (3, blocked_url + "ok"),
        (4, blocked_url + "a1/" * 100_000),
    ]
    classified_df = classify_urls(
        with_clashing_columns(make_pages_df(spark, rows)),
        {"invalid/ok": "allow"},
        model,
    )
    verdicts = [row[4] for row in collect_sorted_tuples(classified_df)]
    assert verdicts == ["block", verdicts[2], verdicts[1], "allow", "allow", "block"]
    assert verdicts[1] in ("allow", "block")


def test_model_fitted_on_empty_table_defaults_to_allow(spark):
    empty_model = fit_url_classifier(make_pages_df(spark, []))
    assert collect_sorted_tuples(
        classify_urls(make_pages_df(spark, [(1, "x")]), {}, empty_model)
    ) == [(1, "", "", None, "allow", 0.5)]
    assert classify_urls(make_pages_df(spark, []), {}, empty_model).count() == 0
