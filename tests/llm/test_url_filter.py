"""Tests for mining and applying URL rules. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, product

from adtally.llm.corpus import Corpus
from adtally.llm.url_filter import (
    SITE_RULES,
    classify_urls,
    get_labelled_urls,
    mine_rules,
)
from tests.llm.support import collect_by_id, table_of
from tests.support import bag

PAGES_SCHEMA = "page_id BIGINT, url STRING"
EXAMPLES_SCHEMA = "url STRING, verdict STRING"


def tokenize_url(url):
    parts = zip(("host", "path"), url.split("://")[1].split("/", 1), strict=True)
    return {
        f"{name}:{word}" for name, part in parts for word in re.findall("[a-z]+", part)
    }


def find_frequent_itemsets(examples, least):
    """Return each token set found in ``least`` or more examples, with a bitmask of those examples."""
    masks_by_token = Counter()
    for index, (url, _) in enumerate(examples):
        masks_by_token.update(dict.fromkeys(tokenize_url(url), 1 << index))
    itemsets = [((), -1)]
    for token, token_mask in sorted(masks_by_token.items()):
        candidates = (
            ((*itemset, token), mask & token_mask) for itemset, mask in itemsets
        )
        itemsets += [
            (itemset, mask) for itemset, mask in candidates if mask.bit_count() >= least
        ]
    return itemsets[1:]


def brute_force_rules(examples, least):
    blocked_mask = sum(
        1 << index for index, example in enumerate(examples) if example[1] == "block"
    )
    counts = {
        (itemset, verdict): (itemset_mask & verdict_mask).bit_count()
        for itemset, itemset_mask in find_frequent_itemsets(examples, least)
        for verdict, verdict_mask in (("block", blocked_mask), ("allow", ~blocked_mask))
    }
    confidences = {
        (itemset, verdict): count
        / (counts[itemset, "allow"] + counts[itemset, "block"])
        for (itemset, verdict), count in counts.items()
    }
    return [
        (confidence, counts[itemset, verdict] / len(examples), verdict, itemset)
        for (itemset, verdict), confidence in confidences.items()
        if counts[itemset, verdict] >= least and confidence >= 0.8
        if all(
            confidences.get((subset, verdict), 0) < confidence
            for subset in combinations(itemset, len(itemset) - 1)
        )
    ]


def test_rule_mining_and_classification_match_brute_force(spark, at_scale):
    rng = random.Random(0)
    words = ["free", "bets", "news", "pills", "shop"]
    urls = [
        "http://{}-{}.test/{}/{}".format(*rng.sample(words, 3), page)
        for page in range(600)
    ]

    def generate_noisy_label(url):
        is_spam = {"host:free", "host:bets"} <= tokenize_url(
            url
        ) or "path:pills" in tokenize_url(url)
        return "block" if is_spam != (rng.random() < 0.05) else "allow"

    examples = [(url, generate_noisy_label(url)) for url in urls[:500]]
    expected_rules = brute_force_rules(examples, least=10)
    ignored_examples = [
        *examples[:50],
        (None, "block"),
        ("no scheme", "block"),
        (urls[0], None),
    ]
    rules_df = mine_rules(table_of(spark, examples + ignored_examples, EXAMPLES_SCHEMA))
    mined_rules = [
        (r.confidence, r.support, r.verdict, tuple(r.tokens))
        for r in rules_df.collect()
    ]
    assert bag(mined_rules) == bag(expected_rules)
    assert ("block", ("host:bets", "host:free")) in [rule[2:] for rule in mined_rules]

    rows_by_id = collect_by_id(
        classify_urls(table_of(spark, enumerate(urls), PAGES_SCHEMA), rules_df)
    )
    for page_id, url in enumerate(urls):
        matching_rules = [
            rule for rule in expected_rules if set(rule[3]) <= tokenize_url(url)
        ]
        *_, expected_verdict, tokens = max(matching_rules, default=("allow", ()))
        assert rows_by_id[page_id].verdict == expected_verdict
        assert rows_by_id[page_id].mined_rule == (" ".join(tokens) or None)


def test_mines_rules_from_all_tokens_of_long_urls(spark):
    rng = random.Random(0)
    words = ["".join(letters) for letters in product("abcd", repeat=2)]
    examples = []
    for page in range(200):
        segments = [word for word in words if rng.random() < 0.9] + rng.sample(
            ["x", "y", "z", "w"], 2
        )
        verdict = "block" if {"aa", "x", "z"} <= set(segments) else "allow"
        examples.append((f"http://site.test/{'/'.join(segments)}/{page}", verdict))
    rules_df = mine_rules(table_of(spark, examples, EXAMPLES_SCHEMA))
    mined_rules = [
        (r.confidence, r.support, r.verdict, tuple(r.tokens))
        for r in rules_df.collect()
    ]
    assert bag(mined_rules) == bag(brute_force_rules(examples, least=10))
    assert ("block", ("path:aa", "path:x", "path:z")) in [
        rule[2:] for rule in mined_rules
    ]


def test_blocks_pattern_requiring_five_tokens(spark):
    paths = [
        "/".join(words) for size in (4, 5) for words in combinations("abcde", size)
    ]
    verdicts_by_url = {
        f"http://site/{path}": "block" if path == paths[-1] else "allow"
        for path in paths
    }
    examples = [
        (f"{url}/{page}", verdicts_by_url[url])
        for url in verdicts_by_url
        for page in range(10)
    ]
    rules_df = mine_rules(table_of(spark, examples, EXAMPLES_SCHEMA))
    classified_df = classify_urls(
        table_of(spark, enumerate(verdicts_by_url), PAGES_SCHEMA), rules_df
    )
    assert bag(classified_df.select("url", "verdict")) == bag(verdicts_by_url.items())


def test_thousand_co_occurring_tokens_yield_one_rule_each(spark):
    words = ["".join(letters) for letters in product("abcdefghij", repeat=3)]
    examples = [
        (f"http://site/{'/'.join(words)}/{page}", "block") for page in range(10)
    ]
    examples += [(f"http://site/{page}", "allow") for page in range(10)]
    rules = mine_rules(table_of(spark, examples, EXAMPLES_SCHEMA)).collect()
    actual = [(*rule.tokens, rule.index_token, rule.verdict) for rule in rules]
    assert bag(actual) == bag(
        (f"path:{word}", f"path:{word}", "block") for word in words
    )


def test_site_rules_take_precedence_over_mined_rules(spark):
    casino_examples = [(f"http://casino/{page}", "block") for page in range(10)]
    low_support_examples = [(f"http://rare/{page}", "block") for page in range(9)]
    long_path = "/" + "ab/" * 50_000
    cases = [
        ("HTTP://A.NET/x?y#z", "a.net", "/x", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?x=/", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        (
            "x://casino.example.net/en/",
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("x://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("x://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        (
            "x://example.com/de/a#b?c",
            "example.com",
            "/de/a",
            "example.com/de/",
            "block",
        ),
        ("x://casino.org/fr/", "casino.org", "/fr/", "org/fr/", "allow"),
        ("x://casino.org/fr", "casino.org", "/fr", None, "block"),
        ("x://rare.org/", "rare.org", "/", None, "allow"),
        ("?://É.Org/\n/b://a.net/", "É.org", "/\n/b://a.net/", None, "allow"),
        (f"x://casino{long_path}", "casino", long_path, None, "block"),
        *[
            (url, "", "", None, "allow")
            for url in (None, None, "", "casino.net/", "://")
        ],
    ]
    pages_df = table_of(spark, [(None, case[0]) for case in cases], PAGES_SCHEMA)
    classified_df = classify_urls(
        pages_df,
        mine_rules(
            table_of(spark, casino_examples + low_support_examples, EXAMPLES_SCHEMA)
        ),
        SITE_RULES,
    )
    assert bag(classified_df.select("url", "host", "path", "rule", "verdict")) == bag(
        cases
    )


def test_joins_pages_to_labels_on_doc_id_in_url_path(spark, tmp_path):
    urls = ["x://a/en/1", "x://a/2.html?p=1", "x://a/3/#1", "x://a/4", "x://a/b1"]
    urls.append("x://a/" + "9" * 30)
    labels = [(1, 1, 0), (2, 0, 0), (3, None, 1), (4, 1, None)]
    table_of(spark, enumerate(urls), PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    labels_schema = "doc_id BIGINT, quality INT, toxic INT"
    table_of(spark, labels, labels_schema).write.parquet(f"{tmp_path}/labels.parquet")
    expected = zip(urls[:4], ["allow", "block", "block", None], strict=True)
    assert bag(get_labelled_urls(Corpus(spark, str(tmp_path)))) == bag(expected)
