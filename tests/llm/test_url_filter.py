"""Tests for URL rules, word segmentation and the naive Bayes classifier. All URLs are synthetic."""

import math
import random
import re
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.helpers import rows
from tests.llm import corpus
from tillstream.llm import url_filter
from tillstream.llm.queries import SITE_RULES, url_verdicts
from tillstream.llm.queries_sql import URL_RULE_MATCHES
from tillstream.llm.url_filter import Segmenter, classify_urls

SPAM_WORDS = ["casino", "pills", "cheap", "bonus", "lucky"]
BENIGN_WORDS = ["garden", "river", "news", "school", "alphabet", "roads"]
SEGMENTER = Segmenter(
    dict.fromkeys([*SPAM_WORDS, *BENIGN_WORDS, "bet", "ads", "best", "example"], 10)
)


def make_pages(spark, urls):
    return corpus.table(spark, enumerate(urls), page_id=pa.int64(), url=pa.string())


def train_on_urls(spark, urls):
    return url_filter.train(
        url_filter.label_by_words(make_pages(spark, urls), SEGMENTER), SEGMENTER
    )


def test_segmenter_splits_names_into_known_and_unknown_words():
    actual = SEGMENTER.words("www.BestCheapPills4u.alphabetroads-xqzcasino")
    assert actual == [
        "www",
        "best",
        "cheap",
        "pills",
        "u",
        "alphabet",
        "roads",
        "xqz",
        "casino",
    ]
    assert SEGMENTER.words("q" * 20_000 + "news" * 2) == ["q" * 20_000, "news", "news"]


@pytest.mark.parametrize("seed", range(20))
def test_segmentation_maximizes_likelihood(seed):
    rng = random.Random(seed)
    counts = {
        "".join(rng.choices("ab", k=n % 4 + 1)): rng.randint(1, 99) for n in range(7)
    }
    name = "".join(rng.choices("abc", [5, 5, 1], k=10))
    total = sum(counts.values()) + 1

    def neg_log_likelihood(words):
        return sum(
            math.log(total / counts.get(word, 26 ** -len(word))) for word in words
        )

    splits = (
        offsets for count in range(10) for offsets in combinations(range(1, 10), count)
    )
    min_cost = min(
        neg_log_likelihood(name[a:b] for a, b in pairwise([0, *offsets, 10]))
        for offsets in splits
    )
    actual = Segmenter(counts).words(name)
    assert "".join(actual) == name and neg_log_likelihood(actual) == pytest.approx(
        min_cost
    )


def test_model_blocks_unseen_hosts_by_word_cooccurrence(spark):
    rng = random.Random(12)
    urls = [f"http://{''.join(rng.sample(SPAM_WORDS, 4))}.example/" for _ in range(40)]
    urls += [
        f"http://{''.join(rng.sample(BENIGN_WORDS, 2))}.example/news"
        for _ in range(400)
    ]
    unseen_urls = [
        "http://luckybonus.example",
        "http://x.example/cheap",
        "http://roadsalphabet.example",
    ]
    classified_df = classify_urls(
        make_pages(spark, [*unseen_urls, None]), train_on_urls(spark, urls)
    )
    assert rows(classified_df.where("verdict = 'block'"), "page_id") == [0]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "HTTP://A.Example.ORG/es/x?q=/#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "x://example.org/en/19": ("example.org", "/en/19", "example.org/en/1", "block"),
        "x://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "x://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://example.org?to=y://a.com/de/": ("example.org", "", None, "allow"),
        "x://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
        f"x://{'a.' * 9000}com/fr/": (f"{'a.' * 9000}com", "/fr/", "com/fr/", "allow"),
    }
    pages_df = make_pages(spark, cases).withColumns(
        dict.fromkeys(["host", "rule", "verdict"], lit(0))
    )
    classified_df = classify_urls(
        pages_df.union(pages_df), train_on_urls(spark, []), SITE_RULES
    )
    assert rows(classified_df, "page_id", "host", "path", "rule", "verdict") == [
        (page_id, *expected)
        for page_id, expected in enumerate(cases.values())
        for _ in range(2)
    ]


def test_training_and_classification_handle_empty_input(spark):
    segmenter = url_filter.train_segmenter(corpus.make_documents(spark, []))
    assert segmenter.words("pokercasino") == ["poker", "casino"]
    assert rows(classify_urls(make_pages(spark, []), train_on_urls(spark, []))) == []


def test_query_applies_rules_and_blocks_only_unwanted_hosts(spark, recorded_dir):
    result_df = url_verdicts(spark, recorded_dir)
    expected = corpus.run_sql(URL_RULE_MATCHES, recorded_dir)
    corpus.assert_tables_equal(result_df.select(*expected.column_names), expected)
    verdict_by_rule = {str(rule): rule.verdict for rule in SITE_RULES}
    for host, rule, verdict in rows(result_df, "host", "rule", "verdict"):
        unwanted_words = url_filter.UNWANTED_WORDS.intersection(re.split("[.-]", host))
        assert verdict == verdict_by_rule.get(
            rule, "block" if unwanted_words else "allow"
        )
