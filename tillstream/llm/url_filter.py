"""Allow or block URLs by rule, falling back to a word-based classifier when no rule matches.

A unigram Viterbi search segments concatenated names such as ``cheappills`` into words, and a
multinomial naive Bayes model scores the host and path words. Both models are fitted on Spark counts
over all their rows and are bounded in size, so classification takes one pass without a shuffle,
regardless of host skew.
"""

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    translate,
)

from tillstream.llm.frames import top_by_count, text_or_empty
from tillstream.llm.tasks import with_arrow_columns
from tillstream.session import materialize

ALLOW, BLOCK = "allow", "block"
MAX_DICTIONARY_WORDS = 200_000
FEATURES = 1 << 20

# Hostname keywords that indicate a gambling, adult, pill-selling, advertising or piracy site.
UNWANTED_WORDS = frozenset("""
    bet bets betting casino gambling jackpot lottery poker roulette slots
    adult escort porn xxx
    cialis pills viagra
    ads adserver clickbait spam
    keygen phishing warez
    """.split())

_MAX_WORD_CHARS = 24
_NAME_CACHE_SIZE = 100_000
_UNKNOWN_CHAR_COST = math.log(26)
_NAME = re.compile(r"[^\W\d_]+")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


class Segmenter:
    """Splits names into the most likely word sequence under a unigram model."""

    def __init__(self, counts: Mapping[str, int]):
        total = sum(counts.values()) + 1
        self._costs = {word: math.log(total / count) for word, count in counts.items()}
        self._unknown_word_cost = math.log(total)
        self._known: dict[str, list[str]] = {}

    def words(self, text: str) -> list[str]:
        """Segment each run of letters in ``text`` into lowercase words."""
        if len(self._known) > _NAME_CACHE_SIZE:
            self._known.clear()
        words = []
        for name in _NAME.findall(text.lower()):
            if name not in self._known:
                self._known[name] = self._split(name)
            words += self._known[name]
        return words

    def _split(self, name: str) -> list[str]:
        """Segment ``name`` with a Viterbi search.

        An unknown word costs as much as a word seen once, plus a per-character penalty.
        """
        best = [(0.0, 0)]
        best_unknown = (math.inf, 0)
        for end in range(1, len(name) + 1):
            cost, start = min(
                best_unknown, (best[-1][0] + self._unknown_word_cost, end - 1)
            )
            best_unknown = (cost + _UNKNOWN_CHAR_COST, start)
            known_candidates = (
                (best[start][0] + self._costs[name[start:end]], start)
                for start in range(max(end - _MAX_WORD_CHARS, 0), end)
                if name[start:end] in self._costs
            )
            best.append(min([best_unknown, *known_candidates]))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return words[::-1]


@dataclass(frozen=True)
class UrlModel:
    """A naive Bayes model of the log-odds of blocking: a prior plus one weight per hashed word."""

    segmenter: Segmenter
    prior: float
    weights: Mapping[int, float]

    def log_odds(self, host_words: Iterable[str], path_words: Iterable[str]) -> float:
        features = _hash_features(host_words, path_words)
        return self.prior + sum(self.weights.get(feature, 0.0) for feature in features)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``; lowercase A-Z."""
    return translate(_extract_url_part(url, 1), _UPPER, _LOWER)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def train_segmenter(
    texts: DataFrame,
    extra_words: Collection[str] = UNWANTED_WORDS,
    max_words: int = MAX_DICTIONARY_WORDS,
) -> Segmenter:
    """Train a segmenter on the ``max_words`` most frequent ``text`` words plus ``extra_words``."""
    words = regexp_extract_all(lower(text_or_empty()), lit(r"\p{L}+"), 0)
    counts_df = materialize(
        texts.select(explode(words).alias("word"))
        .where(length("word") <= _MAX_WORD_CHARS)
        .groupBy("word")
        .count()
    )
    counts = dict(
        zip(*top_by_count(counts_df, max_words).toArrow().to_pydict().values())
    )
    mean_count = sum(counts.values()) // max(len(counts), 1) + 1
    return Segmenter(
        counts | {word: max(counts.get(word, 0), mean_count) for word in extra_words}
    )


def label_by_words(
    urls: DataFrame,
    segmenter: Segmenter,
    unwanted_words: Collection[str] = UNWANTED_WORDS,
) -> DataFrame:
    """Generate weak labels for ``train``: a URL is blocked if its host has an unwanted word."""
    segmenter_bc = urls.sparkSession.sparkContext.broadcast(segmenter)
    blocklist = frozenset(unwanted_words)

    def label_hosts(hosts: pa.Array) -> pa.StructArray:
        blocked = [
            not blocklist.isdisjoint(segmenter_bc.value.words(host))
            for host in hosts.to_pylist()
        ]
        return pa.StructArray.from_arrays([pa.array(blocked, pa.bool_())], ["blocked"])

    return with_arrow_columns(
        urls.select("url"), label_hosts, "blocked boolean", extract_host(col("url"))
    )


def train(
    examples: DataFrame, segmenter: Segmenter, smoothing: float = 1.0
) -> UrlModel:
    """Fit a naive Bayes model on all (``url``, ``blocked``) rows with a non-null label."""
    segmenter_bc = examples.sparkSession.sparkContext.broadcast(segmenter)
    prior_feature = -1

    def featurise(hosts: pa.Array, paths: pa.Array) -> pa.StructArray:
        segment = segmenter_bc.value.words
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        features = [
            [prior_feature, *_hash_features(segment(host), segment(path))]
            for host, path in urls
        ]
        return pa.StructArray.from_arrays(
            [pa.array(features, pa.list_(pa.int32()))], ["features"]
        )

    url, blocked = col("url"), col("blocked")
    labelled = examples.select(url, blocked).where(blocked.isNotNull())
    counts_table = (
        with_arrow_columns(
            labelled,
            featurise,
            "features array<int>",
            extract_host(url),
            extract_path(url),
        )
        .select(blocked, explode("features").alias("feature"))
        .groupBy("feature")
        .agg(count_if(blocked).alias("bad"), count_if(~blocked).alias("good"))
        .toArrow()
    )
    counts = {
        feature: (pos, neg)
        for feature, pos, neg in zip(*counts_table.to_pydict().values())
    }
    num_pos_urls, num_neg_urls = counts.pop(prior_feature, (0, 0))
    total_pos, total_neg = (
        sum(pair[i] for pair in counts.values()) + 1 for i in (0, 1)
    )
    # Add the same floor to both classes' rates. Smoothing the counts instead would bias every
    # rare word towards the minority class.
    floor = smoothing / (total_pos + total_neg)
    weights = {
        feature: math.log((pos / total_pos + floor) / (neg / total_neg + floor))
        for feature, (pos, neg) in counts.items()
    }
    return UrlModel(
        segmenter, math.log((num_pos_urls + 1) / (num_neg_urls + 1)), weights
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Iterable[Rule] = ()
) -> DataFrame:
    """Add host, path, host_words, block_log_odds, rule and verdict columns for each ``url``.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches,
    the URL is blocked when its log-odds are positive. A URL that is null or lacks ``://`` has an
    empty host and path, so it gets the majority class of the training set. Row count is preserved.
    """
    rules_by_host = defaultdict(list)
    for rule in rules:
        rules_by_host[rule.host].append(rule)
    classifier_bc = pages.sparkSession.sparkContext.broadcast(
        (model, dict(rules_by_host))
    )
    max_labels = max((host.count(".") + 1 for host in rules_by_host), default=0)

    def classify_batch(hosts: pa.Array, paths: pa.Array) -> pa.StructArray:
        url_model, host_rules = classifier_bc.value
        results = []
        for host, path in zip(hosts.to_pylist(), paths.to_pylist()):
            host_words = url_model.segmenter.words(host)
            log_odds = url_model.log_odds(host_words, url_model.segmenter.words(path))
            labels = host.split(".")
            domains = {".".join(labels[-count:]) for count in range(1, max_labels + 1)}
            matches = [
                r
                for d in domains
                for r in host_rules.get(d, ())
                if path.startswith(r.path)
            ]
            if matches:
                rule = max(
                    matches, key=lambda r: (len(str(r)), r.verdict == BLOCK, r.host)
                )
                results.append((host_words, log_odds, str(rule), rule.verdict))
            else:
                results.append(
                    (host_words, log_odds, None, BLOCK if log_odds > 0 else ALLOW)
                )
        fields = {"host_words": pa.list_(pa.string()), "block_log_odds": pa.float64()}
        return pa.array(
            results, pa.struct(fields | {"rule": pa.string(), "verdict": pa.string()})
        )

    parsed = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    schema = (
        "host_words array<string>, block_log_odds double, rule string, verdict string"
    )
    return with_arrow_columns(parsed, classify_batch, schema, col("host"), col("path"))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), r"://([^/?#]*+)([^?#]*+)", group)


def _hash_features(host_words: Iterable[str], path_words: Iterable[str]) -> list[int]:
    tokens = [*host_words, *(f"/{word}" for word in path_words)]
    return [zlib.crc32(token.encode()) % FEATURES for token in tokens]
