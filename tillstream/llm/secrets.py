"""Detect credentials in text using only DataFrame functions.

Regex patterns match secrets with a recognizable format. For the rest, two first-order character
Markov chains are trained on labelled samples, one on random strings and one on ordinary
identifiers. A long token is reported if it is far more likely under the first than the second.
Scanning takes a single pass with no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    get,
    greatest,
    initcap,
    lit,
    lower,
    nullifzero,
    pmod,
    position,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillstream.functions.arrays import prefix_scan, bind_once
from tillstream.llm.frames import bounded_sample, text_or_empty
from tillstream.llm.spans import replace_spans

RANDOM_KIND = "random"
MIN_LOG_RATIO = 8.0
MAX_SAMPLED_DOCUMENTS = 2000

# Characters used in keys and identifiers, grouped into classes that pool counts for smoothing.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/",
    "_-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_CLASS_WEIGHT = 0.3
_TOKEN_PATTERN = r"[\w+/-]{16,}+"
# The lookahead rejects most positions without trying each alternative.
_SECRET_NAME_PATTERN = r"(?i)(?=[apst])(password|passwd|secret|token|api_?key)"

_EXCERPT_CHARS = 600
_WORDS_PER_IDENTIFIER = 4
_SPANS_TYPE = "array<struct<start:int,order:int,end:int,kind:string>>"


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for one kind of secret.

    The secret is capture ``group`` of each leftmost match, if it is at least ``min_chars`` long.
    """

    kind: str
    regex: str
    group: int = 0
    min_chars: int = 1


PATTERNS = (
    SecretPattern(
        "assign",
        rf"""{_SECRET_NAME_PATTERN}["']? *[:=] *["']?([\w+/.=-]+)""",
        group=2,
        min_chars=12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}+"),
    SecretPattern("hex", r"[0-9a-f]{16,}+"),
)


@dataclass(frozen=True)
class RandomnessModel:
    """Per-bigram log ratios: log P(second | first) in random strings minus that in identifiers."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio, which is positive if it is more likely random."""
        # Use one literal that Spark constant-folds into an array, not thousands of expressions.
        ratios_csv = lit(",".join(f"{ratio:.3f}" for ratio in self.log_ratios))
        lookup = split(ratios_csv, ",").cast("array<double>")
        return aggregate(
            _bigram_indices(token), lit(0.0), lambda acc, i: acc + get(lookup, i)
        )


def train(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on all rows of (``sample`` string, ``is_random`` boolean).

    Rows containing a null and characters outside the token alphabet are ignored. If either label
    has no samples, the model is neutral and reports nothing.
    """
    transition_counts = (
        samples.select(
            "is_random", explode(_bigram_indices(col("sample"))).alias("transition")
        )
        .groupBy("is_random", "transition")
        .count()
        .collect()
    )
    random_counts, identifier_counts = (
        {
            transition: count
            for is_random, transition, count in transition_counts
            if is_random == label
        }
        for label in (True, False)
    )
    if not (random_counts and identifier_counts):
        random_counts = identifier_counts = {}
    return RandomnessModel(
        tuple(
            math.log(p / q)
            for p, q in zip(
                _transition_probabilities(random_counts),
                _transition_probabilities(identifier_counts),
            )
        )
    )


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = MAX_SAMPLED_DOCUMENTS
) -> DataFrame:
    """Generate synthetic samples for ``train`` from at most ``max_documents`` documents.

    Use this when no hand-labelled data is available. Adjacent corpus words, joined in common naming
    styles, serve as identifiers. Their digests, in common key encodings, serve as random strings.
    """
    text = text_or_empty()
    start = pmod(F.hash(text), greatest(F.length(text) - _EXCERPT_CHARS, lit(1))) + 1
    excerpts = docs.select(
        "doc_id", substr(text, start, lit(_EXCERPT_CHARS)).alias("excerpt")
    )
    words = regexp_extract_all(
        lower("excerpt"), lit("(?<![a-z0-9])[a-z]++(?![0-9])"), 0
    )
    phrase_starts = sequence(lit(1), F.size("words"), lit(_WORDS_PER_IDENTIFIER))
    phrases = (
        bounded_sample(excerpts, max_documents)
        .select(words.alias("words"))
        .where(F.size("words") > 0)
        .select("words", explode(phrase_starts).alias("first"))
        .select(F.slice("words", "first", _WORDS_PER_IDENTIFIER).alias("words"))
    )
    samples_by_label = create_map(
        lit(False), _make_identifier(col("words")), lit(True), _make_random_key("words")
    )
    return phrases.select(explode(samples_by_label).alias("is_random", "sample"))


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    patterns: Sequence[SecretPattern] = PATTERNS,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column of (kind, start, end) findings, sorted by start, then by pattern.

    The model's findings have the kind ``random``. Findings of different kinds may overlap. A null
    or empty text has no findings. Texts are scanned in full regardless of length; ids are not used.

    By default a finding covers only the secret value, which is what ``redact`` should mask. With
    ``whole_matches`` it covers the full regex match, such as ``token = `` before the value.
    """
    findings = [
        _find_spans(
            pattern,
            pattern_index,
            lambda v, n=pattern.min_chars: F.length(v) >= n,
            whole_matches,
        )
        for pattern_index, pattern in enumerate(patterns)
    ]
    token_pattern = SecretPattern(RANDOM_KIND, _TOKEN_PATTERN)
    findings.append(
        _find_spans(
            token_pattern,
            len(findings),
            lambda value: model.log_ratio(value) >= min_log_ratio,
        )
    )
    sorted_spans = transform(
        sort_array(concat(*findings)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn("secrets", sorted_spans)


def redact(scanned: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace the spans from ``find_secrets`` with ``mask``. Overlapping spans share one mask."""
    return scanned.withColumn("text", replace_spans(col("text"), col("secrets"), mask))


def _find_spans(
    pattern: SecretPattern,
    pattern_index: int,
    predicate: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return the spans of matched values that satisfy ``predicate``.

    The pattern's capture ``group`` must end where the full match ends.
    """
    text = text_or_empty()
    regex = lit(pattern.regex)
    matches = regexp_extract_all(text, regex, 0)

    def build_spans(value_lengths: Column) -> Column:
        strides = zip_with(
            matches,
            F.slice(split(text, regex), 1, F.size(value_lengths)),
            lambda match, gap_before: F.length(gap_before) + F.length(match),
        )
        match_lengths = zip_with(
            matches, value_lengths, lambda match, n: when(n > 0, F.length(match))
        )
        spans = zip_with(
            prefix_scan(strides),
            match_lengths if whole_matches else value_lengths,
            lambda end, length: when(
                length > 0,
                struct(end - length, lit(pattern_index), end, lit(pattern.kind)),
            ),
        )
        has_findings = array_max(value_lengths) > 0
        return when(has_findings, array_compact(spans).cast(_SPANS_TYPE)).otherwise(
            array()
        )

    values = regexp_extract_all(text, regex, pattern.group)
    return bind_once(
        transform(values, lambda v: when(predicate(v), F.length(v))), build_spans
    )


def _bigram_indices(token: Column) -> Column:
    """Return the transition table index of each bigram whose characters are in the alphabet."""

    def encode_bigrams(codes: Column) -> Column:
        def encode_bigram(first_code: Column, i: Column) -> Column:
            return (first_code - 1) * len(_ALPHABET) + get(codes, i + 1) - 1

        return array_compact(transform(codes, encode_bigram))

    def encode_char(char: Column) -> Column:
        return nullifzero(position(char, lit(_ALPHABET)))

    return bind_once(transform(split(token, ""), encode_char), encode_bigrams)


def _transition_probabilities(counts: Mapping[int, int]) -> list[float]:
    """Return P(second | first) per bigram, smoothed by character class to cover unseen bigrams."""
    size = len(_ALPHABET)
    class_by_char = [members for members in _CHAR_CLASSES for _ in members]
    char_totals = Counter()
    class_counts = Counter({(a, b): 1 for a in _CHAR_CLASSES for b in _CHAR_CLASSES})
    for transition, count in counts.items():
        first, second = divmod(transition, size)
        char_totals[first] += count
        class_counts[class_by_char[first], class_by_char[second]] += count
    probabilities = []
    for first, source in enumerate(class_by_char):
        class_total = sum(class_counts[source, target] for target in _CHAR_CLASSES)
        for second, target in enumerate(class_by_char):
            class_prob = class_counts[source, target] / class_total / len(target)
            bigram_prob = (counts.get(first * size + second, 0) + class_prob) / (
                char_totals[first] + 1
            )
            probabilities.append(
                _CLASS_WEIGHT * class_prob + (1 - _CLASS_WEIGHT) * bigram_prob
            )
    return probabilities


def _make_identifier(words: Column) -> Column:
    camel = transform(
        words, lambda word, i: when(i == 0, word).otherwise(initcap(word))
    )
    snake = array_join(words, "_")
    number = pmod(F.hash(words), lit(10**8)).cast("string")
    styles = [
        snake,
        upper(snake),
        concat_ws("_", snake, number),
        array_join(camel, ""),
        array_join(words, ""),
        upper(array_join(words, "")),
        array_join(words, "-"),
        concat_ws("/", number, words),
    ]
    return _choose_by_hash(styles, words)


def _make_random_key(seed_col: str) -> Column:
    digest = sha2(array_join(seed_col, " "), 384)
    base64 = F.base64(unhex(digest))
    base62 = translate(base64, "+/", "")
    url_safe = translate(base64, "+/", "-_")
    single_case = [upper(base62), lower(base62)]
    encodings = [digest, upper(digest), base64, url_safe, base62, *single_case]
    return substring(_choose_by_hash(encodings, col(seed_col)), 1, 40)


def _choose_by_hash(choices: Sequence[Column], seed: Column) -> Column:
    return get(array(*choices), pmod(xxhash64(seed), lit(len(choices))).cast("int"))
