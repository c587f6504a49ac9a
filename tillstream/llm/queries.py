"""Table-level queries for each corpus operator, as functions of ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables documents (doc_id, text), labels (doc_id, quality), benchmark
(item_id, text) and pages (page_id, url, html). Long outputs are reported as hash digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    transform,
)

from tillstream.llm import (
    chat_template,
    decontamination,
    exact_dedup,
    lm_scoring,
    near_dedup,
    packing,
    quality,
    reply_trees,
    secrets,
    substring_dedup,
    tokenizing,
    url_filter,
)
from tillstream.llm.shingles import Similarity
from tillstream.llm.url_filter import ALLOW, BLOCK, Rule

SITE_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document in its near-duplicate cluster.

    Documents are linked if their four-word shingles have a Jaccard similarity of at least 80%.
    """
    docs = read_table(spark, data_dir, "documents")
    return near_dedup.near_duplicates(docs, Similarity(shingle_words=4, min_percent=80))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram and a neural language model.

    The models are trained on 90% of the documents.
    """
    is_holdout = _assign_fold(10) == 0
    scores = lm_scoring.score_texts(
        read_table(spark, data_dir, "documents"), ~is_holdout
    )
    return scores.select("doc_id", is_holdout.alias("held_out"), *scores.columns[1:])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(
        docs.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first id and size of each document's duplicate group, normalizing whitespace."""
    docs = read_table(spark, data_dir, "documents")
    digests = docs.select(
        "doc_id", exact_dedup.text_digest().alias("text_sha256")
    ).distinct()
    return exact_dedup.copy_groups(docs).join(digests, "doc_id", "left")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    zero = lit(0).cast("long")
    removed_bytes = aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans that match a credential pattern or look like a random key."""
    docs = read_table(spark, data_dir, "documents")
    model = secrets.train(secrets.generate_labelled_samples(docs))
    scanned = secrets.find_secrets(docs, model, whole_matches=True)
    kinds = [pattern.kind for pattern in secrets.PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token training sequences."""
    chunks = tokenizing.tokenize_into_chunks(read_table(spark, data_dir, "documents"))
    checksum = col("ids").alias("ids_crc32")
    return packing.pack(chunks, digest=crc32).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def chat_audit(turns: DataFrame) -> DataFrame:
    """Round-trip (conv_id, turn, role, text) rows through the chat template and summarize them."""
    branches = reply_trees.select_best_branches(reply_trees.turns_to_messages(turns))
    text = col("text")
    parsed = chat_template.format_conversations(branches).select(
        col("tree_id").alias("conv_id"),
        chat_template.parse_turns(text).alias("turns"),
        array_join(
            chat_template.extract_masked_texts(text, col("loss_spans")), ""
        ).alias("loss"),
        length(text).cast("long").alias("formatted_chars"),
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to a URL word classifier.

    The vocabulary is built from page titles, and the labels from unwanted words in the hostnames.
    """
    pages = read_table(spark, data_dir, "pages")
    titles = pages.select(
        regexp_extract("html", r"(?i)<title[^<>]*+>([^<]*+)", 1).alias("text")
    )
    segmenter = url_filter.train_segmenter(titles)
    model = url_filter.train(url_filter.label_by_words(pages, segmenter), segmenter)
    classified = url_filter.classify_urls(
        pages.select("page_id", "url"), model, SITE_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_log_odds"
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~_is_quality_holdout())
    return quality.train(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. 25% are held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.score_quality(docs, quality_model(spark, data_dir)).select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        (col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def _is_quality_holdout() -> Column:
    return _assign_fold(4) == 2


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
