"""Score text quality with a k-nearest-neighbours classifier.

Each text is represented as a bag of terms: hashed words, word shapes and bytes. Latent semantic
analysis (LSA) maps the labelled examples to low-dimensional embeddings, which are broadcast. Each
task computes the exact cosine similarity of its documents to every example, block by block, and
takes a similarity-weighted vote of the nearest examples. Scoring needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct

from tillstream.llm import arrays
from tillstream.llm.frames import bounded_sample, repartition_if_small, text_or_empty
from tillstream.llm.tasks import Batches, map_batches, with_arrow_columns
from tillstream.llm.words import Words
from tillstream.session import materialize

MAX_EXAMPLES = 20_000
DIMENSIONS = 48
NEIGHBOURS = 15
THRESHOLD = 0.7

# Byte classes: lowercase or non-ASCII, uppercase, digit, period or comma, and other.
_NUM_BYTE_CLASSES = 5
_BYTE_CLASS_LOOKUP = np.array(
    [
        [
            c.islower() or not c.isascii(),
            c.isupper(),
            c.isdigit(),
            c in ".,",
            True,
        ].index(True)
        for c in map(chr, range(256))
    ]
)
_WORD_TERMS = 512
_SHAPE_TERMS = 256
_TOTAL_TERMS = _WORD_TERMS + _SHAPE_TERMS + 256

# At this scale, dot products of quantized unit vectors are exact in float32, so a score depends
# only on the text and not on the summation order within a block.
_QUANTIZATION_SCALE = 2048
_BLOCK_ROWS = 128


@dataclass(frozen=True)
class QualityModel:
    """The LSA projection, with the embeddings and labels of the training examples."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def scores(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        term_weights = _compute_term_weights(texts)
        has_words = term_weights.any(axis=1)
        scores = has_words * (self.labels.mean() if len(self.labels) else 1.0)
        if not len(self.labels):
            return scores
        embeddings = _embed(term_weights, self.projection)
        kth = max(len(self.labels) - neighbours, 0)
        for start in range(0, len(embeddings), _BLOCK_ROWS):
            similarities = embeddings[start : start + _BLOCK_ROWS] @ self.examples.T
            min_similarity = np.maximum(
                np.partition(similarities, kth)[:, [kth]], _QUANTIZATION_SCALE**-2
            )
            row, neighbour = np.divmod(
                np.flatnonzero(similarities >= min_similarity), len(self.labels)
            )
            total_votes = np.bincount(
                row, similarities[row, neighbour], len(similarities)
            )
            positive_votes = np.bincount(
                row,
                similarities[row, neighbour] * self.labels[neighbour],
                len(similarities),
            )
            np.divide(
                positive_votes,
                total_votes,
                out=scores[start : start + _BLOCK_ROWS],
                where=total_votes > 0,
            )
        return scores


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit the model on at most ``max_examples`` documents with ``labels`` (doc_id, ``quality``).

    The limit bounds the data collected and broadcast. Labels other than 0 and 1, null ids and texts
    without words are ignored. For duplicate ids, labels are averaged and only one text is used.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = broadcast(bounded_sample(materialize(valid_labels), max_examples))

    def extract_features(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches):
            term_weights = _compute_term_weights(batch["text"])
            blobs = arrays.to_binary_array(
                term_weights.ravel(), np.arange(len(term_weights) + 1) * _TOTAL_TERMS
            )
            yield batch.drop_columns("text").append_column("terms", blobs).filter(
                term_weights.any(axis=1)
            )

    examples = docs.select("doc_id", text_or_empty()).join(sampled_labels, "doc_id")
    examples = examples.select(col("doc_id").cast("long"), "label", "text")
    features = (
        map_batches(
            examples, extract_features, "doc_id long, label double, terms binary"
        )
        .groupBy("doc_id", "label")
        .agg(F.max("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    term_weights, _ = arrays.flatten_blobs(
        features["terms"].combine_chunks(), np.float16
    )
    blocks = np.array_split(
        term_weights.reshape(-1, _TOTAL_TERMS), len(features) // 1024 + 1
    )
    projection = _fit_lsa_projection(blocks, dimensions)
    embeddings = np.concatenate([_embed(block, projection) for block in blocks])
    return QualityModel(projection, embeddings, features["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Add ``score``, the similarity-weighted mean label of each text's nearest neighbours.

    Examples tied with the k-th neighbour are included. A text that is null or has no words scores
    0. A text similar to no example gets the overall mean label, or 1 if the model has no examples.
    The score depends only on the full ``text``, so identical texts score the same. Each input row
    produces one output row.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        slice_scores = [
            broadcast_model.value.scores(texts[rows], neighbours)
            for rows in arrays.slice_by_bytes(texts)
        ]
        return pa.StructArray.from_arrays(
            [np.concatenate([[], *slice_scores])], ["score"]
        )

    return with_arrow_columns(
        repartition_if_small(docs), score_batch, "score double", text_or_empty()
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    wrapped = docs.select("text", struct("*").alias("row"))
    return (
        score_quality(wrapped, model).where(col("score") >= threshold).select("row.*")
    )


def _compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return, per text, the square root of each term's relative frequency within its term type."""
    words = Words(texts)
    hashes = words.hashes()
    text_indices = arrays.offsets_to_row_indices(words.offsets)

    def compute_sqrt_tf(
        row_indices: np.ndarray, term_ids: np.ndarray, num_terms: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_indices * num_terms + term_ids, minlength=len(texts) * num_terms
        ).reshape(-1, num_terms)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    weights = [
        compute_sqrt_tf(
            text_indices, (hashes % _WORD_TERMS).astype(np.int64), _WORD_TERMS
        ),
        compute_sqrt_tf(
            text_indices, _shapes(words, hashes, text_indices), _SHAPE_TERMS
        ),
        compute_sqrt_tf(
            arrays.offsets_to_row_indices(words.text_starts), words.raw, 256
        )
        * (words.counts > 0)[:, None],
    ]
    return np.hstack(weights).astype(np.float16)


def _shapes(words: Words, hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Encode each word's first and last byte class, length bucket and repetition as a shape id."""
    previous_hashes = np.where(
        arrays.mark_run_starts(text_indices), 0, np.roll(hashes, 1)
    )
    bigrams = arrays.mix64(previous_hashes + text_indices.astype(np.uint64)) + hashes
    order = np.argsort(bigrams)
    first_occurrences = np.minimum.reduceat(
        order, np.flatnonzero(arrays.mark_run_starts(bigrams[order]))
    )
    new_bigram, repeated_bigram, repeated_word = range(3)
    repetition = np.full(len(bigrams), repeated_bigram)
    repetition[first_occurrences] = new_bigram
    repetition[hashes == previous_hashes] = repeated_word
    lengths = words.ends - words.starts
    features = (
        _BYTE_CLASS_LOOKUP[words.raw[words.starts]],
        _BYTE_CLASS_LOOKUP[words.raw[words.ends - 1]],
        (lengths > 3).astype(np.int64) + (lengths > 8),
        repetition,
    )
    return np.ravel_multi_index(features, (_NUM_BYTE_CLASSES, _NUM_BYTE_CLASSES, 3, 3))


def _fit_lsa_projection(blocks: list[np.ndarray], dimensions: int) -> np.ndarray:
    """Return the leading right singular vectors of the TF-IDF matrix, scaled by IDF."""
    gram = np.zeros((_TOTAL_TERMS, _TOTAL_TERMS))
    doc_frequencies = np.zeros(_TOTAL_TERMS)
    for block in blocks:
        block = block.astype(np.float64)
        gram += block.T @ block
        doc_frequencies += np.count_nonzero(block, axis=0)
    idf = 1 + np.log((1 + sum(map(len, blocks))) / (1 + doc_frequencies))
    eigenvalues, eigenvectors = np.linalg.eigh(gram * np.outer(idf, idf))
    eigenvectors *= eigenvalues > 1e-9 * eigenvalues[-1]
    return idf[:, None] * eigenvectors[:, -dimensions:]


def _embed(term_weights: np.ndarray, projection: np.ndarray) -> np.ndarray:
    embeddings = term_weights.astype(np.float64) @ projection
    embeddings /= np.maximum(np.linalg.norm(embeddings, axis=1, keepdims=True), 1e-12)
    return (np.round(embeddings * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE).astype(
        np.float32
    )
