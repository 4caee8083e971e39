"""Document quality scoring by weighted k-nearest neighbours in a latent semantic space."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from cartscore.llm.frames import sanitise_text, with_kernel_columns
from cartscore.llm.ragged import row_indices, pack, unpack
from cartscore.llm.words import Words, byte_class, splitmix64_mix

# Each byte belongs to the first class whose pattern matches it.
_BYTE_CLASS_PATTERNS = (
    rb"[a-z\x80-\xFF]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.,;:]",
    rb"[!?]",
    rb"[\x00-\xFF]",
)
_BYTE_TO_CLASS = np.array(
    [list(byte_class(pattern)) for pattern in _BYTE_CLASS_PATTERNS]
).argmax(axis=0)

# Each word yields three terms: its hash bucket, its word shape and its bigram repeat distance.
_IDENTITIES = 512
_FORMS = len(_BYTE_CLASS_PATTERNS) ** 3
_RECURRENCES = 8
_NUM_TERMS = _IDENTITIES + _FORMS + _RECURRENCES

_PRODUCTS_PER_BLOCK = 1 << 21

# Any two texts are somewhat similar, so votes are weighted by cosine similarity to this power.
SHARPNESS = 16


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix with the weights sqrt(term count / word count)."""
    words = Words.of(texts)
    rows = row_indices(words.offsets)
    hashes = replace(words, content=unpack(pc.ascii_lower(texts))[0]).hashes()
    hash_terms = (hashes % _IDENTITIES).view(np.int64)
    sample_positions = (
        words.starts,
        (2 * words.starts + words.ends) // 3,
        words.ends - 1,
    )
    byte_classes = [
        _BYTE_TO_CLASS[words.content[positions]] for positions in sample_positions
    ]
    shape_terms = _IDENTITIES + np.ravel_multi_index(
        byte_classes, [len(_BYTE_CLASS_PATTERNS)] * 3
    )
    repeat_terms = _IDENTITIES + _FORMS + _bigram_repeat_distances(hashes, rows)

    flat_indices = np.concatenate(
        [_NUM_TERMS * rows + terms for terms in (hash_terms, shape_terms, repeat_terms)]
    )
    counts = np.bincount(flat_indices, minlength=_NUM_TERMS * len(texts)).reshape(
        -1, _NUM_TERMS
    )
    return np.sqrt(
        counts / np.maximum(np.diff(words.offsets), 1)[:, None], dtype=np.float32
    )


def _bigram_repeat_distances(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the log4-bucketed distance to each bigram's previous occurrence, or 0 if it has none."""
    previous_hashes = np.where(np.diff(rows, prepend=-1) == 0, np.roll(hashes, 1), 0)
    bigram_hashes = splitmix64_mix(previous_hashes + rows.view(np.uint64)) + hashes
    order = np.argsort(bigram_hashes, kind="stable")
    repeats = np.flatnonzero(np.diff(bigram_hashes[order]) == 0)
    distances = order[repeats + 1] - order[repeats]
    buckets = np.zeros(len(hashes), np.int64)
    buckets[order[repeats + 1]] = np.minimum(
        1 + np.log2(distances) // 2, _RECURRENCES - 1
    )
    return buckets


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the term-to-latent-space projection and the labelled unit vectors."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's L2-normalised embedding, or a zero vector if it has no words."""
        return _l2_normalise(compute_term_weights(texts) @ self.projection)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbours."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        block_size = max(_PRODUCTS_PER_BLOCK // max(len(self.labels), _NUM_TERMS), 1)
        blocks = (
            texts[start : start + block_size]
            for start in range(0, len(texts), block_size)
        )
        return np.concatenate(
            [self._vote(self.embed(block) @ self.examples.T) for block in blocks]
        )

    def _vote(self, similarities: np.ndarray) -> np.ndarray:
        kth = max(len(self.labels) - self.neighbours, 0)
        cutoffs = np.partition(similarities, kth, axis=1)[:, kth]
        flat_indices = np.flatnonzero(
            similarities >= np.maximum(cutoffs, 1e-6)[:, None]
        )
        rows, neighbour_indices = np.divmod(flat_indices, len(self.labels))
        weights = similarities[rows, neighbour_indices].astype(np.float64) ** SHARPNESS
        votes = np.bincount(
            rows, weights * self.labels[neighbour_indices], len(similarities)
        )
        return votes / np.maximum(
            np.bincount(rows, weights, len(similarities)), np.finfo(float).tiny
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    most_examples: int = 12_000,
    dimensions: int = 48,
    neighbours: int = 9,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit the latent space on the documents labelled 0 or 1, and embed them as training examples.

    Up to `most_examples` documents are sampled by key hash. This bounds both the data collected to
    the driver (3 kB per example) and the broadcast model (`4 * dimensions` bytes per example). Null
    keys, other label values and texts without words are ignored. Each key yields one example, with
    the mean of its labels and the first of its texts in sort order.
    """
    texts = documents.select(col(key).alias("key"), sanitise_text(text).alias("text"))
    sampled_labels = (
        labels.filter(col(label).isin(0, 1))
        .groupBy(col(key).alias("key"))
        .agg(avg(label).alias("label"))
        .join(texts.select("key").distinct(), "key")
        .orderBy(xxhash64("key"), "key")
        .limit(most_examples)
    )
    examples = (
        texts.join(broadcast(sampled_labels), "key")
        .groupBy("key", "label")
        .agg(F.min("text").alias("text"))
    )

    def vectorise(chunk: pa.Array) -> list[pa.Array]:
        return [
            pack(
                compute_term_weights(chunk).ravel(),
                _NUM_TERMS * np.arange(len(chunk) + 1),
            )
        ]

    features = with_kernel_columns(
        examples, col("text"), vectorise, "terms binary"
    ).drop("text")
    table = features.toArrow().sort_by("key")
    term_matrix = unpack(table["terms"].combine_chunks(), np.float32)[0].reshape(
        -1, _NUM_TERMS
    )
    has_words = term_matrix.any(axis=1)
    term_matrix = term_matrix[has_words]

    # The leading right singular vectors of the document-term matrix span the latent space.
    _, eigenvectors = np.linalg.eigh((term_matrix.T @ term_matrix).astype(np.float64))
    projection = eigenvectors[:, -dimensions:].astype(np.float32)
    example_labels = table["label"].to_numpy()[has_words]
    return QualityModel(
        projection, _l2_normalise(term_matrix @ projection), example_labels, neighbours
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a `score` from 0 to 1, using each full text's exact cosine similarity to every example.

    Examples tied with the k-th neighbour also vote. A text that is null, has no words or is similar
    to no example scores 0; if the model has no examples, every text scores 0.5. All rows are kept,
    and any existing `score` column is replaced.
    """
    return with_kernel_columns(
        documents,
        sanitise_text(text),
        lambda texts: [model.score(texts)],
        "score double",
    )
