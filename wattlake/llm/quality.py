"""Document quality scoring with attention-based multiple instance learning.

Labels apply to whole documents, but quality problems may be confined to a few passages, so each
document is treated as a bag of passages. Each passage gets character, word and repetition features.
A gated attention network learns the passage weights and scores the pooled representation.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from wattlake.llm.arrays import RaggedArray, sizes_to_offsets, mixed, ranges
from wattlake.llm.attention import GatedAttention, fit_attention
from wattlake.llm.tasks import map_texts, with_struct_fields
from wattlake.llm.training import SampleLimits, labelled_sample
from wattlake.llm.words import (
    WHITESPACE_TRANSLATION,
    shingle_hashes,
    split_words,
    text_bytes,
)
from wattlake.session import register_module_by_value

register_module_by_value(__name__)

PASSAGE_WORDS = 64
LONGEST_WORD = 16
WORD_BUCKETS = 32
# Each punctuation mark is its own class. Two extra classes follow for non-ASCII bytes and control bytes.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    *string.punctuation,
)
N_CHARACTER_CLASSES = len(CHARACTER_CLASSES) + 2
BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(CHARACTER_CLASSES)
            if chr(byte) in chars
        ),
        N_CHARACTER_CLASSES - 1 - byte // 128,
    )
    for byte in range(256)
)
N_FEATURES = N_CHARACTER_CLASSES + LONGEST_WORD + WORD_BUCKETS + 5


def _sqrt_frequencies(categories: RaggedArray, n_categories: int) -> np.ndarray:
    """Return the square root of each category's relative frequency in each list."""
    flat_indices = np.repeat(
        np.arange(len(categories.sizes)) * n_categories, categories.sizes
    )
    flat_indices += categories.values
    counts = np.bincount(
        flat_indices, minlength=len(categories.sizes) * n_categories
    ).reshape(-1, n_categories)
    return np.sqrt(counts / np.maximum(categories.sizes, 1)[:, None])


def _count_repeated_trigrams(passages: RaggedArray, text_idx: np.ndarray) -> np.ndarray:
    """Count the word trigrams in each passage that occur more than once in the same text."""
    trigrams = shingle_hashes(passages, 3)
    passage_idx = trigrams.owners
    keys = trigrams.values ^ mixed(text_idx.view(np.uint64))[passage_idx]
    order = np.argsort(keys)
    repeats = np.flatnonzero(np.diff(keys[order]) == 0)
    return np.bincount(
        passage_idx[order[np.union1d(repeats, repeats + 1)]], minlength=len(text_idx)
    )


def passage_features(texts: pa.Array) -> RaggedArray:
    """Compute a feature vector per passage, grouped by text.

    Each text is split evenly into one or more passages of at most ``PASSAGE_WORDS`` words.
    """
    raw_bytes = text_bytes(texts)
    words = split_words(raw_bytes, WHITESPACE_TRANSLATION)
    n_words = words.hashes.sizes
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    text_idx = np.repeat(np.arange(len(texts)), n_passages)
    position = ranges(0, n_passages)
    first_word = (
        words.hashes.bounds[text_idx]
        + position * n_words[text_idx] // n_passages[text_idx]
    )
    first_byte = np.where(
        position == 0,
        raw_bytes.bounds[text_idx],
        np.append(words.starts, 0)[first_word],
    )
    passages = RaggedArray(
        words.hashes.values, np.append(first_word, len(words.starts))
    )

    char_classes = np.frombuffer(
        raw_bytes.values.tobytes().translate(BYTE_TO_CLASS), np.uint8
    )
    distinct_words, word_counts = passages.counted()
    repeat_counts = RaggedArray(word_counts - 1, distinct_words.bounds)
    repetitions = [
        repeat_counts.reduced(np.add),
        repeat_counts.reduced(np.maximum),
        _count_repeated_trigrams(passages, text_idx),
    ]
    columns = [
        _sqrt_frequencies(
            RaggedArray(char_classes, np.append(first_byte, len(char_classes))),
            N_CHARACTER_CLASSES,
        ),
        _sqrt_frequencies(
            RaggedArray(np.minimum(words.lengths, LONGEST_WORD) - 1, passages.bounds),
            LONGEST_WORD,
        ),
        _sqrt_frequencies(
            RaggedArray(
                passages.values.view(np.int64) & (WORD_BUCKETS - 1), passages.bounds
            ),
            WORD_BUCKETS,
        ),
        *(counts / np.maximum(passages.sizes, 1) for counts in repetitions),
        passages.sizes / PASSAGE_WORDS,
        np.log1p(n_words[text_idx]) / 10,
    ]
    return RaggedArray(np.column_stack(columns), sizes_to_offsets(n_passages))


@dataclass(frozen=True)
class QualityModel:
    """Feature scaling statistics and the attention network, a few thousand parameters in total."""

    centre: np.ndarray
    spread: np.ndarray
    network: GatedAttention

    def judge(self, texts: pa.Array) -> pa.Array:
        bags = passage_features(texts)
        output = self.network.forward(
            RaggedArray((bags.values - self.centre) / self.spread, bags.bounds)
        )
        attention = RaggedArray(
            output.attention.astype(np.float32), bags.bounds
        ).to_arrow()
        # Round the scores: a matrix product's low-order bits depend on its shape, and so on the rest of the batch.
        return pa.record_batch(
            {"score": output.scores.round(10), "attention": attention}
        ).to_struct_array()


def _fit(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Fit the model and yield one row of flattened parameter arrays, or nothing if there are no examples."""
    if batches := [batch for batch in batches if len(batch)]:
        examples = pa.concat_batches(batches)
        flat_features = RaggedArray.from_arrow(examples["features"])
        features = flat_features.values.reshape(-1, N_FEATURES)
        # The added constant keeps features with low variance in the sample from blowing up on other data.
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.1
        bags = RaggedArray(
            (features - mean) / scale, flat_features.bounds // N_FEATURES
        )
        params = mean, scale, *fit_attention(bags, examples["label"].to_numpy(), seed)
        yield pa.record_batch(
            {"arrays": [[param.ravel().tolist() for param in params]]}
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(documents=8000, text_bytes=24 << 20),
    seed: int = 0,
) -> QualityModel:
    """Train on a sample of ``docs`` (``doc_id`` and ``text``), where a ``label`` of 1 means good quality.

    Features are extracted in parallel and take about as many bytes as the sampled text. The network
    is then fitted in a single task. If there are no labels, every text scores 0.5.
    """

    def extract_flat_features(texts: pa.Array) -> pa.Array:
        bags = passage_features(texts)
        return RaggedArray(
            bags.values.astype(np.float32).ravel(), bags.bounds * N_FEATURES
        ).to_arrow()

    sample = labelled_sample(docs, labels, bound)
    examples = sample.select(
        "doc_id",
        "label",
        map_texts(extract_flat_features, "array<float>").alias("features"),
    )
    sorted_examples = examples.repartition(1).sortWithinPartitions("doc_id")
    network = GatedAttention.untrained(N_FEATURES, np.random.default_rng(seed))
    params = np.zeros(N_FEATURES), np.ones(N_FEATURES), *network
    for (fitted,) in sorted_examples.mapInArrow(
        lambda batches: _fit(batches, seed), "arrays array<array<double>>"
    ).collect():
        params = [
            np.reshape(values, initial.shape) for values, initial in zip(fitted, params)
        ]
    mean, scale, *weights = params
    return QualityModel(mean, scale, GatedAttention(*weights))


def predict_quality(model: QualityModel) -> Column:
    """Return the columns added by :func:`with_quality` as a single struct column."""
    return map_texts(model.judge, "score double, attention array<float>")


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability that ``text`` is good quality) and ``attention`` (per-passage weights).

    The score depends only on the text, which is never truncated, so identical texts score the same.
    A null or empty text is treated as one empty passage. Duplicate rows are kept, and other columns
    pass through unless an output column replaces them. Empty input produces empty output.
    """
    return with_struct_fields(docs, predict_quality(model), ["score", "attention"])
