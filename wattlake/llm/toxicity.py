"""Toxicity scoring by k-nearest-neighbour voting over labelled examples.

Toxicity depends on a few words, which would barely affect cosine similarity over the full
vocabulary. The TF-IDF vectors therefore use only words and stems associated with the toxic label,
plus one catch-all term for the rest (Yang and Pedersen, "A Comparative Study on Feature Selection
in Text Categorization", 1997). Each task finds the exact nearest neighbours in a block-max index
and weights their votes by similarity.

Each vector represents one passage, so toxic and benign words are counted over the same span. This
keeps incidental stem matches from accumulating over a long text, and its length from diluting an
insult. A text's score is its highest passage vote, calibrated on leave-one-out votes for the
labelled texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.arrays import (
    RaggedArray,
    Vocabulary,
    sizes_to_offsets,
    ranges,
    sigmoid,
)
from wattlake.llm.block_max import BlockMaxIndex
from wattlake.llm.tasks import count_in_texts, map_texts, with_struct_fields
from wattlake.llm.training import SampleLimits, labelled_sample
from wattlake.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    SPACE,
    Words,
    split_words,
    text_bytes,
)
from wattlake.session import materialize, register_module_by_value

register_module_by_value(__name__)

STEM_BYTES = (4, 5, 6, 7)
EXPECTED_FALSE_POSITIVE_TERMS = 20
PASSAGE_WORDS = 500
# UTF-8 sequence length by lead byte, for Latin-1 punctuation, typographic marks and symbols, and emoji.
SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3, 0xF0: 4}
# Each neighbour's vote is weighted by cosine**2 / (1 - cosine + SIMILARITY_FLOOR).
SIMILARITY_FLOOR = 0.1
EVIDENCE_TYPE = pa.list_(
    pa.struct(
        {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic_share": pa.float64()}
    )
)
MAX_EVIDENCE_EXAMPLES = 3


def _valid_text() -> Column:
    return F.make_valid_utf8("text")


def _tokenize(texts: pa.Array) -> Words:
    lower_bytes = text_bytes(pc.utf8_lower(texts))
    cleaned = lower_bytes.values.copy()
    for lead_byte, length in SYMBOL_LENGTH_BY_LEAD_BYTE.items():
        cleaned[
            np.flatnonzero(lower_bytes.values == lead_byte)[:, None] + np.arange(length)
        ] = SPACE
    return split_words(
        RaggedArray(cleaned, lower_bytes.bounds), ALPHANUMERIC_TRANSLATION
    )


def _split_passages(texts: pa.Array) -> tuple[Words, RaggedArray]:
    """Split each text evenly into one or more passages. Return the words per passage and passage ids per text."""
    words = _tokenize(texts)
    n_passages = np.maximum(-(-words.hashes.sizes // PASSAGE_WORDS), 1)
    passages = RaggedArray(np.arange(n_passages.sum()), sizes_to_offsets(n_passages))
    text_idx = passages.owners
    starts = (
        words.hashes.bounds[text_idx]
        + ranges(0, n_passages) * words.hashes.sizes[text_idx] // n_passages[text_idx]
    )
    return (
        words._replace(
            hashes=RaggedArray(
                words.hashes.values, np.append(starts, words.hashes.bounds[-1])
            )
        ),
        passages,
    )


def _hash_terms(words: Words) -> Iterator[RaggedArray]:
    """Yield the hashes of the lowercased words, then the stem hashes for each stem length."""
    yield words.hashes
    yield from map(words.prefix_hashes, STEM_BYTES)


def _term_counts(
    words: Words, vocabulary: Vocabulary
) -> tuple[RaggedArray, np.ndarray]:
    """Return the term ids and counts for each list of words.

    Every list includes the last id, a catch-all for out-of-vocabulary (OOV) words. Its count grows
    with log2 of the list's length, so a vector's direction reflects the density of vocabulary terms.
    """
    sizes = words.hashes.sizes
    term_ids = [np.full(len(sizes), len(vocabulary))]
    list_indices = [np.arange(len(sizes))]
    for terms in _hash_terms(words):
        positions, matched_ids = vocabulary.find(terms.values)
        term_ids.append(matched_ids)
        list_indices.append(np.searchsorted(terms.bounds, positions, "right") - 1)
    terms, counts = RaggedArray.grouped(
        np.concatenate(term_ids), np.concatenate(list_indices), len(sizes)
    ).counted()
    counts[terms.bounds[1:] - 1] += np.frexp(sizes)[1]
    return terms, counts


def _normalized_tfidf(
    terms: RaggedArray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = counts * idf[terms.values]
    return (
        weights
        / np.sqrt(RaggedArray(weights**2, terms.bounds).reduced(np.add))[terms.owners]
    )


def _select_significant_terms(sample: DataFrame, max_terms: int) -> Vocabulary:
    """Select terms associated with the toxic label by a log-likelihood ratio test that allows few false positives."""

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        term_groups = [terms.distinct() for terms in _hash_terms(_tokenize(texts))]
        hashes = np.concatenate([group.values for group in term_groups]).view(np.int64)
        return RaggedArray.grouped(
            hashes, np.concatenate([group.owners for group in term_groups]), len(texts)
        ).to_arrow()

    doc_terms = sample.select(
        "label",
        F.explode_outer(
            map_texts(extract_distinct_terms, "array<long>", _valid_text())
        ).alias("term"),
    )
    counts = doc_terms.groupBy("term").agg(
        F.sum("label").alias("toxic"), F.count("term").alias("total")
    )
    counts = materialize(counts.filter("total > 1"))
    n_terms, base_rate = counts.select(
        F.count("*"), (F.sum("toxic") + 1) / (F.sum("total") + 2)
    ).first()
    if not n_terms:
        return Vocabulary(np.empty(0, np.uint64))

    def partial_llr(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / F.col("total") / expected_rate)
        ).otherwise(0)

    llr = partial_llr(F.col("toxic"), base_rate) + partial_llr(
        F.col("total") - F.col("toxic"), 1 - base_rate
    )
    is_significant = llr > math.log1p(n_terms / EXPECTED_FALSE_POSITIVE_TERMS)
    toxic_terms = counts.filter(
        (F.col("toxic") > base_rate * F.col("total")) & is_significant
    )
    top_terms = toxic_terms.orderBy(llr.desc(), "term").limit(max_terms)
    return Vocabulary(top_terms.toArrow()["term"].to_numpy().view(np.uint64))


def _log_odds(votes: np.ndarray) -> np.ndarray:
    return np.log((votes + 0.01) / (1.01 - votes))


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling with smoothed targets and return the slope and intercept."""
    n_toxic, n_clean = labels.sum(), (~labels).sum()
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([_log_odds(votes), np.ones(len(votes))])
    prior = np.array([1.0, 0.0])
    # Use an upper bound on the Hessian of the loss so that updates never overshoot.
    inv_hessian = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    coefs = prior
    for _ in range(1000):
        coefs = coefs - inv_hessian @ (
            inputs.T @ (sigmoid(inputs @ coefs) - targets) + coefs - prior
        )
    return coefs


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of training passages. Identical vectors share one entry, identified by their smallest ``doc_id``."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    n_examples: np.ndarray
    n_toxic: np.ndarray
    neighbours: int
    calibration: np.ndarray

    def _vote(
        self, cosines: np.ndarray, n_examples: np.ndarray, n_toxic: np.ndarray
    ) -> float:
        """Return the weighted toxic fraction of the k nearest examples. An entry straddling the cutoff is prorated."""
        n_voters = np.clip(
            self.neighbours - (np.cumsum(n_examples) - n_examples), 0, n_examples
        )
        weights = n_voters * cosines**2 / (1 - cosines + SIMILARITY_FLOOR)
        return (
            weights @ (n_toxic / np.maximum(n_examples, 1)) / weights.sum()
            if n_voters.any()
            else 0.5
        )

    def calibrated(
        self,
        terms: RaggedArray,
        weights: RaggedArray,
        text_vectors: RaggedArray,
        text_entries: RaggedArray,
        labels: np.ndarray,
    ) -> Self:
        """Return a copy of the model calibrated on each labelled text's highest leave-one-out vote.

        For each text, ``text_vectors`` holds its vector ids and ``text_entries`` the index entries it contributed to.
        """
        search_cache = {}
        votes = []
        vectors = list(zip(terms.lists(), weights.lists()))
        for vector_ids, own_entries, label in zip(
            text_vectors.distinct().lists(), text_entries.lists(), labels
        ):
            max_vote = 0.0
            k = self.neighbours + len(set(own_entries))
            for vector_id in vector_ids:
                if (vector_id, k) not in search_cache:
                    search_cache[vector_id, k] = self.index.nearest(
                        *vectors[vector_id], k
                    )
                neighbour_ids, cosines = search_cache[vector_id, k]
                n_own = (neighbour_ids[:, None] == own_entries).sum(axis=1)
                vote = self._vote(
                    cosines,
                    self.n_examples[neighbour_ids] - n_own,
                    self.n_toxic[neighbour_ids] - n_own * label,
                )
                max_vote = max(max_vote, vote)
            votes.append(max_vote)
        return replace(
            self, calibration=_fit_platt_scaling(np.array(votes), labels == 1)
        )

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the ``score`` and ``evidence`` for each text, searching once per distinct passage vector."""
        words, passages = _split_passages(texts)
        terms, counts = _term_counts(words, self.vocabulary)
        weights = RaggedArray(_normalized_tfidf(terms, counts, self.idf), terms.bounds)
        vector_to_id = {}
        vector_ids = []
        votes = []
        evidence = []
        for term_ids, term_weights in zip(terms.lists(), weights.lists()):
            vector_ids.append(
                vector_to_id.setdefault(
                    (term_ids.tobytes(), term_weights.tobytes()), len(vector_to_id)
                )
            )
            if len(vector_to_id) > len(votes):
                neighbour_ids, cosines = self.index.nearest(
                    term_ids, term_weights, self.neighbours
                )
                votes.append(
                    self._vote(
                        cosines,
                        self.n_examples[neighbour_ids],
                        self.n_toxic[neighbour_ids],
                    )
                )
                top_ids = neighbour_ids[:MAX_EVIDENCE_EXAMPLES]
                evidence.append(
                    list(
                        zip(
                            self.doc_ids[top_ids],
                            cosines,
                            self.n_toxic[top_ids] / self.n_examples[top_ids],
                        )
                    )
                )
        votes = np.array(votes)
        vector_ids = np.array(vector_ids, np.int64)
        most_toxic_idx = np.lexsort((-votes[vector_ids], passages.owners))[
            passages.bounds[:-1]
        ]
        slope, intercept = self.calibration
        columns = {
            "score": sigmoid(slope * _log_odds(votes) + intercept),
            "evidence": pa.array(evidence, EVIDENCE_TYPE),
        }
        return (
            pa.record_batch(columns).to_struct_array().take(vector_ids[most_toxic_idx])
        )


def _training_passage_mask(
    terms: RaggedArray, weights: np.ndarray, passages: RaggedArray, labels: np.ndarray
) -> np.ndarray:
    """Return a mask of the passages that inherit their text's label.

    All passages of a non-toxic text do. A toxic text may contain benign passages, so its label
    applies only where the density of vocabulary terms is at least half the maximum for that text.
    """
    oov_weights = weights[terms.bounds[1:] - 1]
    density = np.sqrt(np.maximum(1 - oov_weights**2, 0)) / oov_weights
    max_density = RaggedArray(density, passages.bounds).reduced(np.maximum)
    return 2 * density >= (labels * max_density)[passages.owners]


def _fit_model(
    vocabulary: Vocabulary,
    idf: np.ndarray,
    terms: RaggedArray,
    counts: RaggedArray,
    passages: RaggedArray,
    doc_ids: np.ndarray,
    labels: np.ndarray,
    neighbours: int,
) -> ToxicityModel:
    """Build and calibrate a model from labelled texts, which must be sorted by ``doc_id``."""
    weights = RaggedArray(_normalized_tfidf(terms, counts.values, idf), terms.bounds)
    # Sorting puts vectors with common terms in the same blocks, which tightens the block-max bounds.
    keys = [
        tuple(part.astype(">i4").tobytes() for part in vector)
        for vector in zip(terms.lists(), counts.lists())
    ]
    key_to_id = {key: vector_id for vector_id, key in enumerate(sorted(set(keys)))}
    vector_ids = np.array([key_to_id[key] for key in keys], np.int64)

    train_idx = np.flatnonzero(
        _training_passage_mask(terms, weights.values, passages, labels)
    )
    text_idx = passages.owners[train_idx]
    _, first_idx, entry_ids = np.unique(
        vector_ids[train_idx], return_index=True, return_inverse=True
    )
    index = BlockMaxIndex(
        terms.take(train_idx[first_idx]),
        weights.take(train_idx[first_idx]).values,
        len(idf),
    )
    entry_metadata = (
        doc_ids[text_idx[first_idx]],
        np.bincount(entry_ids),
        np.bincount(entry_ids, labels[text_idx]),
    )
    model = ToxicityModel(
        vocabulary, idf, index, *entry_metadata, neighbours, np.array([1.0, 0.0])
    )

    distinct_idx = np.unique(vector_ids, return_index=True)[1]
    text_vectors = RaggedArray(vector_ids, passages.bounds)
    text_entries = RaggedArray.grouped(entry_ids, text_idx, len(labels))
    return model.calibrated(
        terms.take(distinct_idx),
        weights.take(distinct_idx),
        text_vectors,
        text_entries,
        labels,
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(documents=20_000, text_bytes=1 << 28),
    max_terms: int = 4096,
    neighbours: int = 15,
) -> ToxicityModel:
    """Train on a sample of ``docs`` (integer ``doc_id`` and ``text``), where a ``label`` of 1 means toxic.

    The model is shipped to every task; ``bound`` and ``max_terms`` limit its size. Document
    frequencies are computed over all of ``docs``. If there are no labels, every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, bound)
    vocabulary = _select_significant_terms(sample, max_terms)
    n_terms = len(vocabulary) + 1
    corpus = docs.select(_valid_text())
    doc_freqs = count_in_texts(
        corpus,
        lambda texts: _term_counts(_tokenize(texts), vocabulary)[0].values,
        n_terms,
    )
    idf = 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs))

    def vectorize_passages(texts: pa.Array) -> pa.Array:
        words, passages = _split_passages(texts)
        terms, counts = _term_counts(words, vocabulary)
        columns = {
            "terms": terms.to_arrow(),
            "counts": RaggedArray(counts, terms.bounds).to_arrow(),
        }
        return pa.ListArray.from_arrays(
            passages.bounds.astype(np.int32), pa.record_batch(columns).to_struct_array()
        )

    vectors = map_texts(
        vectorize_passages,
        "array<struct<terms: array<long>, counts: array<long>>>",
        _valid_text(),
    )
    table = sample.select(
        F.col("doc_id").cast("long"), "label", vectors, F.xxhash64("text").alias("tie")
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("tie", "ascending")])
    doc_ids, labels, vectors, _ = (column.combine_chunks() for column in table.columns)
    passages = RaggedArray(
        np.arange(len(vectors.flatten())), sizes_to_offsets(vectors.value_lengths())
    )
    terms, counts = map(RaggedArray.from_arrow, vectors.flatten().flatten())
    return _fit_model(
        vocabulary,
        idf,
        terms,
        counts,
        passages,
        doc_ids.to_numpy(),
        labels.to_numpy(),
        neighbours,
    )


def predict_toxicity(model: ToxicityModel) -> Column:
    """Return the columns added by :func:`with_toxicity` as a single struct column."""
    schema = "score double, evidence array<struct<doc_id: long, cosine: double, toxic_share: double>>"
    return map_texts(model.judge, schema, _valid_text())


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that ``text`` is toxic) and ``evidence`` (its most toxic passage's neighbours).

    Each evidence item holds an example's ``doc_id``, its ``cosine`` similarity, and the
    ``toxic_share`` of all examples with the same vector. Ties are broken by the index's fixed order.

    The score depends only on the text, which is never truncated. A null or empty text scores like
    any text with no vocabulary terms. Duplicate rows are kept, and other columns pass through unless
    an output column replaces them. Empty input produces empty output.
    """
    return with_struct_fields(docs, predict_toxicity(model), ["score", "evidence"])
