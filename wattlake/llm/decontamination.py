"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008). Each window of
a benchmark item is represented as a set of positional word shingles. A document span that misses at
most ``m`` of them must contain at least one of any ``m + 1``. Shingles are therefore sorted by corpus
frequency, and only each window's ``m + 1`` rarest (its prefix) are joined with the documents.
Length and position filters prune candidates where the window cannot fit, and the remaining
candidates are verified word by word.

A small benchmark is sent to the tasks as a single in-memory index. A larger one stays distributed, and
its prefixes are equi-joined with the document shingles that pass a Bloom filter. The join shuffles
only the hashes of the words around those shingles, not the text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.arrays import (
    RaggedArray,
    Vocabulary,
    sizes_to_offsets,
    ranges,
    slice_by_weight,
)
from wattlake.llm.bloom import BlockedBloomFilter, bloom_anti_join
from wattlake.llm.tasks import (
    CHUNK_BYTES,
    ROW_OVERHEAD_BYTES,
    count_in_texts,
    map_texts,
)
from wattlake.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    span_hashes,
    rolling_hashes,
    split_words,
    text_bytes,
    window_starts,
)
from wattlake.session import materialize, register_module_by_value, spread

register_module_by_value(__name__)

SHINGLE_WORDS = 3
VERIFICATION_BATCH_SIZE = 1 << 17
SPANS_SCHEMA = "array<struct<start: long, stop: long>>"


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for matching benchmark passages and flagging a document as contaminated.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It
    matches where a document contains those words in order with at most ``substitutions`` mismatches.
    That limit is capped per window so that at least one three-word shingle stays intact. A document is
    contaminated if it has matched words and they make up at least ``percent`` percent of its words.
    """

    window_words: int = 13
    substitutions: int = 0
    percent: int = 5


def _hash_words(texts: pa.Array) -> RaggedArray:
    return split_words(text_bytes(texts), ALPHANUMERIC_TRANSLATION).hashes


def _merge_spans(
    text_idx: np.ndarray, starts: np.ndarray, stops: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Merge each text's overlapping or adjacent spans and return them in sorted order."""
    order = np.lexsort((starts, text_idx))
    text_idx, text_offsets = text_idx[order], text_idx[order] * (
        stops.max(initial=0) + 1
    )
    max_stops = np.maximum.accumulate(stops[order] + text_offsets)
    group_starts = np.flatnonzero(
        starts[order] + text_offsets > np.concatenate([[-1], max_stops])[:-1]
    )
    merged = pa.record_batch(
        {
            "start": starts[order][group_starts],
            "stop": np.maximum.reduceat(stops[order], group_starts),
        }
    )
    bounds = np.searchsorted(text_idx[group_starts], np.arange(n_texts + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(bounds, merged.to_struct_array())


class _WindowIndex:
    """In-memory inverted index from prefix shingles to distinct benchmark windows."""

    def __init__(self, items: pa.Table, texts: DataFrame, rule: ContaminationRule):
        self.item_ids, item_texts = (
            items[name].combine_chunks() for name in ("item_id", "text")
        )
        words = _hash_words(item_texts)
        positions = window_starts(words, rule.window_words)
        lengths = np.minimum(words.sizes, rule.window_words)[positions.owners]
        window_hashes = span_hashes(words.values, positions.values, lengths)
        _, first_idx, inverse_idx = np.unique(
            window_hashes, return_index=True, return_inverse=True
        )
        self.words = words.values
        self.starts = positions.values[first_idx]
        self.lengths = lengths[first_idx]
        self.items = RaggedArray.grouped(positions.owners, inverse_idx, len(first_idx))

        width = np.minimum(self.lengths, SHINGLE_WORDS)
        n_shingles = self.lengths - width + 1
        self.substitutions = np.minimum(
            rule.substitutions, (n_shingles - 1) // SHINGLE_WORDS
        )
        self.widths = np.unique(width).tolist()
        window_idx = np.repeat(np.arange(len(first_idx)), n_shingles)
        offset = ranges(0, n_shingles)
        shingles = span_hashes(
            self.words, self.starts[window_idx] + offset, width[window_idx]
        )

        rarest_first = np.lexsort(
            (shingles, _count_corpus_shingles(shingles, self.widths, texts), window_idx)
        )
        prefix = rarest_first[offset <= SHINGLE_WORDS * self.substitutions[window_idx]]
        self.tokens = Vocabulary(shingles[prefix])
        postings = np.column_stack([window_idx[prefix], offset[prefix]])
        self.postings = RaggedArray.grouped(
            postings, self.tokens.find(shingles[prefix])[1], len(self.tokens)
        )

    def _occurrences(
        self, words: RaggedArray, positions: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Return the text index, start position and window index of each match around the given prefix tokens."""
        postings = self.postings.take(tokens)
        window_idx, offset = postings.values.T
        text_idx = (np.searchsorted(words.bounds, positions, "right") - 1)[
            postings.owners
        ]
        start = positions[postings.owners] - offset
        in_bounds = (start >= words.bounds[text_idx]) & (
            start + self.lengths[window_idx] <= words.bounds[text_idx + 1]
        )
        text_idx = text_idx[in_bounds]
        start = start[in_bounds]
        window_idx = window_idx[in_bounds]

        lengths = self.lengths[window_idx]
        mismatches = (
            words.values[ranges(start, lengths)]
            != self.words[ranges(self.starts[window_idx], lengths)]
        )
        is_match = (
            RaggedArray(mismatches.astype(np.int64), sizes_to_offsets(lengths)).reduced(
                np.add
            )
            <= self.substitutions[window_idx]
        )
        return np.stack([text_idx, start - words.bounds[text_idx], window_idx])[
            :, is_match
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        words = _hash_words(texts)
        positions, tokens = _find_known_shingles(words, self.tokens, self.widths)
        chunks = slice_by_weight(
            self.postings.bounds[tokens + 1] - self.postings.bounds[tokens],
            VERIFICATION_BATCH_SIZE,
        )
        text_idx, start, window_idx = np.hstack(
            [
                self._occurrences(words, positions[chunk], tokens[chunk])
                for chunk in chunks
            ]
        )
        matched_windows = RaggedArray.grouped(
            window_idx, text_idx, len(texts)
        ).distinct()
        window_items = self.items.take(matched_windows.values)
        items = RaggedArray(
            window_items.values, window_items.bounds[matched_windows.bounds]
        ).distinct()
        columns = {
            "n_words": words.sizes,
            "spans": _merge_spans(
                text_idx, start, start + self.lengths[window_idx], len(texts)
            ),
            "item_ids": pa.ListArray.from_arrays(
                items.bounds.astype(np.int32), self.item_ids.take(items.values)
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def _find_known_shingles(
    words: RaggedArray, vocabulary: Vocabulary, widths: list[int]
) -> np.ndarray:
    """Return the position and vocabulary index of each known shingle in the texts."""
    matches = [np.empty((2, 0), np.int64)]
    for width in widths:
        positions, vocab_idx = vocabulary.find(rolling_hashes(words.values, width))
        within_text = (
            positions + width
            <= words.bounds[np.searchsorted(words.bounds, positions, "right")]
        )
        matches.append(np.stack([positions, vocab_idx])[:, within_text])
    return np.hstack(matches)


def _count_corpus_shingles(
    shingles: np.ndarray, widths: list[int], texts: DataFrame
) -> np.ndarray:
    """Count the occurrences of each shingle across the corpus."""
    vocabulary = Vocabulary(shingles)
    counts = count_in_texts(
        texts,
        lambda chunk: _find_known_shingles(_hash_words(chunk), vocabulary, widths)[1],
        len(vocabulary),
    )
    return counts[vocabulary.find(shingles)[1]]


def _map_word_batches(
    texts: DataFrame,
    transform: Callable[[RaggedArray], tuple[np.ndarray, dict]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to the word hashes of each chunk of texts, returning the source ``key`` and the ``schema`` columns."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (
                pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            )
            for chunk in slice_by_weight(sizes + ROW_OVERHEAD_BYTES, CHUNK_BYTES):
                text_idx, columns = transform(_hash_words(batch["text"][chunk]))
                yield pa.record_batch(
                    {"key": batch["key"][chunk].take(text_idx), **columns}
                )

    return texts.select("key", "text").mapInArrow(
        process_batches, f"key {texts.schema['key'].dataType.simpleString()}, {schema}"
    )


def _build_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return one row per item ``window``, with its hashed ``words`` and its shingle hashes as ``tokens``."""

    def extract_windows(words: RaggedArray) -> tuple[np.ndarray, dict]:
        positions = window_starts(words, window_words)
        lengths = np.minimum(words.sizes, window_words)[positions.owners]
        width = np.minimum(lengths, SHINGLE_WORDS)
        n_shingles = lengths - width + 1
        tokens = span_hashes(
            words.values,
            ranges(positions.values, n_shingles),
            np.repeat(width, n_shingles),
        )
        return positions.owners, {
            "window": span_hashes(words.values, positions.values, lengths).view(
                np.int64
            ),
            "words": RaggedArray(
                words.values[ranges(positions.values, lengths)].view(np.int64),
                sizes_to_offsets(lengths),
            ).to_arrow(),
            "tokens": RaggedArray(
                tokens.view(np.int64), sizes_to_offsets(n_shingles)
            ).to_arrow(),
        }

    keyed_items = spread(items.withColumnRenamed("item_id", "key"), "key", "text")
    windows = _map_word_batches(
        keyed_items,
        extract_windows,
        "window long, words array<long>, tokens array<long>",
    )
    return windows.withColumnRenamed("key", "item_id")


def _prefilter_shingles(
    docs: DataFrame, tokens: DataFrame, widths: list[int], context_words: int
) -> DataFrame:
    """Return each shingle (``token``) that passes a Bloom filter of ``tokens``, with its position (``place``).

    ``around`` holds the word hashes from ``context_words`` before that position to as many after, clipped to the text.
    """
    bloom_filter = BlockedBloomFilter.of(tokens, F.col("token"))

    def extract_candidates(words: RaggedArray) -> tuple[np.ndarray, dict]:
        candidates = [np.empty((3, 0), np.int64)]
        for width in widths:
            shingles = rolling_hashes(words.values, width)
            positions = bloom_filter.possible_places(shingles)
            text_idx = np.searchsorted(words.bounds, positions, "right") - 1
            within_text = positions + width <= words.bounds[text_idx + 1]
            candidates.append(
                np.stack([text_idx, positions, shingles[positions].view(np.int64)])[
                    :, within_text
                ]
            )
        text_idx, positions, token = np.hstack(candidates)
        starts = np.maximum(positions - context_words, words.bounds[text_idx])
        sizes = (
            np.minimum(positions + context_words, words.bounds[text_idx + 1]) - starts
        )
        context = RaggedArray(
            words.values[ranges(starts, sizes)].view(np.int64), sizes_to_offsets(sizes)
        )
        return text_idx, {
            "token": token,
            "place": positions - words.bounds[text_idx],
            "around": context.to_arrow(),
        }

    return _map_word_batches(
        docs, extract_candidates, "token long, place long, around array<long>"
    )


def _select_prefix_shingles(
    docs: DataFrame,
    distinct_windows: DataFrame,
    widths: list[int],
    rule: ContaminationRule,
) -> DataFrame:
    """Return the ``token`` and ``offset`` of each window's rarest shingles, with its substitution limit (``allowed``)."""
    shingles = distinct_windows.select(
        "window", F.posexplode("tokens").alias("offset", "token")
    )
    tokens = materialize(shingles.select("token").distinct())
    counts = materialize(
        _prefilter_shingles(docs, tokens, widths, 0).groupBy("token").count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token", "offset")
    with_counts = shingles.join(counts, "token", "left")
    sorted_shingles = with_counts.groupBy("window").agg(
        F.sort_array(F.collect_list(sort_key)).alias("rarest_first")
    )
    max_substitutions = F.least(
        F.lit(rule.substitutions), F.floor((F.size("rarest_first") - 1) / SHINGLE_WORDS)
    ).cast("int")
    prefix = F.inline(F.slice("rarest_first", 1, SHINGLE_WORDS * max_substitutions + 1))
    return (
        sorted_shingles.join(distinct_windows, "window")
        .select("window", "words", max_substitutions.alias("allowed"), prefix)
        .drop("count")
    )


def _find_matches_by_join(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Find the same matches as :meth:`_WindowIndex.search` with a distributed join, for a benchmark of any size."""

    @F.arrow_udf(SPANS_SCHEMA)
    def merge_spans_udf(spans: pa.Array) -> pa.Array:
        text_idx = np.repeat(np.arange(len(spans)), spans.value_lengths())
        return _merge_spans(
            text_idx,
            *(endpoints.to_numpy() for endpoints in spans.flatten().flatten()),
            len(spans),
        )

    item_windows = materialize(_build_item_windows(items, rule.window_words))
    distinct_windows = materialize(item_windows.drop("item_id").distinct())
    widths = [
        row[0]
        for row in distinct_windows.select(
            F.least(F.size("words"), F.lit(SHINGLE_WORDS))
        )
        .distinct()
        .collect()
    ]
    prefixes = materialize(
        _select_prefix_shingles(docs, distinct_windows, widths, rule)
    )

    candidates = _prefilter_shingles(docs, prefixes, widths, rule.window_words).join(
        prefixes, "token"
    )
    start = F.col("place") - F.col("offset")
    length = F.size("words")
    context_offset = (
        F.least("place", F.lit(rule.window_words)) - F.col("offset")
    ).cast("int")
    in_bounds = (start >= 0) & (context_offset + length <= F.size("around"))
    mismatches = F.zip_with(
        F.slice("around", context_offset + 1, length),
        "words",
        lambda left, right: left != right,
    )
    is_match = F.when(
        in_bounds, F.size(F.array_remove(mismatches, False)) <= F.col("allowed")
    )
    span = F.struct(start.alias("start"), (start + length).alias("stop"))
    matches = materialize(
        candidates.filter(is_match).select("key", "window", span.alias("span"))
    )

    spans = (
        matches.groupBy("key")
        .agg(F.collect_set("span").alias("spans"))
        .withColumn("spans", merge_spans_udf("spans"))
    )
    matched_items = (
        matches.select("key", "window")
        .distinct()
        .join(item_windows.select("window", "item_id").distinct(), "window")
    )
    doc_matches = materialize(
        spans.join(
            matched_items.groupBy("key").agg(
                F.collect_set("item_id").alias("item_ids")
            ),
            "key",
        )
    )
    word_counts = docs.select(
        "key",
        map_texts(lambda texts: pa.array(_hash_words(texts).sizes), "long").alias(
            "n_words"
        ),
    )
    coalesced_columns = {
        name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")
    }
    return word_counts.join(doc_matches, "key", "left").withColumns(coalesced_columns)


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = 1 << 22,
) -> DataFrame:
    """Find where windows of ``benchmark`` (``item_id``, ``text``) occur in each document (``doc_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts are
    never truncated. The result has ``n_words``; ``spans``, the zero-based ``[start, stop)`` ranges
    of matched words; ``n_hit``, their total length; ``item_ids``, as sorted distinct strings;
    ``contaminated``; and ``text_hash``, which distinguishes texts that share an id.

    A benchmark with up to ``block_bytes`` of text is indexed in memory, using about 150 times its size,
    and the corpus is scanned twice. A larger one is joined, which takes three corpus scans regardless of size.

    A null text has no words. An item with a null id still matches but is omitted from ``item_ids``.
    Duplicate items count once; duplicate documents and those with a null id each get their own row.
    Other columns are ignored. An empty corpus yields no rows, and an empty benchmark yields no matches.
    """
    keyed_docs = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), "text"
    )
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.octet_length("text") > 0
    )
    if (items.select(F.sum(F.octet_length("text"))).first()[0] or 0) > block_bytes:
        matches = _find_matches_by_join(keyed_docs, items, rule)
    else:
        index = _WindowIndex(items.toArrow(), docs.select("text"), rule)
        search_result = map_texts(
            index.search, f"n_words long, spans {SPANS_SCHEMA}, item_ids array<string>"
        )
        matches = keyed_docs.select("key", search_result.alias("made")).select(
            "key", "made.*"
        )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids"))).alias(
        "item_ids"
    )
    overlap = matches.select(
        "key.*", "n_words", n_hit.alias("n_hit"), "spans", item_ids
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= rule.percent * F.col("n_words")
    )
    return overlap.withColumn("contaminated", is_contaminated)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that :func:`benchmark_overlap` flags as contaminated, preserving all columns."""
    contaminated_keys = (
        benchmark_overlap(docs, benchmark, rule)
        .filter("contaminated")
        .select("doc_id", "text_hash")
    )
    return bloom_anti_join(
        docs,
        materialize(contaminated_keys.distinct()),
        [F.col("doc_id"), F.xxhash64("text")],
    )
