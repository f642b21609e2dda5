"""Detect near-duplicate documents with a chosen-path similarity join on MinHash tokens.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE 2018).

1. Sketch each document once and deduplicate documents with identical shingle sets.
2. Build several independent trees. Each node samples a few MinHash positions and splits its
   documents by their tokens at those positions, recursing until nodes are small.
3. Compare the sketches of all pairs in each small node. Candidate pairs, and the members of nodes
   that are still large at the maximum depth, form connected components called neighbourhoods.
4. Verify each neighbourhood exactly, on full shingle sets and in tiles of bounded size. Only the
   candidates' texts are shuffled, and each task emits only spanning edges.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.arrays import (
    RaggedArray,
    binary_as_rows,
    mixed,
    rows_as_binary,
    slice_by_weight,
)
from wattlake.llm.bloom import anti_join, split_by_keys
from wattlake.llm.recall import match_probabilities, min_trials_for_recall
from wattlake.llm.tasks import CHUNK_BYTES, map_small_groups, map_texts
from wattlake.llm.words import shingle_sets
from wattlake.operators.graph import local_connected_components, contract_to_stars
from wattlake.operators.keys import earliest
from wattlake.operators.reshape import union_with_schema_merge
from wattlake.operators.skew import group_summary
from wattlake.session import materialize, register_module_by_value

register_module_by_value(__name__)

N_TOKENS = 128
# Computing node sizes requires a shuffle, so it is only done after every third tree level.
LEVELS_PER_ROUND = 3
SIZE_COUNT_ROUNDS = 3
SHINGLE_BATCH_SIZE = 4096
SIZE_CLASS_RATIO = 1.03


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and tuning parameters for the chosen-path join.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is
    at least ``percent / 100``. A pair exactly at the threshold is found with probability at least
    ``recall``, more similar pairs with higher probability, and there are no false positives. Nodes
    with at most ``leaf_size`` documents are not split further. A tile holds about ``tile_documents``
    documents, or fewer if their total shingle count would exceed ``tile_shingles``.
    """

    percent: int = 80
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 128
    tile_documents: int = 256
    tile_shingles: int = 1_000_000
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie above 0 and at most at 100.")

    @property
    def branching(self) -> tuple[int, float]:
        """The minimum number of positions a node samples, and the probability of sampling one more.

        These are chosen so that a pair at the threshold shares one child on average, at any depth.
        """
        extra_prob, min_branches = math.modf(100 / self.percent)
        return int(min_branches), extra_prob

    def trees(self) -> int:
        """Return the number of trees needed for the target recall, even if every path reaches the maximum depth."""
        min_branches, extra_prob = self.branching

        def detection_probability(similarity: np.ndarray) -> np.ndarray:
            survival = np.ones_like(similarity)
            for _ in range(SIZE_COUNT_ROUNDS * LEVELS_PER_ROUND):
                survival = 1 - (1 - similarity * survival) ** min_branches * (
                    1 - extra_prob * similarity * survival
                )
            return survival * (N_TOKENS * similarity >= self.plausible_matches())

        return min_trials_for_recall(
            N_TOKENS, self.percent / 100, detection_probability, self.recall
        )

    def plausible_matches(self) -> int:
        """Return the minimum matching sketch tokens for a candidate pair, using 0.1% of the false negative budget."""
        return int(
            np.searchsorted(
                match_probabilities(N_TOKENS, self.percent / 100).cumsum(),
                (1 - self.recall) / 1000,
            )
        )


def _compute_sketches(docs: DataFrame, join: ChosenPathConfig) -> DataFrame:
    """Compute each document's shingle count, 128-bit set fingerprint, MinHash tokens and one-byte-per-token sketch."""
    multipliers = (
        np.random.default_rng(join.seed).integers(
            1 << 32, size=N_TOKENS, dtype=np.uint32
        )
        | 1
    )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, join.shingle_words)
        non_empty = np.flatnonzero(sets.sizes)
        starts = sets.bounds[non_empty]
        hashes32 = sets.values.astype(np.uint32)
        tokens = np.zeros((len(texts), N_TOKENS), np.uint32)
        tokens[non_empty] = np.column_stack(
            [np.minimum.reduceat(hashes32 * factor, starts) for factor in multipliers]
        )
        hash_sums = [
            RaggedArray(values, sets.bounds).reduced(np.add)
            for values in (sets.values, mixed(sets.values))
        ]
        columns = {
            "n_shingles": sets.sizes,
            "set_id": rows_as_binary(np.column_stack(hash_sums)),
            "tokens": RaggedArray.of_rows(tokens.view(np.int32)).to_arrow(),
            "sketch": rows_as_binary(tokens.astype(np.uint8)),
        }
        return pa.record_batch(columns).to_struct_array()

    sketch_struct = map_texts(
        sketch_batch, "n_shingles long, set_id binary, tokens array<int>, sketch binary"
    )
    return materialize(
        docs.select("doc_id", sketch_struct.alias("made")).select("doc_id", "made.*")
    )


def _expand_paths(paths: DataFrame, join: ChosenPathConfig) -> DataFrame:
    """Expand each document's ``node`` into the descendant nodes selected by its ``tokens``."""
    min_branches, extra_prob = join.branching
    branch_seeds = [
        F.xxhash64("node", F.lit(branch)) for branch in range(min_branches + 1)
    ]
    children = [
        F.xxhash64(seed, F.get("tokens", F.pmod(seed, F.lit(N_TOKENS)).cast("int")))
        for seed in branch_seeds
    ]
    n_children = min_branches + (
        F.pmod("node", F.lit(1 << 20)) < extra_prob * (1 << 20)
    ).cast("int")
    for _ in range(LEVELS_PER_ROUND):
        paths = paths.withColumn(
            "node", F.explode(F.slice(F.array(*children), 1, n_children))
        )
    return paths.select("doc_id", "node")


def _find_leaf_members(sketches: DataFrame, join: ChosenPathConfig) -> DataFrame:
    """Return the members of terminal nodes with at least two documents, plus each node's ``size`` and ``first`` id."""
    tokens = sketches.select("doc_id", "tokens")
    roots = F.array(
        *(F.xxhash64(F.lit(join.seed), F.lit(tree)) for tree in range(join.trees()))
    )
    paths = tokens.withColumn("node", F.explode(roots))
    terminal_members = []
    for round_no in range(1, SIZE_COUNT_ROUNDS + 1):
        paths = _expand_paths(paths, join)
        nodes = group_summary(paths, ["node"], size=F.count("*"), first=F.min("doc_id"))
        members = materialize(paths.join(nodes.filter("size > 1"), "node"))
        should_split = (F.col("size") > join.leaf_size) & F.lit(
            round_no < SIZE_COUNT_ROUNDS
        )
        terminal_members.append(members.filter(~should_split))
        active_paths = members.filter(should_split).select("doc_id", "node")
        if active_paths.isEmpty():
            break
        if round_no == 1:
            active_tokens, _ = split_by_keys(tokens, active_paths.select("doc_id"))
            tokens = materialize(active_tokens)
        paths = active_paths.join(tokens, "doc_id")
    return union_with_schema_merge(terminal_members)


def _find_candidate_edges(
    members: DataFrame, sketches: DataFrame, join: ChosenPathConfig
) -> DataFrame:
    """Return edges spanning all pairs that share a terminal node and are not pruned by sketch comparison."""
    min_matches = join.plausible_matches()

    def compare_sketches(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        ids = batch["doc_id"].to_numpy()
        tokens = binary_as_rows(batch["sketch"])
        remaining_in_group = (
            np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(ids)) - 1
        )
        left_indices, right_indices = [], []
        for offset in count(1):
            left = np.flatnonzero(remaining_in_group >= offset)
            left_indices.append(
                left[
                    (tokens[left] == tokens[left + offset]).sum(axis=1, dtype=np.uint8)
                    >= min_matches
                ]
            )
            right_indices.append(left_indices[-1] + offset)
            if not len(left):
                break
        ids, inverse = np.unique(ids, return_inverse=True)
        root_ids = ids[
            local_connected_components(
                len(ids),
                inverse[np.concatenate(left_indices)],
                inverse[np.concatenate(right_indices)],
            )
        ]
        yield pa.record_batch({"doc_id": ids, "first": root_ids}).filter(
            ids != root_ids
        )

    is_leaf = F.col("size") <= join.leaf_size
    leaves = (
        members.filter(is_leaf)
        .select("node", "doc_id")
        .join(sketches.select("doc_id", "sketch"), "doc_id")
    )
    leaf_edges = map_small_groups(
        leaves, ["node"], compare_sketches, "doc_id long, first long"
    )
    return leaf_edges.union(members.filter(~is_leaf).select("doc_id", "first"))


def _intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes from incidence matrix products. Only off-diagonal entries are valid."""
    order = np.argsort(sets.values, kind="stable")
    is_repeat = np.diff(sets.values[order]) == 0
    equals_previous = np.concatenate([[False], is_repeat])
    equals_next = np.concatenate([is_repeat, [False]])
    shared = np.flatnonzero(equals_previous | equals_next)
    row_indices = sets.owners[order[shared]]
    col_indices = np.cumsum(~equals_previous[shared]) - 1
    n_sets = len(sets.sizes)
    n_columns = col_indices.max(initial=-1) + 1
    sizes = np.zeros((n_sets, n_sets))
    for start in range(0, n_columns, SHINGLE_BATCH_SIZE):
        stop = min(start + SHINGLE_BATCH_SIZE, n_columns)
        entries = slice(*np.searchsorted(col_indices, [start, stop]))
        incidence = np.zeros((n_sets, stop - start), np.float32)
        incidence[row_indices[entries], col_indices[entries] - start] = 1
        sizes += incidence @ incidence.T
    return sizes


def _compared(
    meetings: DataFrame, keys: list[str], join: ChosenPathConfig
) -> DataFrame:
    """Group ``meetings`` by ``keys`` and compare the full shingle sets within each group.

    A document's ``root`` is the first member of its connected component, ordering the centre first and
    the rest by id. If the neighbourhood has multiple ``tiles``, ``off_centre`` lists the document's
    shingles that are missing from the centre.
    """

    def compare_shingle_sets(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        group_bytes = RaggedArray(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), bounds
        ).reduced(np.add)
        for chunk in slice_by_weight(group_bytes, CHUNK_BYTES):
            chunk_bounds = bounds[chunk.start : chunk.stop + 1]
            docs = batch[chunk_bounds[0] : chunk_bounds[-1]]
            sets = shingle_sets(docs["text"], join.shingle_words)
            is_tiled = docs["tiles"].to_numpy() > 1
            roots, off_centre = [], [None] * len(docs)
            for start, stop in pairwise(chunk_bounds - chunk_bounds[0]):
                group_sets = sets.take(np.arange(start, stop))
                overlap = _intersection_sizes(group_sets)
                is_match = (overlap > 0) & (
                    100 * overlap
                    >= join.percent
                    * (np.add.outer(group_sets.sizes, group_sets.sizes) - overlap)
                )
                roots.append(
                    start
                    + local_connected_components(stop - start, *np.nonzero(is_match))
                )
                if is_tiled[start]:
                    centre, *others = group_sets.lists()
                    off_centre[start + 1 : stop] = [
                        np.setdiff1d(other, centre, assume_unique=True)
                        for other in others
                    ]
            columns = {
                "centre": docs["centre"],
                "doc_id": docs["doc_id"],
                "root": docs["doc_id"].take(np.concatenate(roots)),
                "n_shingles": sets.sizes,
                "off_centre": pa.array(off_centre, pa.list_(pa.uint64())).view(
                    pa.list_(pa.int64())
                ),
            }
            yield pa.record_batch(columns)

    inputs = meetings.select(*keys, "doc_id", "text", "tiles")
    schema = (
        "centre long, doc_id long, root long, n_shingles long, off_centre array<long>"
    )
    return map_small_groups(
        inputs,
        keys,
        compare_shingle_sets,
        schema,
        order=[F.col("doc_id") != F.col("centre"), "doc_id"],
    )


def _tile_count(join: ChosenPathConfig) -> Column:
    required_tiles = F.greatest(
        F.count("*") / join.tile_documents, F.sum("n_shingles") / join.tile_shingles
    )
    return F.least(F.ceil(required_tiles), F.count("*"))


def _assigned_tile(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(tile_count_col))


def _all_tiles(tile_count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(tile_count_col) - 1)


def _build_candidate_neighbourhoods(
    docs: DataFrame, sketches: DataFrame, join: ChosenPathConfig
) -> DataFrame:
    """Return each candidate document's text with its neighbourhood's ``centre`` and number of ``tiles``.

    The centre is the member with the largest total terminal node size, so it is likely similar to most others.
    """
    members = _find_leaf_members(sketches, join)
    stars = contract_to_stars(
        _find_candidate_edges(members, sketches, join), "doc_id", "first"
    )
    vertices = stars.select(
        F.explode(F.array("high", "low")).alias("doc_id"),
        F.col("low").alias("neighbourhood"),
    )
    combined = union_with_schema_merge(
        [
            vertices,
            members.select("doc_id", "size"),
            sketches.select("doc_id", "n_shingles"),
        ]
    )
    doc_stats = (
        combined.groupBy("doc_id")
        .agg(
            F.sum("size").alias("company"),
            *(F.max(name).alias(name) for name in ("neighbourhood", "n_shingles")),
        )
        .filter("neighbourhood is not null")
    )
    centre = F.max(F.struct("company", "doc_id"))["doc_id"]
    neighbourhoods = group_summary(
        doc_stats, ["neighbourhood"], centre=centre, tiles=_tile_count(join)
    )
    texts, _ = split_by_keys(docs, vertices.select("doc_id"))
    # The texts are shuffled by id anyway, and a shuffle hash join avoids sorting them.
    assignments = (
        vertices.distinct().join(neighbourhoods, "neighbourhood").hint("shuffle_hash")
    )
    return materialize(
        assignments.join(texts.repartition("doc_id").distinct(), "doc_id")
    )


def _with_shared_shingle_counts(comparisons: DataFrame) -> DataFrame:
    """Count the shingles that each document shares with at least one other document in its neighbourhood."""
    by_shingle = comparisons.select(
        "centre", "doc_id", F.explode("off_centre").alias("shingle")
    ).groupBy("centre", "shingle")
    unshared = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("private")
    ).filter("private = 1")
    return (
        union_with_schema_merge([comparisons.drop("off_centre"), unshared])
        .groupBy("centre", "doc_id")
        .agg(
            *(F.max(name).alias(name) for name in ("root", "n_shingles")),
            (F.max("n_shingles") - F.count("private")).alias("shareable"),
        )
    )


def _assign_unmatched_to_tiles(members: DataFrame, join: ChosenPathConfig) -> DataFrame:
    """Pair batches of documents not connected to the centre with the tiles of every size class they could match."""
    targets = members.withColumn(
        "size_class", F.floor(F.log(SIZE_CLASS_RATIO, "n_shingles"))
    )
    class_keys = ["centre", "size_class"]
    class_stats = group_summary(
        targets,
        class_keys,
        host_tiles=_tile_count(join),
        least_size=F.min("n_shingles"),
        most_shared=F.max("shareable"),
    )
    max_overlap = F.least("shareable", "most_shared")
    can_match = 100 * max_overlap >= join.percent * (
        F.col("n_shingles") + F.col("least_size") - max_overlap
    )
    probes = (
        members.filter("root != centre")
        .join(materialize(class_stats), "centre")
        .filter(can_match)
    )
    tile_counts = materialize(
        group_summary(
            probes,
            class_keys,
            parties=_tile_count(join),
            host_tiles=F.first("host_tiles"),
        )
    )
    tiled_probes = probes.join(tile_counts.drop("host_tiles"), class_keys).withColumn(
        "party", _assigned_tile("parties")
    )
    tiled_targets = targets.join(tile_counts, class_keys).withColumn(
        "tile", _assigned_tile("host_tiles")
    )
    return union_with_schema_merge(
        [
            tiled_probes.withColumn("tile", F.explode(_all_tiles("host_tiles"))),
            tiled_targets.withColumn("party", F.explode(_all_tiles("parties"))),
        ]
    )


def _verify_candidates(candidates: DataFrame, join: ChosenPathConfig) -> DataFrame:
    """Return edges that give each neighbourhood the same connected components as an exact all-pairs comparison.

    The centre is first replicated to every tile, which resolves a large cluster of near-duplicates in
    linear time. Most documents left unconnected to the centre, such as pages built from one template,
    have too many unique shingles to match anything. Only the rest are compared across tiles.
    """
    is_centre = F.col("doc_id") == F.col("centre")
    tiles = F.when(is_centre, _all_tiles("tiles")).otherwise(
        F.array(_assigned_tile("tiles"))
    )
    edges = materialize(
        _compared(
            candidates.withColumn("tile", F.explode(tiles)), ["centre", "tile"], join
        )
    )
    multi_tile_docs = edges.filter("off_centre is not null")
    if multi_tile_docs.filter("root != centre").isEmpty():
        return edges
    texts = candidates.filter("tiles > 1").select(
        "doc_id", "text", F.lit(1).alias("tiles")
    )
    cross_tile_groups = _assign_unmatched_to_tiles(
        materialize(_with_shared_shingle_counts(multi_tile_docs)), join
    ).join(texts, "doc_id")
    return edges.union(
        _compared(cross_tile_groups, ["centre", "size_class", "tile", "party"], join)
    )


def near_duplicate_groups(
    docs: DataFrame, join: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    The input needs an integer ``doc_id`` and a ``text`` column. Texts are split on ASCII whitespace,
    with A-Z lower-cased, and are never truncated. A text shorter than the shingle size forms a single
    shingle. ``component_id`` is the minimum id in the connected component, and that document is ``kept``.

    Rows with a null id or no words match nothing and are kept. Duplicate rows each get the same
    result. Other columns are ignored, and empty input produces empty output.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = _compute_sketches(docs, join)
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    sketches = sketches.withColumn("set_id", F.when(is_eligible, F.col("set_id")))
    deduplicated = materialize(
        earliest(sketches.filter(is_eligible), ["set_id"], "doc_id")
    )

    components = contract_to_stars(
        _verify_candidates(
            _build_candidate_neighbourhoods(docs, deduplicated, join), join
        ),
        "doc_id",
        "root",
    )
    labelled = sketches.join(
        deduplicated.select("set_id", F.col("doc_id").alias("high")), "set_id", "left"
    )
    labelled = labelled.join(components, "high", "left").withColumn(
        "component_id", F.coalesce("low", "high", "doc_id")
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.equal_null("doc_id", "component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, join: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return the full rows kept by :func:`near_duplicate_groups`, deduplicated by id and text unless the id is null."""
    groups = near_duplicate_groups(docs, join).filter("doc_id is not null")
    id_stats = groups.groupBy("doc_id").agg(
        F.some("kept").alias("kept"), F.count("*").alias("n")
    )
    duplicate_ids = materialize(id_stats.filter("not kept or n > 1"))
    candidates, unaffected = split_by_keys(docs, duplicate_ids.select("doc_id"))
    retained = anti_join(
        candidates.filter("doc_id is not null"),
        duplicate_ids.filter("not kept").select("doc_id"),
    )
    return unaffected.union(retained.dropDuplicates(["doc_id", "text"])).union(
        candidates.filter("doc_id is null")
    )
