"""Detect near-duplicate embeddings by prefiltering on binary codes and verifying exact cosine similarity.

1. Identical vectors are deduplicated, keeping a count of their copies.
2. Each label's vectors are bucketed by LSH bands of their code bits. Larger labels use more and wider
   bands for the same recall, so the work grows far more slowly than the number of pairs.
3. Each oversized bucket selects a leader. Vectors within half the threshold angle of a leader form its
   core. By the triangle inequality a core is a clique, so its pairs are counted without being compared.
4. Buckets are split into tiles, and each tile pair is compared using only the codes. Two vectors are a
   candidate pair if the upper confidence bound of their estimated inner product reaches the threshold.
5. Embeddings are fetched only for candidate pairs. Each task returns per-vector link counts and a
   spanning set of links, never all pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.arrays import RaggedArray, binary_as_rows, rows_as_binary
from wattlake.llm.binary_codes import MIN_BITS, Quantizer
from wattlake.llm.bloom import split_by_keys
from wattlake.llm.recall import min_trials_for_recall
from wattlake.llm.tasks import map_small_groups
from wattlake.operators.graph import local_connected_components, contract_to_stars
from wattlake.operators.skew import group_summary
from wattlake.session import materialize, register_module_by_value

register_module_by_value(__name__)

BANDED_BITS = 2 * MIN_BITS
MAX_BAND_BITS = 32
ROUNDING_TOLERANCE = 1e-4
BUCKET_KEY = ["space", "band", "key"]
TILE_PAIR_KEY = [*BUCKET_KEY, "tile", "other_tile"]


@dataclass(frozen=True)
class CosineSearch:
    """Search settings for linking vectors whose cosine similarity is at least ``threshold``.

    A pair exactly at the threshold shares a bucket with probability at least ``recall``, and is then
    pruned only if its estimate is off by more than ``standard_errors`` standard errors. Closer pairs have
    higher recall, and there are no false positives. A tile holds about ``tile_vectors`` vectors. Buckets
    with more than ``crowded_tiles`` tiles are searched for cores, purely as an optimization.
    """

    threshold: float = 0.93
    recall: float = 0.9999
    standard_errors: float = 5
    tile_vectors: int = 512
    crowded_tiles: int = 12
    seed: int = 0
    _known: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must lie above 0 and at most at 1.")

    def quantizer(self, dimensions: int) -> Quantizer:
        if ("quantizer", dimensions) not in self._known:
            self._known["quantizer", dimensions] = Quantizer(dimensions, self.seed)
        return self._known["quantizer", dimensions]

    def _bands(self, width: int) -> np.ndarray:
        """Return the bit positions of enough bands of this width to reach the target recall."""
        if ("bands", width) not in self._known:
            bit_match_prob = 1 - math.acos(self.threshold) / math.pi
            n_bands = min_trials_for_recall(
                BANDED_BITS,
                bit_match_prob,
                lambda match_rate: match_rate**width,
                self.recall,
            )
            rng = np.random.default_rng([self.seed, width])
            self._known["bands", width] = rng.integers(
                BANDED_BITS, size=(n_bands, width)
            )
        return self._known["bands", width]

    def band_keys(
        self, codes: np.ndarray, dimensions: int, n_vectors: int
    ) -> np.ndarray:
        """Return each code's key per band, using the width that minimizes tile pairs per code for ``n_vectors``."""
        n_tiles = math.ceil(n_vectors / self.tile_vectors)
        widths = range(min(n_tiles.bit_length(), MAX_BAND_BITS) + 1)
        width = min(
            widths,
            key=lambda width: len(self._bands(width)) * math.ceil(n_tiles / 2**width),
        )
        bits = (
            self.quantizer(dimensions)
            .signs(codes)[:, :, :MIN_BITS]
            .reshape(len(codes), BANDED_BITS)
        )
        return np.column_stack(
            [bits[:, band] @ (1 << np.arange(width)) for band in self._bands(width)]
        )


def _scale_vectors(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert equal-length vectors to float64, scaling each by a power of two so that squaring cannot overflow."""
    matrix = (
        RaggedArray.from_arrow(vectors)
        .values.astype(np.float64)
        .reshape(-1, dimensions)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: pa.ListArray) -> RaggedArray:
    """L2-normalize nonzero, variable-length vectors without overflow."""
    ragged = RaggedArray.from_arrow(vectors)
    values = ragged.values.astype(np.float64)
    values /= RaggedArray(np.abs(values), ragged.bounds).reduced(np.maximum)[
        ragged.owners
    ]
    return RaggedArray(
        values
        / np.sqrt(RaggedArray(values**2, ragged.bounds).reduced(np.add))[ragged.owners],
        ragged.bounds,
    )


def _content() -> Column:
    return F.struct(
        F.xxhash64("label", "embedding").alias("low"),
        F.xxhash64("embedding", "label").alias("high"),
    )


def _member_key() -> Column:
    """Return a key that identifies a distinct vector, even when different vectors share an id."""
    return F.xxhash64("vec_id", "content")


def _join_embeddings(vectors: DataFrame, df: DataFrame) -> DataFrame:
    """Join each row to the ``embedding`` of its ``member``, prefiltering so that few other vectors are shuffled."""
    keyed_vectors = vectors.withColumn("content", _content()).select(
        _member_key().alias("member"), "embedding"
    )
    matched_vectors, _ = split_by_keys(keyed_vectors, df.select("member"))
    return df.join(matched_vectors.distinct(), "member")


def _with_binary_codes(vectors: DataFrame, search: CosineSearch) -> DataFrame:
    """Replace each embedding with its ``dimensions``, ``code`` (null if it cannot link) and 128-bit ``content`` hash."""

    @F.arrow_udf("binary")
    def encode(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().fill_null(0).to_numpy()
        codes = np.full(len(embeddings), None)
        for dimensions in np.unique(lengths[lengths > 0]).tolist():
            row_idx = np.flatnonzero(lengths == dimensions)
            matrix = _scale_vectors(embeddings.take(row_idx), dimensions)
            is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
            if is_valid.any():
                unit_vectors = matrix[is_valid] / np.linalg.norm(
                    matrix[is_valid], axis=1, keepdims=True
                )
                encoded = rows_as_binary(
                    search.quantizer(dimensions).encode(unit_vectors)
                )
                codes[row_idx[is_valid]] = encoded.to_numpy(zero_copy_only=False)
        return pa.array(codes, pa.binary())

    code = F.when(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull(), encode("embedding")
    )
    columns = {"dimensions": F.size("embedding"), "code": code, "content": _content()}
    return materialize(vectors.withColumns(columns).drop("embedding"))


def _explode_bands(
    distinct_vectors: DataFrame, spaces: DataFrame, search: CosineSearch
) -> DataFrame:
    """Explode each code into one row per band, with its bucket key. A ``space`` is a (label, dimensions) pair."""

    @F.arrow_udf("array<long>")
    def compute_band_keys(
        codes: pa.Array, dimensions: pa.Array, n_vectors: pa.Array
    ) -> pa.Array:
        shapes, shape_idx = np.unique(
            np.column_stack([dimensions, n_vectors]), axis=0, return_inverse=True
        )
        rows_by_shape = RaggedArray.grouped(
            np.arange(len(codes)), shape_idx, len(shapes)
        )
        key_arrays = []
        for shape, row_idx in zip(shapes.tolist(), rows_by_shape.lists()):
            key_arrays.append(
                RaggedArray.of_rows(
                    search.band_keys(binary_as_rows(codes.take(row_idx)), *shape)
                ).to_arrow()
            )
        return pa.concat_arrays(key_arrays).take(np.argsort(rows_by_shape.values))

    with_spaces = distinct_vectors.join(spaces, ["label", "dimensions"]).drop(
        "label", "content"
    )
    return with_spaces.select(
        "*",
        F.posexplode_outer(compute_band_keys("code", "dimensions", "n_vectors")).alias(
            "band", "key"
        ),
    )


def _select_leaders(bucket_members: DataFrame) -> DataFrame:
    """Return each member's most frequent ``leader``. A bucket's leader has the largest total bucket size across bands."""
    total_sizes = group_summary(bucket_members, ["member"], company=F.sum("size"))
    top_member = F.max(F.struct("company", "member"))["member"]
    with_leaders = bucket_members.join(
        group_summary(
            bucket_members.join(total_sizes, "member"), BUCKET_KEY, leader=top_member
        ),
        BUCKET_KEY,
    )
    return materialize(
        with_leaders.groupBy("member").agg(
            F.mode("leader", deterministic=True).alias("leader")
        )
    )


def _with_cores(
    distinct_vectors: DataFrame,
    spaces: DataFrame,
    vectors: DataFrame,
    search: CosineSearch,
) -> DataFrame:
    """Add each vector's ``core``: its leader if within half the threshold angle, otherwise the vector itself."""
    half_angle_cosine = math.sqrt((1 + search.threshold) / 2) + ROUNDING_TOLERANCE

    @F.arrow_udf("boolean")
    def is_near_leader(embeddings: pa.Array, leader_embeddings: pa.Array) -> pa.Array:
        left = _normalize_vectors(embeddings)
        right = _normalize_vectors(leader_embeddings)
        return pa.array(
            RaggedArray(left.values * right.values, left.bounds).reduced(np.add)
            >= half_angle_cosine
        )

    banded = _explode_bands(distinct_vectors, spaces, search).select(
        "member", *BUCKET_KEY
    )
    bucket_sizes = group_summary(banded, BUCKET_KEY, size=F.count("*"))
    oversized_buckets = materialize(
        bucket_sizes.filter(F.col("size") > search.crowded_tiles * search.tile_vectors)
    )
    if oversized_buckets.isEmpty():
        return distinct_vectors.withColumn("core", F.col("member"))
    member_leaders = _select_leaders(
        materialize(banded.join(oversized_buckets, BUCKET_KEY))
    )
    leader_embeddings = _join_embeddings(
        vectors, member_leaders.select(F.col("leader").alias("member")).distinct()
    ).toDF("leader", "centre")
    core_members = (
        _join_embeddings(vectors, member_leaders)
        .join(materialize(leader_embeddings), "leader")
        .filter(is_near_leader("embedding", "centre"))
    )
    joined = distinct_vectors.join(
        core_members.select("member", "leader"), "member", "left"
    )
    return materialize(
        joined.withColumn("core", F.coalesce("leader", "member")).drop("leader")
    )


def _meetings(banded: DataFrame, search: CosineSearch) -> DataFrame:
    """Replicate each code to its tile pairs. A bucket's largest core gets its own tiles, paired only with mixed tiles."""
    assigned_core = F.when(F.col("core") != F.col("member"), F.col("core"))
    core_counts = banded.groupBy(*BUCKET_KEY, assigned_core.alias("core")).count()
    largest_core = F.max(F.when(F.col("core").isNotNull(), F.struct("count", "core")))
    bucket_sizes = group_summary(
        core_counts,
        BUCKET_KEY,
        size=F.sum("count"),
        main=largest_core["core"],
        in_main=F.coalesce(largest_core["count"], F.lit(0)),
    )
    buckets = bucket_sizes.filter("size > greatest(in_main, 1)").select(
        *BUCKET_KEY,
        "main",
        F.ceil((F.col("size") - F.col("in_main")) / search.tile_vectors).alias(
            "mixed_tiles"
        ),
        F.ceil(F.col("in_main") / search.tile_vectors).alias("core_tiles"),
    )
    in_largest_core = assigned_core == F.col("main")
    n_mixed_tiles = F.col("mixed_tiles")
    member_hash = F.xxhash64("member")
    own_tile = F.when(
        in_largest_core, n_mixed_tiles + F.pmod(member_hash, "core_tiles")
    ).otherwise(F.pmod(member_hash, n_mixed_tiles))
    last_paired_tile = (
        F.when(in_largest_core, n_mixed_tiles).otherwise(
            n_mixed_tiles + F.col("core_tiles")
        )
        - 1
    )
    paired_tile = F.explode(F.sequence(F.lit(0).cast("long"), last_paired_tile))
    tile_pairs = banded.join(buckets, BUCKET_KEY).select(
        *banded.columns, own_tile.alias("own"), paired_tile.alias("met")
    )
    return tile_pairs.withColumns(
        {"tile": F.least("own", "met"), "other_tile": F.greatest("own", "met")}
    ).drop("met")


def _find_candidate_pairs(
    tile_pair: pa.RecordBatch, search: CosineSearch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both tiles' row indices and a mask of candidate pairs, excluding pairs that collided in an earlier band."""
    metadata = tile_pair.select([*TILE_PAIR_KEY, "dimensions", "n_vectors"])[
        :1
    ].to_pylist()[0]
    left_rows, right_rows = (
        np.flatnonzero(tile_pair["own"].to_numpy() == metadata[side])
        for side in ("tile", "other_tile")
    )
    codes = binary_as_rows(tile_pair["code"])
    estimates, errors = search.quantizer(metadata["dimensions"]).estimate(
        codes[left_rows], codes[right_rows], search.threshold
    )
    is_candidate = (
        estimates + search.standard_errors * errors
        >= search.threshold - ROUNDING_TOLERANCE
    )
    cores = tile_pair["core"].to_numpy()
    is_candidate &= np.less.outer(left_rows, right_rows) & np.not_equal.outer(
        cores[left_rows], cores[right_rows]
    )
    left_idx, right_idx = np.nonzero(is_candidate)
    for keys in search.band_keys(
        codes, metadata["dimensions"], metadata["n_vectors"]
    ).T[: metadata["band"]]:
        already_seen = keys[left_rows[left_idx]] == keys[right_rows[right_idx]]
        is_candidate[left_idx[already_seen], right_idx[already_seen]] = False
        left_idx = left_idx[~already_seen]
        right_idx = right_idx[~already_seen]
    return left_rows, right_rows, is_candidate


def _compute_links(
    tile_pairs: DataFrame, vectors: DataFrame, search: CosineSearch
) -> DataFrame:
    """Return each linked vector's link count and smallest reachable id (``root``) within each tile pair."""

    def filter_candidates(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        has_candidate = np.zeros(len(batch), bool)
        for start, stop in pairwise(bounds):
            left_rows, right_rows, is_candidate = _find_candidate_pairs(
                batch[start:stop], search
            )
            has_candidate[start + left_rows[is_candidate.any(axis=1)]] = has_candidate[
                start + right_rows[is_candidate.any(axis=0)]
            ] = True
        yield batch.filter(has_candidate)

    def verify_candidates(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start, stop in pairwise(bounds):
            tile_pair = batch[start:stop]
            left_rows, right_rows, is_candidate = _find_candidate_pairs(
                tile_pair, search
            )
            matrix = _scale_vectors(
                tile_pair["embedding"], tile_pair["dimensions"][0].as_py()
            )
            norms = np.linalg.norm(matrix, axis=1)
            cosines = (
                matrix[left_rows]
                @ matrix[right_rows].T
                / np.outer(norms[left_rows], norms[right_rows])
            )
            left_idx, right_idx = np.nonzero(
                is_candidate & (cosines >= search.threshold)
            )
            src = np.append(left_rows[left_idx], right_rows[right_idx])
            dst = np.append(right_rows[right_idx], left_rows[left_idx])
            n_links = np.bincount(
                src, tile_pair["copies"].to_numpy()[dst], len(tile_pair)
            ).astype(np.int64)
            roots = tile_pair["vec_id"].take(
                local_connected_components(
                    len(tile_pair), left_rows[left_idx], right_rows[right_idx]
                )
            )
            columns = {
                "member": tile_pair["member"],
                "node": tile_pair["vec_id"],
                "n_links": n_links,
                "root": roots,
            }
            yield pa.record_batch(columns).filter(n_links > 0)

    sort_columns = ["own", "member"]
    candidates = materialize(
        map_small_groups(
            tile_pairs,
            TILE_PAIR_KEY,
            filter_candidates,
            tile_pairs.schema.toNullable(),
            sort_columns,
        )
    )
    schema = "member long, node long, n_links long, root long"
    return materialize(
        map_small_groups(
            _join_embeddings(vectors, candidates),
            TILE_PAIR_KEY,
            verify_candidates,
            schema,
            sort_columns,
        )
    )


def _compute_core_links(distinct_vectors: DataFrame) -> DataFrame:
    """Return link counts and roots for the pairs within each core, in the same schema as :func:`_compute_links`."""
    members = distinct_vectors.join(
        group_summary(distinct_vectors.filter("core != member"), ["core"]),
        "core",
        "left_semi",
    )
    cores = group_summary(members, ["core"], size=F.sum("copies"), root=F.min("vec_id"))
    return members.join(cores, "core").selectExpr(
        "member", "vec_id as node", "size - copies as n_links", "root"
    )


def cluster_embeddings(
    vectors: DataFrame, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """Cluster near-duplicate rows of ``vec_id`` (an integer), ``label`` and ``embedding``.

    Only vectors with the same label and length are compared, by cosine similarity in double precision;
    identical vectors are always linked. For each input row, the result has ``vec_id``; ``n_links``, the
    number of other rows linked to it; ``component_id``, the smallest id in its connected component;
    and ``kept``, which is true for the vector with that id.

    A row has no links and is kept if its id or label is null, or if its vector is null, empty, zero or
    contains a null or non-finite value. Duplicate rows count as copies of each other. Different vectors
    that share an id have separate link counts but belong to the same component. Other columns are
    ignored, and empty input yields an empty result.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    encoded = _with_binary_codes(vectors, search).withColumn(
        "content", F.when(F.col("code").isNotNull(), F.col("content"))
    )
    by_content = encoded.filter("code is not null").groupBy(
        "label", "dimensions", "content"
    )
    distinct_vectors = by_content.agg(
        F.min("vec_id").alias("vec_id"),
        F.min("code").alias("code"),
        F.count("*").alias("copies"),
    )
    distinct_vectors = materialize(distinct_vectors.withColumn("member", _member_key()))
    spaces = group_summary(
        distinct_vectors,
        ["label", "dimensions"],
        space=F.min("member"),
        n_vectors=F.count("*"),
    )
    spaces = materialize(spaces)
    distinct_vectors = _with_cores(distinct_vectors, spaces, vectors, search)

    links = _compute_links(
        _meetings(_explode_bands(distinct_vectors, spaces, search), search),
        vectors,
        search,
    ).union(_compute_core_links(distinct_vectors))
    degrees = links.groupBy("member").agg(F.sum("n_links").alias("n_links"))
    nodes = distinct_vectors.selectExpr(
        "content", "copies", "member", "vec_id as node"
    ).join(degrees, "member", "left")
    components = contract_to_stars(links, "node", "root").toDF("node", "component")
    linked_nodes = nodes.filter("copies > 1 or n_links > 0").join(
        components, "node", "left"
    )
    joined = encoded.select("vec_id", "content").join(linked_nodes, "content", "left")
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(
        F.col("copies") - 1, F.lit(0)
    )
    component = F.coalesce("component", "node", "vec_id")
    is_representative = F.equal_null("vec_id", component)
    return joined.select(
        "vec_id",
        n_links.alias("n_links"),
        component.alias("component_id"),
        is_representative.alias("kept"),
    )
