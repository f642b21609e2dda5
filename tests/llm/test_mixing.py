"""Tests that targets and quotas match a pure-Python reference and that the mix meets its targets."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_partitioned_df
from tests.support import assert_same_rows, collect_rows
from wattlake.llm.mixing import MixPlan, mix_sources, count_sampled_tokens
from wattlake.llm.queries import document_mix, read_table, weighted_mix

SCHEMA = "doc_id long, source string, text string"


def reference_targets(sizes, weights, volume, max_passes):
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_tokens = volume * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_tokens * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_passes * sizes[source]
            for source in shares
            if shares[source] > max_passes * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(rows, docs, slack):
    sizes = Counter()
    for _, source, text in docs:
        sizes[source] += len((text or "").encode().split())
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)},
        1.5,
        2,
    )
    expected = [
        (doc_id, len((text or "").encode().split()), sizes[source], targets[source])
        for doc_id, source, text in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(
        0 <= sampled_tokens <= 2 * size for _, size, _, _, sampled_tokens, *_ in rows
    )
    for source, target in targets.items():
        assert sum(row[4] for row in rows if row[5] == source) == pytest.approx(
            target, abs=slack
        )


def test_shard_quotas_match_sainte_lague_apportionment(spark):
    rng = random.Random(6)
    sources = "a" * 600 + "b" * 300 + "ccccd" * 20
    docs = [
        (doc_id, source, "w " * rng.randrange(200))
        for doc_id, source in enumerate(sources)
    ]
    plan = MixPlan(volume=1.2, max_passes=3, block_tokens=7, n_shards=5)
    mixture = mix_sources(
        create_partitioned_df(spark, docs, SCHEMA), F.sqrt("source_size"), plan
    )
    stat_columns = ("source_size", "weight", "target")
    sizes, weights, targets = (
        dict(collect_rows(mixture.sources.select("source_no", name)))
        for name in stat_columns
    )
    assert targets == pytest.approx(reference_targets(sizes, weights, 1.2, 3))

    capped_sources = [
        source for source in sizes if targets[source] == 3 * sizes[source]
    ]
    adjusted_targets = targets | {
        source: math.ceil(targets[source] / 7) * 7 for source in capped_sources
    }
    n_blocks = round(sum(adjusted_targets.values()) / 7)
    allocated = Counter()
    quotas = Counter()
    for shard in range(5):
        while allocated.total() < (shard + 1) * n_blocks // 5:
            next_source = max(
                sorted(targets),
                key=lambda source: adjusted_targets[source]
                / (2 * allocated[source] + 1),
            )
            allocated[next_source] += 1
            quotas[shard, next_source] += 1
    assert {
        row[:2]: row[2]
        for row in collect_rows(mixture.quotas.select("shard", "source_no", "n_blocks"))
    } == quotas

    block_sizes = Counter()
    token_usage = defaultdict(Counter)
    for span in mixture.pieces.collect():
        block_sizes[span.shard, span.source_no, span.block] += span.stop - span.start
        token_usage[span.source_no].update(
            (span.doc_id, token) for token in range(span.start, span.stop)
        )
    assert Counter(block[:2] for block in block_sizes) == quotas
    assert sum(tokens != 7 for tokens in block_sizes.values()) <= len(capped_sources)
    assert all(
        max(counts.values()) <= min(3, targets[source] / sizes[source] + 2)
        for source, counts in token_usage.items()
    )


def test_mix_handles_edge_cases_and_is_deterministic(spark):
    rng = random.Random(7)
    sources = ["b", "B", "é", "😀", "\uffee", "", None]
    docs = [
        (doc_id, rng.choice(sources), "w\t" * rng.randrange(50)) for doc_id in range(90)
    ]
    docs += [
        (90, "empty", None),
        (91, "empty", " \x0b\r\n"),
        (None, "b", "a\u00a0b c"),
        (92, "long", "w " * 9000),
    ]
    docs += 2 * [(93, "B", "twice the same")]
    conflicting_cols_df = create_partitioned_df(spark, docs, SCHEMA).withColumns(
        {name: F.lit("x") for name in ("size", "target", "name", "draw")}
    )
    rows = collect_rows(weighted_mix(conflicting_cols_df))
    assert_meets_targets(rows, docs, slack=2)
    assert_same_rows(
        collect_rows(
            weighted_mix(create_partitioned_df(spark, docs[::-1], SCHEMA, partitions=5))
        ),
        rows,
    )


def test_samples_nothing_without_rows_tokens_or_positive_weights(spark):
    docs = create_partitioned_df(
        spark, [(1, "a", "x y"), (2, "b", "z"), (3, "c", None)], SCHEMA
    )
    weight = F.when(F.col("source") == "a", -1).when(F.col("source") == "c", 1)
    assert collect_rows(
        count_sampled_tokens(mix_sources(docs, weight)).select("target", "taken")
    ) == 3 * [(0, 0)]
    assert collect_rows(weighted_mix(docs.limit(0))) == []


def test_mixes_sample_corpus_without_python_udfs(spark, sample_dir, capsys):
    mixed_df = document_mix(spark, sample_dir)
    mixed_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert mixed_df.dtypes[1:5] == [
        ("size", "bigint"),
        ("source_size", "bigint"),
        ("target", "double"),
        ("taken", "bigint"),
    ]
    docs = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "source", "text")
    )
    assert_meets_targets(collect_rows(mixed_df), docs, slack=512)
