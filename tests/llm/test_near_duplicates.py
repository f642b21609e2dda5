"""Tests for the Chosen Path similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from tests.llm.support import (
    find_components,
    create_partitioned_df,
    random_words,
    run_duckdb_query,
)
from tests.support import assert_same_rows, collect_rows
from wattlake.llm import near_duplicates
from wattlake.llm.near_duplicates import (
    ChosenPathConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from wattlake.llm.queries import document_duplicates

SCHEMA = "doc_id long, text string"


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_deduplicate(docs, threshold_percent):
    shingle_sets = {
        doc_id: shingle_set(text) for doc_id, text in docs if doc_id is not None
    }
    pairs = combinations(shingle_sets.items(), 2)
    component_ids = find_components(
        shingle_sets,
        [
            (a, b)
            for (a, x), (b, y) in pairs
            if x and 100 * len(x & y) >= threshold_percent * len(x | y)
        ],
    )
    return [
        (
            doc_id,
            len(shingle_set(text)),
            component_ids.get(doc_id),
            component_ids.get(doc_id) == doc_id,
        )
        for doc_id, text in docs
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_groups_match_brute_force_on_dense_clusters_chains_and_edge_cases(spark):
    rng = random.Random(1)
    cluster_words, template, chain_words, long_doc_words = (
        random_words(rng, count) for count in (150, 90, 800, 60_000)
    )
    numbered_words = [f"w{number}" for number in range(104)]
    texts = [
        *(
            apply_random_edits(rng, cluster_words, rng.choice([0, 1, 1, 2, 2, 3, 4]))
            for _ in range(250)
        ),
        *(
            " ".join(template + random_words(rng, rng.choice([2, 9, 12, 20])))
            for _ in range(80)
        ),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 600, 10)),
        *(" ".join(random_words(rng, 40)) for _ in range(30)),
        *(apply_random_edits(rng, long_doc_words, n_edits) for n_edits in (0, 100)),
        *(
            " ".join(words)
            for words in (numbered_words, numbered_words[:89], numbered_words[16:])
        ),
        *(
            None,
            None,
            "",
            " \n",
            "one",
            "ONE ",
            "one two",
            "É",
            "é",
            "a a a a a a a",
            "a\ta a\r\na a",
            "x" * 100_000,
        ),
    ]
    rng.shuffle(texts)
    docs = [*enumerate(texts, -5), (7, texts[12]), (None, texts[12]), (None, None)]
    config = ChosenPathConfig(percent=85, leaf_size=8, tile_documents=24)
    conflicting_cols_df = create_partitioned_df(spark, docs, SCHEMA).withColumns(
        {name: F.lit("x") for name in ("node", "kept", "n_shingles")}
    )
    assert_same_rows(
        collect_rows(near_duplicate_groups(conflicting_cols_df, config)),
        brute_force_deduplicate(docs, 85),
    )


def test_meets_recall_target_for_pairs_exactly_at_threshold(spark):
    docs = enumerate(
        " ".join(f"{pair}-{n}" for n in range(n_words))
        for pair in range(2000)
        for n_words in (54, 44)
    )
    assert (
        near_duplicate_groups(create_partitioned_df(spark, docs, SCHEMA))
        .filter("not kept")
        .count()
        >= 0.999 * 2000
    )


def test_dense_cluster_of_near_duplicates_and_near_misses_scales_linearly(
    spark, monkeypatch
):
    template = [f"w{number}" for number in range(104)]
    docs = [
        (
            doc_id,
            " ".join(
                template + [f"{doc_id}-{n}" for n in range(2 + 13 * (doc_id % 2))]
            ),
        )
        for doc_id in range(3000)
    ]
    original_fn = near_duplicates._compared
    candidate_counts = []

    def count_and_compare(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_fn(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_compared", count_and_compare)
    groups = near_duplicate_groups(
        create_partitioned_df(spark, docs, SCHEMA), ChosenPathConfig(percent=90)
    )
    assert_same_rows(
        collect_rows(groups.select("doc_id", "component_id")),
        [(doc_id, doc_id * (doc_id % 2)) for doc_id in range(3000)],
    )
    assert sum(candidate_counts) < 1.1 * len(docs)


def test_dense_clusters_need_few_stages_with_many_shuffle_partitions(
    spark, wide_shuffles
):
    rng = random.Random(2)
    duplicate_words, cluster_words = (random_words(rng, 150) for _ in range(2))
    texts = [" ".join(duplicate_words)] * 100 + [
        apply_random_edits(rng, cluster_words, rng.choice([1, 1, 2, 3]))
        for _ in range(400)
    ]
    docs = list(enumerate(texts))
    sc = spark.sparkContext
    config = ChosenPathConfig(percent=85, leaf_size=8, tile_documents=48)
    sc.setLocalProperty("spark.jobGroup.id", "crowds")
    try:
        groups = collect_rows(
            near_duplicate_groups(create_partitioned_df(spark, docs, SCHEMA), config)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(groups, brute_force_deduplicate(docs, 85))

    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("crowds")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = filter(None, map(tracker.getStageInfo, stage_ids))
    n_wide_stages = sum(stage.numCompletedTasks >= wide_shuffles for stage in stages)
    assert 0 < n_wide_stages < 55


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs = [
        (2, "a b"),
        (1, "A  b"),
        (1, "A  b"),
        (3, None),
        (4, None),
        (None, "a b"),
        (None, "a b"),
        (5, "c"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_partitioned_df(spark, docs, SCHEMA).select(F.lit("x").alias("kept"), "*")
    )
    assert deduplicated_df.columns == ["kept", "doc_id", "text"]
    assert_same_rows(collect_rows(deduplicated_df), [("x", *doc) for doc in docs[2:]])


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_rows(near_duplicate_groups(create_partitioned_df(spark, [], SCHEMA)))
        == []
    )


def test_sample_corpus_matches_duckdb(spark, sample_dir):
    groups = document_duplicates(spark, sample_dir)
    assert (
        groups.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert_same_rows(
        collect_rows(groups), run_duckdb_query("document_duplicates", sample_dir)
    )
