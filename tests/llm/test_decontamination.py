"""Tests for the prefix-filtered join against a brute-force sliding-window reference."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_partitioned_df, random_words, run_duckdb_query
from tests.support import assert_same_rows, collect_rows
from wattlake.llm.decontamination import (
    ContaminationRule,
    benchmark_overlap,
    drop_contaminated,
)
from wattlake.llm.queries import document_contamination

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_window_matches(docs, items, substitutions):
    for doc_id, text in docs:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
            for window in (
                item[start : start + 13]
                for start in range(max(len(item) - 12, bool(item)))
            ):
                max_mismatches = min(substitutions, max(len(window) - 3, 0) // 3)
                for start in range(len(words) - len(window) + 1):
                    if (
                        sum(a != b for a, b in zip(window, words[start : start + 13]))
                        <= max_mismatches
                    ):
                        hit_positions.update(range(start, start + len(window)))
                        matched_ids.add(item_id)
        yield doc_id, len(words), sorted(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), 0 < len(hit_positions) >= len(words) / 20


def make_synthetic_corpus():
    rng = random.Random(2)
    passage = random_words(rng, 30)
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[5:20])),
        (2, "Two, words"),
        (3, "Ünï"),
        (4, "a " * 14),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, "no id at all"),
        (2, "Two, words"),
        (7, "one two three four five six seven"),
    ]
    texts = [
        None,
        "",
        "...",
        "two",
        "words",
        "TWO-words two_words",
        "ünï Ünï",
        "a " * 40,
        "a " * 12,
        "no id at all",
    ]
    texts += ["one two three FOUR five 6 seven", "!".join(passage).upper()]
    texts += [" ".join(passage[:12]), " ".join(passage[12:24])]
    texts += [" ".join(passage[:13] + ["pad"] * padding) for padding in (247, 248)]
    for _ in range(30):
        excerpt = passage[rng.randrange(20) :][: rng.randrange(10, 25)]
        prefix, suffix = (random_words(rng, rng.randrange(9)) for _ in range(2))
        texts.append(
            " ".join(
                prefix
                + [word if rng.random() > 0.05 else "other" for word in excerpt]
                + suffix
            )
        )
    return [*enumerate(texts), (5, texts[5]), (None, texts[5]), (None, "clean")], items


@pytest.mark.parametrize(
    ("substitutions", "block_bytes"), [(0, 1 << 20), (0, 130), (1, 1 << 20), (1, 130)]
)
def test_overlap_matches_sliding_window_reference(spark, substitutions, block_bytes):
    docs, items = make_synthetic_corpus()
    conflicting_cols_df = create_partitioned_df(spark, docs, DOCS).withColumns(
        {name: F.lit(1) for name in ("spans", "item_id", "row")}
    )
    rule = ContaminationRule(substitutions=substitutions)
    overlap_df = benchmark_overlap(
        conflicting_cols_df,
        create_partitioned_df(spark, items, ITEMS),
        rule,
        block_bytes,
    )
    rows = []
    for row in overlap_df.collect():
        hit_positions = [position for span in row.spans for position in range(*span)]
        assert row.n_hit == len(hit_positions)
        rows.append(
            (row.doc_id, row.n_words, hit_positions, row.item_ids, row.contaminated)
        )
    assert_same_rows(rows, reference_window_matches(docs, items, substitutions))


def test_multi_block_benchmark_scans_corpus_three_times(spark):
    rng = random.Random(3)
    rows_read = spark.sparkContext.accumulator(0)
    items = [(item_id, " ".join(random_words(rng, 20))) for item_id in range(4)]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = create_partitioned_df(spark, items, DOCS).mapInArrow(count_rows, DOCS)
    overlap_df = benchmark_overlap(
        docs, create_partitioned_df(spark, items, ITEMS), block_bytes=100
    )
    assert_same_rows(
        collect_rows(overlap_df.select("doc_id", "n_hit", "item_ids")),
        [(n, 20, [str(n)]) for n in range(4)],
    )
    assert rows_read.value == 3 * len(items)


def test_finds_passage_at_end_of_very_long_text(spark):
    docs = create_partitioned_df(spark, [(1, "pad " * 500_000 + "the very end")], DOCS)
    overlap_df = benchmark_overlap(
        docs, create_partitioned_df(spark, [(1, "The very end.")], ITEMS)
    )
    assert collect_rows(overlap_df.select("spans", "contaminated")) == [
        ([{"start": 500_000, "stop": 500_003}], False)
    ]


def test_drops_only_contaminated_rows(spark):
    docs, items = make_synthetic_corpus()
    clean_df = drop_contaminated(
        create_partitioned_df(spark, docs, DOCS).withColumn("text_hash", F.lit(0)),
        create_partitioned_df(spark, items, ITEMS),
    )
    assert_same_rows(
        collect_rows(clean_df),
        [
            (*doc, 0)
            for doc, overlap in zip(docs, reference_window_matches(docs, items, 0))
            if not overlap[-1]
        ],
    )


def test_empty_inputs_return_no_rows_or_no_hits(spark):
    docs = create_partitioned_df(spark, [(1, "a b")], DOCS)
    items = create_partitioned_df(spark, [(1, "a b")], ITEMS)
    assert collect_rows(benchmark_overlap(docs.limit(0), items)) == []
    assert collect_rows(benchmark_overlap(docs, items.limit(0)).drop("text_hash")) == [
        (1, 2, 0, [], [], False)
    ]


def test_sample_corpus_matches_duckdb_without_shuffle(spark, sample_dir, capsys):
    contamination_df = document_contamination(spark, sample_dir)
    contamination_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert contamination_df.columns == [
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
        "contaminated",
    ]
    assert_same_rows(
        collect_rows(contamination_df),
        run_duckdb_query("document_contamination", sample_dir),
    )
