"""Tests for the toxicity and quality classifiers: exact search, gradients, held-out accuracy and edge cases.

The texts are synthetic; words that start with "grump" are placeholders for insults.
"""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_partitioned_df, random_words
from tests.support import assert_same_rows, collect_rows
from wattlake.llm.arrays import RaggedArray, sizes_to_offsets
from wattlake.llm.attention import GatedAttention
from wattlake.llm.block_max import BlockMaxIndex
from wattlake.llm.quality import train_quality, with_quality
from wattlake.llm.queries import document_quality, document_toxicity, read_table
from wattlake.llm.toxicity import train_toxicity, with_toxicity
from wattlake.llm.training import SampleLimits, labelled_sample

SCHEMA = "doc_id long, text string, label int"
EDGE_CASE_ROWS = [
    (None, "no id", 1),
    (9000, None, 0),
    (9001, "", None),
    (9002, "twice", 0),
    (9002, "twice", 0),
    (9003, "x", 7),
]


def insulting(chance, label):
    words = random_words(chance, chance.randrange(20, 300))
    for _ in range(2 * label):
        words.insert(
            chance.randrange(len(words)),
            chance.choice(["grumpy", "“Grumpish”", "grumpface!", "GRUMPS"]),
        )
    return " ".join(words)


def spoiled(chance, label):
    words = random_words(chance, chance.randrange(200, 600))
    if not label:
        words.insert(
            chance.randrange(len(words)),
            chance.choice(["BUY NOW!!! ", "$$$ | $$$ | ", "click click "]) * 50,
        )
    return " ".join(words)


def make_labeled_examples(make_text, doc_ids):
    rng = random.Random(doc_ids[0])
    return [
        (doc_id, make_text(rng, int(doc_id % 4 == 0)), int(doc_id % 4 == 0))
        for doc_id in doc_ids
    ]


@pytest.mark.parametrize("k", [1, 15, 5000])
def test_block_max_search_matches_brute_force(k):
    rng = np.random.default_rng(8)
    matrix = rng.integers(1, 5, (2000, 60)) * (rng.random((2000, 60)) < 0.08) / 4
    rows, terms = np.nonzero(matrix)
    index = BlockMaxIndex(
        RaggedArray.grouped(terms, rows, 2000), matrix[rows, terms], 60, block_size=8
    )
    for query in matrix[:100]:
        dot_products = matrix @ query
        expected = np.argsort(-dot_products, kind="stable")[
            : min(k, np.count_nonzero(dot_products))
        ]
        neighbors, scores = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert (
            neighbors.tolist() == expected.tolist()
            and scores.tolist() == dot_products[expected].tolist()
        )


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(9)
    network = GatedAttention(
        *(
            rng.normal(size=param.shape)
            for param in GatedAttention.untrained(4, rng, 3, 2)
        )
    )
    bags = RaggedArray(rng.normal(size=(9, 4)), sizes_to_offsets([1, 3, 5]))
    labels = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.forward(bags).scores)).mean()

    for weights, gradients in zip(network, network.gradient(bags, labels)):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_labelled_sample_respects_limits_and_deduplicates(spark):
    rows = [
        (doc_id, f"text {doc_id:05d}" if doc_id < 100 else "all copies", doc_id % 2)
        for doc_id in range(200)
    ]
    docs = create_partitioned_df(spark, rows, SCHEMA)
    limit_cases = (
        SampleLimits(500, 9999),
        SampleLimits(500, 255),
        SampleLimits(10, 9999),
    )
    sizes = [labelled_sample(docs, docs, limits).count() for limits in limit_cases]
    assert sizes[:2] == [102, 25] and 2 < sizes[2] <= 10


def test_detects_insults_anywhere_in_unseen_texts_with_toxic_evidence(spark):
    train_df = create_partitioned_df(
        spark, make_labeled_examples(insulting, range(400)) + EDGE_CASE_ROWS, SCHEMA
    )
    model = train_toxicity(train_df, train_df)
    test_rows = make_labeled_examples(insulting, range(400, 600)) + [
        (600, "fine " * 300_000 + "grumpiest grumpy", 1)
    ]
    test_rows += [(doc_id, text, 0) for doc_id, text, _ in EDGE_CASE_ROWS]
    scored_df = with_toxicity(
        create_partitioned_df(spark, test_rows, SCHEMA).withColumn(
            "score", F.lit("old")
        ),
        model,
    )
    assert scored_df.columns == ["doc_id", "text", "label", "score", "evidence"]
    rows = scored_df.collect()
    assert len(rows) == len(test_rows)
    for row in rows:
        assert (
            abs(row.score - row.label) < 0.1
            and row.evidence[0].toxic_share == row.label
        )
        assert not row.label or row.evidence[0].doc_id % 4 == 0


def test_long_clean_texts_are_not_flagged_for_sharing_stems_with_insults(spark):
    def make_text_with_hard_negative(chance, label):
        hard_negative = (
            chance.choice(["grumble", "grummet", "grumous"])
            if chance.random() < 0.1
            else ""
        )
        return f"{insulting(chance, label)} {hard_negative}"

    train_df = create_partitioned_df(
        spark, make_labeled_examples(make_text_with_hard_negative, range(400)), SCHEMA
    )
    rng = random.Random(1)
    passages = [make_text_with_hard_negative(rng, 0) for _ in range(2000)]
    test_rows = [(count, " ".join(passages[:count]), 0) for count in (3, 30, 300, 2000)]
    insult = "grumpy grumpish grumpface"
    test_rows += [
        (position, " ".join([*passages[:position], insult, *passages[position:]]), 1)
        for position in (0, 700, 1999)
    ]
    rows = (
        with_toxicity(
            create_partitioned_df(spark, test_rows, SCHEMA),
            train_toxicity(train_df, train_df),
        )
        .drop("text")
        .collect()
    )
    assert len(rows) == len(test_rows)
    assert [row for row in rows if abs(row.score - row.label) > 0.1] == []


def test_benign_passages_of_toxic_example_are_not_learned_as_toxic(spark):
    long_text = " ".join(random_words(random.Random(3), 100_000))
    train_df = create_partitioned_df(
        spark,
        [
            *make_labeled_examples(insulting, range(200)),
            (200, f"{long_text} grumpy grumps", 1),
        ],
        SCHEMA,
    )
    scored_row = with_toxicity(
        create_partitioned_df(spark, [(1, long_text, 0)], SCHEMA),
        train_toxicity(train_df, train_df),
    ).first()
    assert scored_row.score < 0.1 and scored_row.evidence[0].toxic_share == 0


def test_attention_finds_single_low_quality_passage_in_unseen_texts(spark):
    train_df = create_partitioned_df(
        spark, make_labeled_examples(spoiled, range(400)) + EDGE_CASE_ROWS, SCHEMA
    )
    model = train_quality(train_df, train_df)
    rows = with_quality(
        create_partitioned_df(
            spark, make_labeled_examples(spoiled, range(400, 600)), SCHEMA
        ),
        model,
    ).collect()
    assert np.mean([round(row.score) == row.label for row in rows]) > 0.97

    long_text = " ".join(
        random_words(random.Random(0), 64 * 4000) + ["BUY", "NOW!!!"] * 32
    )
    edge_cases = with_quality(
        create_partitioned_df(
            spark, [(1, long_text, 0), *EDGE_CASE_ROWS], SCHEMA
        ).withColumn("attention", F.lit(1)),
        model,
    ).collect()
    assert len(edge_cases) == 7 and all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1, 1e-4)
        for row in edge_cases
    )
    assert len({(row.text or "", row.score) for row in edge_cases}) == 5
    assert (
        np.argmax(next(row.attention for row in edge_cases if row.doc_id == 1)) == 4000
    )


@pytest.mark.parametrize(
    ("train", "score"), [(train_toxicity, with_toxicity), (train_quality, with_quality)]
)
def test_models_handle_empty_and_single_class_training_data(spark, train, score):
    docs = create_partitioned_df(
        spark, [(doc_id, f"text number {doc_id}", 1) for doc_id in range(20)], SCHEMA
    )
    untrained_model = train(docs.limit(0), docs.limit(0))
    assert {row.score for row in score(docs, untrained_model).collect()} == {0.5}
    assert collect_rows(score(docs.limit(0), untrained_model)) == []
    assert all(row.score > 0.7 for row in score(docs, train(docs, docs)).collect())


@pytest.mark.parametrize(
    ("query", "label", "n_folds", "fold", "accuracy"),
    [
        (document_toxicity, "toxic", 3, 1, 0.94),
        (document_quality, "quality", 5, 0, 0.97),
    ],
)
def test_held_out_sample_documents_are_classified_accurately_without_label_leakage(
    spark, sample_dir, tmp_path, query, label, n_folds, fold, accuracy
):
    scored_df = query(spark, sample_dir)
    labels = read_table(spark, sample_dir, "labels")
    assert scored_df.schema.simpleString().startswith(
        "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int"
    )
    rows = collect_rows(scored_df)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % n_folds == fold)
        for doc_id, held_out, *_ in rows
    )
    true_labels = dict(collect_rows(labels.select("doc_id", label)))
    assert (
        np.mean(
            [
                row[3] == true_labels[row[0]]
                for row in rows
                if row[1] and row[0] in true_labels
            ]
        )
        >= accuracy
    )

    held_out = F.crc32(F.col("doc_id").cast("string")) % n_folds == fold
    flipped_labels = labels.withColumn(
        label, F.when(held_out, 1 - F.col(label)).otherwise(F.col(label))
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(collect_rows(query(spark, str(tmp_path))), rows)
