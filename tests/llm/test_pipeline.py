"""Tests that each stage of the corpus pipeline drops only the expected rows."""

from functools import cache

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import create_partitioned_df
from tests.llm.test_near_duplicates import brute_force_deduplicate
from tests.support import assert_same_rows, collect_rows
from wattlake.llm.queries import document_contamination, read_table
from wattlake.session import materialize

CONFLICTING_COLUMNS = ("score", "label", "kept", "size", "text_hash", "taken")


@pytest.fixture(scope="module", autouse=True)
def models_are_trained_once():
    with pytest.MonkeyPatch.context() as monkeypatch:
        for name in ("toxicity_model", "quality_model"):
            monkeypatch.setattr(
                corpus_pipeline, name, cache(getattr(corpus_pipeline, name))
            )
        yield


def ids_of(docs):
    return {doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))}


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    results = [read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sample_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    (
        input_ids,
        non_toxic_ids,
        high_quality_ids,
        deduplicated_ids,
        decontaminated_ids,
        mixed_ids,
    ) = map(ids_of, results)

    labels = read_table(spark, sample_dir, "labels")
    for before, after, drop_condition, min_recall in (
        (input_ids, non_toxic_ids, "toxic = 1", 0.6),
        (non_toxic_ids, high_quality_ids, "quality = 0", 0.95),
    ):
        ids_to_drop, ids_to_keep = (
            ids_of(labels.filter(condition)) & before
            for condition in (drop_condition, f"not {drop_condition}")
        )
        assert (
            after <= before
            and len(ids_to_drop - after) >= min_recall * len(ids_to_drop)
            and len(ids_to_keep & after) >= 0.99 * len(ids_to_keep)
        )
    assert deduplicated_ids == {
        row[0]
        for row in brute_force_deduplicate(
            collect_rows(results[2].select("doc_id", "text")), 80
        )
        if row[-1]
    }
    assert decontaminated_ids == deduplicated_ids - ids_of(
        document_contamination(spark, sample_dir).filter("contaminated")
    )
    assert (
        mixed_ids <= decontaminated_ids
        and results[-1].filter("taken = 0 or size(pieces) = 0").isEmpty()
    )
    n_words = sum(
        len(text.encode().split())
        for (text,) in collect_rows(results[-2].select("text"))
    )
    assert results[-1].groupBy().sum("taken").first()[0] == pytest.approx(
        1.5 * n_words, rel=0.001
    )
    assert_same_rows(
        collect_rows(corpus_pipeline.run(spark, sample_dir)), collect_rows(results[-1])
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    items = collect_rows(read_table(spark, sample_dir, "benchmark").limit(1))
    rows = [
        (1, None, None),
        (2, "", "a"),
        (None, "no id", "a"),
        (3, "word " * 200_000, None),
    ]
    rows += 2 * [(4, items[0][1], "b")]
    docs = create_partitioned_df(spark, rows, "doc_id long, text string, source string")
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x")))
    result = stage(spark, docs, sample_dir)
    output_rows = collect_rows(result)
    assert collect_rows(stage(spark, docs.limit(0), sample_dir)) == []
    if name == "mixing":
        assert_same_rows(
            [row[:2] for row in output_rows],
            [(doc_id, len(text.split())) for doc_id, text, _ in rows if text],
        )
        return
    assert result.dtypes == docs.dtypes and {row[:3] for row in output_rows} <= set(
        rows
    )
    expected = {
        "toxicity": rows,
        "near_duplicates": rows[:-1],
        "decontamination": rows[:-2],
    }
    if name in expected:
        assert_same_rows([row[:3] for row in output_rows], expected[name])
    else:
        assert 3 not in {row[0] for row in output_rows}
