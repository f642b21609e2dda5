"""Synthetic text, small DataFrames and reference helpers for the corpus tests."""

import random
from collections import defaultdict
from importlib.resources import files

import duckdb

from wattlake.session import create_literal_df

SYLLABLES = (
    "ba be bo da di do ka ke ku la li lo ma me mi na no ra ri ru sa se ta ti".split()
)


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def create_partitioned_df(spark, rows, schema, partitions=3):
    return create_literal_df(spark, rows, schema).repartition(partitions)


def find_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, components = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return components


def run_duckdb_query(name, corpus_dir):
    """Run the named packaged DuckDB query against a corpus directory and return its rows."""
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages", "conversations", "embeddings"):
            conn.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return conn.sql(
            files("wattlake.llm").joinpath(f"{name}.sql").read_text("utf-8")
        ).fetchall()
