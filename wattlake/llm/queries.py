"""Predefined jobs that run each operator with production settings over a full corpus table.

The corpus directory stores these tables as ``NAME.parquet``: ``documents`` (doc_id, text, source),
``labels`` (doc_id, toxic, quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html),
``block_list`` (url), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id,
embedding, label). Each job requires only the tables it reads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.chats import render_chats
from wattlake.llm.decontamination import benchmark_overlap
from wattlake.llm.embedding_duplicates import CosineSearch, cluster_embeddings
from wattlake.llm.main_text import with_main_text
from wattlake.llm.mixing import MixPlan, mix_sources, count_sampled_tokens
from wattlake.llm.near_duplicates import ChosenPathConfig, near_duplicate_groups
from wattlake.llm.quality import QualityModel, train_quality, with_quality
from wattlake.llm.toxicity import ToxicityModel, train_toxicity, with_toxicity
from wattlake.llm.training import in_fold
from wattlake.llm.url_filter import UrlRule, with_url_verdicts
from wattlake.llm.warc import WebArchive, base32_sha1
from wattlake.session import new_scratch_path

# (number of folds, held-out fold), followed by the minimum score for predicting label 1.
TOXICITY_FOLD, TOXIC_FROM = (3, 1), 0.7
QUALITY_FOLD, GOOD_FROM = (5, 0), 0.3
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
MIX = MixPlan(volume=1.5, max_passes=2)
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def page_articles(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    articles = with_main_text(read_table(spark, corpus_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Archive all pages, look them up by URL, and return metadata for each record read back."""
    pages = read_table(spark, corpus_dir, "pages")
    archive = WebArchive(spark, new_scratch_path(spark, "archive"))
    archive.write(pages)
    return archive.read(archive.index.captures_of(pages)).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold on five-word shingles."""
    return near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), ChosenPathConfig(percent=85)
    )


def document_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matching items."""
    overlap = benchmark_overlap(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def training_chats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Render each conversation that is not a prefix of another, along with its assistant spans."""
    return render_chats(read_table(spark, corpus_dir, "conversations"))


def _read_training_labels(
    spark: SparkSession, corpus_dir: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    return (
        read_table(spark, corpus_dir, "labels")
        .filter(~in_fold(*fold))
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, fold: tuple[int, int], threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        in_fold(*fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train the toxicity model on the corpus's labelled documents, excluding the held-out fold."""
    labels = _read_training_labels(spark, corpus_dir, "toxic", TOXICITY_FOLD)
    return train_toxicity(read_table(spark, corpus_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, along with its nearest labelled examples."""
    scored = with_toxicity(
        read_table(spark, corpus_dir, "documents"), toxicity_model(spark, corpus_dir)
    )
    return _select_predictions(scored, TOXICITY_FOLD, TOXIC_FROM, "evidence")


def quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    """Train the quality model on the corpus's labelled documents, excluding the held-out fold."""
    labels = _read_training_labels(spark, corpus_dir, "quality", QUALITY_FOLD)
    return train_quality(read_table(spark, corpus_dir, "documents"), labels)


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality."""
    scored = with_quality(
        read_table(spark, corpus_dir, "documents"), quality_model(spark, corpus_dir)
    )
    return _select_predictions(scored, QUALITY_FOLD, GOOD_FROM)


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Link and cluster the vectors within each label, using a cosine similarity threshold of 0.93."""
    return cluster_embeddings(
        read_table(spark, corpus_dir, "embeddings"), CosineSearch(threshold=0.93)
    )


def weighted_mix(docs: DataFrame) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the total word count, with at most two passes."""
    weight = F.get(
        F.lit(list(SOURCE_WEIGHTS)), F.col("source_no") % len(SOURCE_WEIGHTS)
    )
    return count_sampled_tokens(mix_sources(docs, weight, MIX))


def document_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words sampled per document in the weighted mix of all sources."""
    return weighted_mix(read_table(spark, corpus_dir, "documents")).drop("pieces")


def classify_pages(pages: DataFrame, block_list: DataFrame) -> DataFrame:
    """Classify each page's ``url`` with ``URL_RULES``, falling back to the block list if no rule matches."""
    classified = with_url_verdicts(pages, block_list, URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "listed")


def listed_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page using the URL rules and the corpus's block list."""
    return classify_pages(
        read_table(spark, corpus_dir, "pages"),
        read_table(spark, corpus_dir, "block_list"),
    )
