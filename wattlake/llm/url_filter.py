"""URL filtering with a small set of hand-written rules and a block list of any size.

A blocked Bloom filter over the list's canonical URLs rules out most pages map-side. Only candidate
matches are shuffled into a hash join with the list, which removes the false positives.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.bloom import BlockedBloomFilter
from wattlake.llm.urls import canonical_url, extract_host, extract_path
from wattlake.session import materialize


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a lowercase host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = (F.col("host") == self.host) | F.col("host").endswith(
            f".{self.host}"
        )
        return host_matches & F.col("path").startswith(self.path)


def _best_rule_field(rules: Sequence[UrlRule], field: str) -> Column:
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
        reverse=True,
    )
    return F.coalesce(
        *(F.when(rule.fits(), getattr(rule, field)) for rule in ranked_rules),
        F.lit(None).cast("string"),
    )


def with_url_verdicts(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    filter_bytes: int = 1 << 26,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` to rows with a ``url``.

    A row is ``listed`` if its canonical URL matches that of a ``url`` in the block list. The longest
    matching rule sets the verdict, with ties going to the longer host and then to ``block``. If no
    rule matches, the verdict is ``block`` for listed rows and ``allow`` otherwise. ``filter_bytes``
    caps the Bloom filter's size, which affects performance but never the verdicts.

    A null URL, or one without ``://``, has an empty host and path and is never listed. URLs are
    never truncated. Duplicate rows are kept, while block list entries are deduplicated. Other
    columns pass through unless an output column replaces them. Empty ``pages`` produces empty output.
    """
    listed_urls = (
        block_list.select(canonical_url(F.col("url")).alias("canonical_url"))
        .dropna()
        .distinct()
    )
    listed_urls = materialize(listed_urls).withColumn("listed", F.lit(True))
    join_key = F.col("canonical_url")
    is_candidate = BlockedBloomFilter.of(
        listed_urls, join_key, max_bytes=filter_bytes
    ).may_contain(join_key)

    url = F.col("url")
    url_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "canonical_url": canonical_url(url),
    }
    parsed = pages.drop("listed").withColumns(url_columns)
    joined = parsed.filter(is_candidate).join(
        listed_urls.hint("shuffle_hash"), "canonical_url", "left"
    )
    combined = (
        parsed.filter(~is_candidate)
        .unionByName(joined, allowMissingColumns=True)
        .fillna(False, "listed")
    )
    fallback_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    verdict = F.coalesce(_best_rule_field(rules, "verdict"), fallback_verdict)
    return combined.withColumns(
        {"rule": _best_rule_field(rules, "name"), "verdict": verdict}
    )
