"""Deduplicate chat logs and render them as training text.

A log that stores the whole conversation on every request contains each exchange many times. Each
message is assigned a rolling hash of the conversation up to that point. A conversation whose final
hash matches an intermediate hash of another is a prefix of it, and an anti-join drops it before any
text is rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.operators.ordered import Series, with_position, with_running_totals
from wattlake.session import materialize

TURNS_PER_WINDOW = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each message as ``opening``, role, newline, text, ``closing`` and newline.

    Conversations with more than ``part_messages`` messages are split into multiple parts.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"
    part_messages: int = 1024

    def escaped(self, text: Column) -> Column:
        """Escape template markers with a zero-width space so that the text cannot inject a message."""
        for marker in filter(None, (self.opening, self.closing)):
            text = F.replace(
                text, F.lit(marker), F.lit(f"{marker[0]}\u200b{marker[1:]}")
            )
        return text


def _content_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.isnull("role"), "role", F.isnull("text"), "text")


def _prepare_messages(turns_df: DataFrame) -> DataFrame:
    """Derive a non-null ``chat`` key and an ``order`` sort key: the turn number plus a fractional tiebreaker."""
    turn = F.coalesce(F.col("turn").cast("decimal(20, 0)"), F.expr("1e19BD"))
    tiebreaker = F.pmod(_content_hash(0), F.lit(10**16)).cast(
        "decimal(16, 0)"
    ) * F.expr("1e-16BD")
    return turns_df.select(
        F.struct("conv_id").alias("chat"),
        (turn + tiebreaker).alias("order"),
        "role",
        "text",
    )


def _with_prefix_hashes(messages_df: DataFrame) -> DataFrame:
    """Compute each distinct message's ``position``, conversation ``length`` and 128-bit rolling ``prefix`` hash."""
    hashed_df = messages_df.select(
        "chat", "order", _content_hash(1).alias("low"), _content_hash(2).alias("high")
    )
    numbered_df = with_position(
        hashed_df.distinct(),
        Series(["chat"], "order", TURNS_PER_WINDOW),
        "position",
        "length",
    )
    hash_terms = {
        name: F.xxhash64("position", name).cast("decimal(19, 0)")
        for name in ("low", "high")
    }
    by_position = Series(["chat"], "position", TURNS_PER_WINDOW)
    cumulative_df = with_running_totals(
        materialize(numbered_df).withColumns(hash_terms), by_position, *hash_terms
    )
    prefix = F.struct("low_so_far", "high_so_far").alias("prefix")
    return materialize(
        cumulative_df.select("chat", "order", "position", "length", prefix)
    )


def _drop_prefix_conversations(hashed_df: DataFrame) -> DataFrame:
    by_content = hashed_df.filter("position = length").groupBy("prefix", "length")
    deduplicated_df = by_content.agg(
        F.min("chat").alias("chat"), F.count("*").alias("n_copies")
    )
    return deduplicated_df.join(
        hashed_df.filter("position < length").select("prefix").distinct(),
        "prefix",
        "left_anti",
    )


def find_maximal_conversations(turns_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for the conversations that :func:`render_chats` keeps."""
    maximal_df = _drop_prefix_conversations(
        _with_prefix_hashes(_prepare_messages(turns_df))
    )
    return maximal_df.select(
        "chat.conv_id", F.col("length").alias("n_turns"), "n_copies"
    )


def render_chats(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each distinct conversation that is not a prefix of another.

    The input columns are ``conv_id``, ``turn``, ``role`` and ``text``. Roles and texts are compared
    exactly; turn numbers only determine the order. Identical conversations are deduplicated to the
    lowest ID and counted in ``n_copies``. The result has one row per conversation and zero-based
    ``part``, with the conversation's ``n_turns``, the part's ``text`` and its ``trained_spans``: the
    code point offsets ``[start, stop)`` of each ``trained_role`` text, including its closing marker.

    Duplicate rows count once. Different messages with the same turn number are all kept and ordered
    deterministically by content, and messages with a null turn number sort last. Null text is rendered
    as an empty string and a null role as the template's ``missing_role``. Rows with a null ``conv_id``
    form one conversation. Text is never truncated. Other columns are ignored, and empty input
    produces an empty result.
    """
    messages_df = _prepare_messages(turns_df)
    hashed_df = _with_prefix_hashes(messages_df)

    def get_part_index(position_col: str) -> Column:
        return F.floor((F.col(position_col) - 1) / template.part_messages)

    # Few messages fall beyond the first part, so Spark can usually broadcast them and avoid shuffling any text.
    overflow_df = materialize(
        hashed_df.select(
            "chat", "order", get_part_index("position").alias("part")
        ).filter("part > 0")
    )
    parts_df = _drop_prefix_conversations(hashed_df).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), get_part_index("length")))
    )
    retained_df = (
        messages_df.join(overflow_df, ["chat", "order"], "left")
        .fillna(0, "part")
        .join(parts_df, ["chat", "part"])
    )

    role = template.escaped(F.coalesce("role", F.lit(template.missing_role)))
    header = F.concat(F.lit(template.opening), role, F.lit("\n"))
    body = F.concat(
        template.escaped(F.coalesce("text", F.lit(""))), F.lit(template.closing)
    )
    group_cols = ["chat", "part", "length", "n_copies"]
    rendered_df = retained_df.select(
        *group_cols, "order", "role", header.alias("head"), body.alias("body")
    ).distinct()

    message = F.concat("head", "body", F.lit("\n"))
    stop = (
        F.sum(F.length(message)).over(
            Window.partitionBy("chat", "part").orderBy("order")
        )
        - 1
    )
    span = F.struct((stop - F.length("body")).alias("start"), stop.alias("stop"))
    spans_df = rendered_df.withColumn(
        "span", F.when(F.col("role") == template.trained_role, span)
    )
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("order", message.alias("message")))
    )
    return (
        spans_df.groupBy(*group_cols)
        .agg(
            F.array_join(sorted_messages["message"], "").alias("text"),
            F.sort_array(F.collect_list("span")).alias("trained_spans"),
        )
        .select(
            "chat.conv_id",
            "part",
            F.col("length").alias("n_turns"),
            "n_copies",
            "text",
            "trained_spans",
        )
    )
