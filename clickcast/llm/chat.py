"""Format chats as prefix trees, so turns shared by conversations are emitted and trained on once.

Conversations with the same first turn form a tree of turns, whose tokens are numbered depth-first.
Each token attends only to its ancestors and keeps its position id from the original conversations,
so one forward pass over a tree is equivalent to separate passes over its conversations.

The largest subtree is always visited first, which bounds the number of intervals covering a turn's
ancestors by log2 of the tree size. Offsets are computed with distributed sums over the whole table,
so no tree is ever collected into a single task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickcast.llm.documents import NULL_ID_SENTINEL
from clickcast.llm.lookups import join_salted, row_count
from clickcast.llm.pieces import PieceModel, decode, encode
from clickcast.llm.storage import stored
from clickcast.operators.ordering import running_totals

# A turn is serialised as TURN_START, its role, a newline, its text and TURN_END.
TURN_START, TURN_END = "<s>", "</s>"
TEXT_ESCAPES = (("&", "&amp;"), (TURN_START, "&lt;s>"), (TURN_END, "&lt;/s>"))
ROLE_ESCAPES = (*TEXT_ESCAPES, ("\n", "&#10;"))


class ChatForest(NamedTuple):
    """Conversations formatted as prefix trees.

    ``segments`` has one row per distinct turn of a tree: ``tree_id``, ``start`` (the token offset
    in the tree), ``token_ids``, ``position_ids``, ``loss_mask``, ``n_conversations`` (how many
    share the turn) and ``attends`` (its attention intervals, the last ending with its own tokens).
    ``conversations`` maps each ``conv_id`` to its ``tree_id`` and token ``intervals``.
    """

    segments: DataFrame
    conversations: DataFrame


def _escape(col_name: str, escapes: tuple[tuple[str, str], ...]) -> Column:
    escaped = F.coalesce(col_name, F.lit(""))
    for literal, entity in escapes:
        escaped = F.replace(escaped, F.lit(literal), F.lit(entity))
    return escaped


def _unescape(text: Column) -> Column:
    for literal, entity in reversed(ROLE_ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(literal))
    return text


def _conversation_window() -> WindowSpec:
    return Window.partitionBy("conv_id").orderBy("depth")


def _assign_node_ids(turns: DataFrame) -> DataFrame:
    """Add each turn's ``depth`` and ``node``, a 128-bit hash of the conversation up to it."""
    header = F.concat(_escape("role", ROLE_ESCAPES), F.lit("\n")).alias("header")
    escaped = turns.select(
        "conv_id", "turn", header, _escape("text", TEXT_ESCAPES).alias("body")
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "header", "body"
    )
    digest = F.sha2(F.concat_ws("\n", "depth", "header", "body"), 256)
    halves = [F.xxhash64(F.substring("digest", start, 32)) for start in (1, 33)]
    prefix_hashes = [F.bit_xor(half).over(_conversation_window()) for half in halves]
    return stored(
        escaped.withColumn("depth", F.row_number().over(turn_window))
        .withColumn("digest", digest)
        .withColumn("node", F.format_string("%016x%016x", *prefix_hashes))
        .withColumn("parent", F.lag("node").over(_conversation_window()))
        .withColumn("rank", F.coalesce("conv_id", F.lit(NULL_ID_SENTINEL)))
        .drop("turn", "digest")
    )


def _tokenize_nodes(
    visits: DataFrame, model: PieceModel, trained_role: str
) -> DataFrame:
    """Tokenize each distinct node and set its ``owner`` to the first conversation containing it."""
    node_cols = [F.first(name).alias(name) for name in ("parent", "header", "body")]
    aggregates = F.min("rank").alias("owner"), F.count("*").alias("n_conversations")
    encoded_cols = {
        name: encode(name, model, mark_start=False) for name in ("header", "body")
    }
    nodes = (
        visits.groupBy("node")
        .agg(*node_cols, *aggregates)
        .withColumn("is_trained", F.col("header") == f"{trained_role}\n")
        .withColumns(encoded_cols)
    )
    return stored(nodes.withColumn("n_tokens", F.size("header") + F.size("body") + 2))


def _sibling_offsets(visits: DataFrame) -> DataFrame:
    """Compute ``skipped`` per node: the token count of its preceding siblings' subtrees.

    Each node is counted only in its owner, so a subtree's size is a sum over its conversations.
    """
    owned = F.when(F.col("rank") == F.col("owner"), F.col("n_tokens"))
    suffix_tokens = F.sum(owned).over(
        Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    )
    size = F.sum("below")
    subtrees = (
        visits.withColumn("below", suffix_tokens)
        .filter("parent IS NOT NULL")
        .groupBy("parent", "node")
        .agg(
            size.alias("n_rows"),
            (-size).alias("smallness"),
            F.count("*").alias("n_visits"),
        )
    )
    totals = running_totals(stored(subtrees), ["parent"], ["smallness", "node"])
    offsets = totals.selectExpr(
        "node", "n_so_far - n_rows AS skipped", "n_visits AS n_rows"
    )
    return stored(offsets.filter("skipped > 0"))


def _with_tree_positions(visits: DataFrame) -> DataFrame:
    """Add each visit's ``tree_id``, first ``position``, ``start`` and ``attends`` intervals."""
    window = _conversation_window().rowsBetween(Window.unboundedPreceding, 0)
    start, skipped = F.col("start"), F.col("skipped")
    starts = F.array_prepend(
        F.collect_list(F.when(skipped > 0, start)).over(window), F.lit(0)
    )
    ends = F.array_append(
        F.collect_list(start - skipped).over(window), start + F.col("n_tokens")
    )
    intervals = F.expr("zip_with(starts, ends, (a, b) -> struct(a AS start, b AS end))")
    return (
        join_salted(visits, _sibling_offsets(visits), ["node"], "left")
        .withColumn("tree_id", F.first("node").over(window))
        .withColumn("is_last", F.lead("node").over(_conversation_window()).isNull())
        .withColumn("position", F.sum("n_tokens").over(window) - F.col("n_tokens"))
        .withColumn(
            "start",
            F.col("position") + F.coalesce(F.sum(skipped).over(window), F.lit(0)),
        )
        .withColumns({"starts": starts, "ends": ends})
        .withColumn("attends", intervals)
    )


def format_conversations(
    turns: DataFrame,
    model: PieceModel,
    trained_role: str = "assistant",
    train_on_end: bool = False,
) -> ChatForest:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into a :class:`ChatForest`.

    The loss mask covers the text of ``trained_role`` turns, plus their end tokens if
    ``train_on_end`` is set. Weight each segment's loss by ``n_conversations`` to match training on
    separate conversations.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one
    conversation. Duplicate rows count as separate turns. Null turn numbers sort last, and ties are
    broken by role and text. Text is never truncated. Other columns are ignored, and empty input
    returns an empty forest.
    """
    visits = _assign_node_ids(turns)
    nodes = _tokenize_nodes(visits, model, trained_role)
    sizes = nodes.selectExpr("node", "owner", "n_tokens", "n_conversations AS n_rows")
    with_sizes = join_salted(visits.drop("header", "body"), sizes, ["node"])
    layout = _with_tree_positions(stored(with_sizes)).withColumn(
        "is_own", F.col("rank") == F.col("owner")
    )
    columns = (
        "conv_id",
        "is_own",
        "is_last",
        "node",
        "tree_id",
        "start",
        "position",
        "attends",
    )
    layout = stored(layout.filter("is_own OR is_last").select(*columns))

    start_token, end_token = (
        F.lit([model.controls[token]]) for token in (TURN_START, TURN_END)
    )
    loss_mask = F.concat(
        F.array_repeat(F.lit(False), F.size("header") + 1),
        F.array_repeat("is_trained", F.size("body")),
        F.array(F.col("is_trained") & F.lit(train_on_end)),
    )
    segments = nodes.join(layout.filter("is_own"), "node").select(
        "tree_id",
        "start",
        F.concat(start_token, "header", "body", end_token).alias("token_ids"),
        F.expr("sequence(int(position), int(position) + n_tokens - 1) AS position_ids"),
        loss_mask.alias("loss_mask"),
        "attends",
        "n_conversations",
    )
    conversations = layout.filter("is_last").selectExpr(
        "conv_id", "tree_id", "attends AS intervals"
    )
    return ChatForest(segments, conversations)


def decode_conversations(forest: ChatForest, model: PieceModel) -> DataFrame:
    """Decode the tokens in each conversation's intervals to inspect the model input.

    Each row has ``conv_id``, the ``formatted`` text, the ``turns`` (``role`` and ``text``) parsed
    from it, and ``trained_text``, the unescaped text covered by the loss mask.
    """
    masked = F.filter("token_ids", lambda _, index: F.col("loss_mask")[index])
    decoded = forest.segments.withColumn("masked", masked).select(
        "tree_id",
        F.element_at("attends", -1)["start"].alias("interval_start"),
        "start",
        decode(F.col("token_ids"), model, mark_start=False, show_controls=True).alias(
            "text"
        ),
        decode(F.col("masked"), model, mark_start=False).alias("trained"),
    )
    intervals = forest.conversations.selectExpr(
        "conv_id", "tree_id", "inline(intervals) AS (interval_start, interval_end)"
    )
    join_keys = ["tree_id", "interval_start"]
    key_counts = intervals.groupBy(join_keys).agg(row_count())
    joined = join_salted(intervals, stored(decoded), join_keys, counts=key_counts)
    segments = F.sort_array(F.collect_list(F.struct("start", "text", "trained"))).alias(
        "pieces"
    )
    conversations = (
        joined.filter("start < interval_end").groupBy("conv_id").agg(segments)
    )

    def parse_turn(turn: Column) -> Column:
        role, text = (_unescape(F.split(turn, "\n", 2)[n]) for n in range(2))
        return F.struct(role.alias("role"), text.alias("text"))

    raw_turns = F.regexp_extract_all(
        "formatted", F.lit(f"(?s){TURN_START}(.*?){TURN_END}"), 1
    )
    return conversations.withColumn(
        "formatted", F.array_join("pieces.text", "")
    ).select(
        "conv_id",
        "formatted",
        F.transform(raw_turns, parse_turn).alias("turns"),
        _unescape(F.array_join("pieces.trained", "")).alias("trained_text"),
    )
