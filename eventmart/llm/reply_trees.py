"""Convert reply trees to formatted conversations: enumerate the root-to-leaf paths, rank them and format the best.

A message has a ``conv_id``, a ``message_id`` within it, a ``parent_id``, a ``role``, a ``text`` and a ``score``.
Ancestors are resolved by pointer jumping: each self-join doubles the distance covered, so a depth of ``d`` takes
``log2(d)`` joins, and as many again to expand the selected paths into messages. These joins shuffle only ids and sums.
A large tree is never collected in one task, however wide it is; only a single path is, when it becomes one row.

This module uses only the DataFrame API.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.chat_template import (
    ASSISTANT,
    extract_span_texts,
    parse_turns,
    format_turn_parts,
)
from eventmart.llm.steps import stored_steps
from eventmart.operators.joins import find_hot_keys, is_hot_key, salted_join
from eventmart.operators.ranking import top_k_per_group, with_position
from eventmart.sources.scratch import Store, materialize

# When rows share an id, the one that sorts highest by these columns is kept.
_PRECEDENCE_COLUMNS = ("score", "parent_id")

_BRANCH_COLUMNS = ("leaf_id", "branch_rank", "branch_score")


def select_top_paths(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return the top ``max_branches`` paths per conversation (all if ``None``), with one row per message on a path.

    Paths are ranked by mean message score; null scores are ignored, and paths with no scores rank last.
    Ties go to the longer path, then to the smaller leaf id. The columns are ``conv_id``, ``leaf_id``, ``branch_rank``,
    ``branch_score``, ``position`` (1 at the root) and ``message_id``.

    A message whose parent is null or missing is a root. Messages in or below a cycle, and those with a null id, are
    excluded. For duplicate ids, the highest-scoring row is kept. Rows with a null ``conv_id`` form one conversation.
    """
    with stored_steps(messages.sparkSession) as store:
        links = store(_build_parent_links(messages))
        n_links = links.count()
        jump_tables = _build_jump_tables(links, n_links, store)
        leaves = _select_top_leaves(links, jump_tables, max_branches)
        path = F.struct(
            "conv_id", "leaf_id", F.col("position").alias("branch_rank"), "branch_score"
        ).alias("path")
        path_nodes = store(
            leaves.select(path, F.col("length").alias("position"), "node")
        )
        for level in reversed(range(len(jump_tables) - 1)):
            descendants = path_nodes.filter(F.col("position") > 2**level)
            hot_keys = find_hot_keys(
                descendants, ["node"], at_most=max_branches or n_links
            )
            ancestors = salted_join(
                descendants,
                jump_tables[level].select("node", "above"),
                ["node"],
                hot=hot_keys,
            )
            path_nodes = path_nodes.union(
                store(
                    ancestors.select(
                        "path",
                        (F.col("position") - 2**level).alias("position"),
                        "above",
                    )
                )
            )
        return materialize(
            path_nodes.select("path.*", "position", "node.message_id"), "paths"
        )


def format_conversations(
    messages: DataFrame, max_branches: int | None = 1
) -> DataFrame:
    """Select each conversation's top paths with :func:`select_top_paths` and format them with :func:`format_paths`."""
    return format_paths(select_top_paths(messages, max_branches), messages)


def format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per path from :func:`select_top_paths`, with ``n_turns``, ``formatted`` text and ``loss_spans``.

    ``messages`` needs only the two ids, ``role`` and ``text``, so texts can be stored separately from the links. Texts
    are shuffled once, by conversation. For a tree too large for one task, they are shuffled by message, then by path.

    A span covers the escaped text of one assistant turn, in code points. Role and text are treated as empty when null
    or when the message is missing from ``messages``. Other columns are ignored, and empty ``paths`` gives no rows.
    """
    conv_keys = ["conv_id"]
    message_keys = ["conv_id", "message_id"]
    precedence = [name for name in _PRECEDENCE_COLUMNS if name in messages.columns]
    steps = paths.select(
        *message_keys, F.struct(*_BRANCH_COLUMNS, "position").alias("step")
    )
    contents = messages.select(
        *message_keys, F.struct(*precedence, "role", "text").alias("said")
    )
    combined = steps.unionByName(contents, allowMissingColumns=True)
    hot_keys = find_hot_keys(combined, conv_keys)
    is_skewed = is_hot_key(combined, conv_keys, hot_keys)

    colocated = combined.filter(~is_skewed).repartition(*conv_keys)
    filled = colocated.withColumn(
        "said", F.max("said").over(Window.partitionBy(*message_keys))
    )
    unskewed_paths = _concatenate_turns(filled.filter(F.col("step").isNotNull()))
    if not hot_keys:
        return unskewed_paths
    deduplicated = (
        contents.filter(is_skewed)
        .groupBy(_node_key("message_id").alias("node"))
        .agg(F.max("said").alias("said"))
    )
    skewed_steps = salted_join(
        steps.filter(is_skewed).withColumn("node", _node_key("message_id")),
        deduplicated,
        ["node"],
        "left",
    )
    return unskewed_paths.union(_concatenate_turns(skewed_steps))


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Parse each conversation back from ``formatted`` and ``loss_spans`` alone, and return counts and digests.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text under the loss mask.
    """
    formatted = F.col("formatted")
    parsed = conversations.select(
        "conv_id",
        parse_turns(formatted).alias("turns"),
        F.array_join(extract_span_texts(formatted, F.col("loss_spans")), "").alias(
            "loss"
        ),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _node_key(id_column: str) -> Column:
    """Build a null-safe join key. Null struct fields compare equal, so a null ``conv_id`` joins like any other."""
    return F.struct("conv_id", F.col(id_column).alias("message_id"))


def _build_parent_links(messages: DataFrame) -> DataFrame:
    """Return each message as a one-node path segment: parent (``above``), ``length``, ``scored`` count, ``total``."""
    grouped = messages.filter(F.col("message_id").isNotNull()).groupBy(
        _node_key("message_id").alias("node")
    )
    deduplicated = grouped.agg(
        F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("best")
    ).select("node", "node.conv_id", "best.*")
    score = F.nanvl(F.col("score").cast("double"), F.lit(None))
    return deduplicated.select(
        "node",
        F.when(F.col("parent_id").isNotNull(), _node_key("parent_id")).alias("above"),
        F.lit(1).cast("long").alias("length"),
        score.isNotNull().cast("long").alias("scored"),
        F.coalesce(score, F.lit(0.0)).alias("total"),
    )


def _build_jump_tables(links: DataFrame, n_links: int, store: Store) -> list[DataFrame]:
    """Build the ancestor tables by pointer jumping.

    Table ``k`` holds a path segment of up to ``2**k`` messages for each node that earlier tables did not resolve to a
    root. In a forest every iteration resolves some node, so if one resolves none, the rest are in or below a cycle.
    """
    sum_columns = ("length", "scored", "total")
    jump_tables = [links]
    is_unresolved = F.col("above").isNotNull()
    n_unresolved = links.filter(is_unresolved).count()
    while n_unresolved:
        segments = reduce(
            DataFrame.union,
            [table.filter(~is_unresolved) for table in jump_tables[:-1]],
            jump_tables[-1],
        )
        ancestors = segments.select(
            F.col("node").alias("above"),
            F.struct("above", *sum_columns).alias("onward"),
        )
        unresolved = jump_tables[-1].filter(is_unresolved)
        joined = salted_join(
            unresolved,
            ancestors,
            ["above"],
            "left",
            find_hot_keys(unresolved, ["above"], at_most=n_links),
        )
        updated_sums = [
            (F.col(name) + F.coalesce(f"onward.{name}", F.lit(0))).alias(name)
            for name in sum_columns
        ]
        jump_tables.append(store(joined.select("node", "onward.above", *updated_sums)))
        prev_n_unresolved = n_unresolved
        n_unresolved = jump_tables[-1].filter(is_unresolved).count()
        if n_unresolved == prev_n_unresolved:
            break
    return jump_tables


def _select_top_leaves(
    links: DataFrame, jump_tables: list[DataFrame], max_branches: int | None
) -> DataFrame:
    resolved = reduce(DataFrame.union, jump_tables).filter(F.col("above").isNull())
    leaves = resolved.join(
        links.select(F.col("above").alias("node")).distinct(), "node", "left_anti"
    ).select(
        "node",
        "node.conv_id",
        F.col("node.message_id").alias("leaf_id"),
        "length",
        F.try_divide("total", "scored").alias("branch_score"),
    )
    order = [F.desc_nulls_last("branch_score"), F.desc("length"), F.asc("leaf_id")]
    if max_branches is None:
        return with_position(leaves, order, within=["conv_id"])
    return top_k_per_group(leaves, ["conv_id"], order, max_branches)


def _concatenate_turns(steps: DataFrame) -> DataFrame:
    """Aggregate the rows for each ``step`` and its message content (``said``) into one formatted row per path."""
    role = F.col("said.role")
    prefix, body, suffix = format_turn_parts(role, F.col("said.text"))
    turns = steps.select(
        "conv_id", "step.*", "said", prefix.alias("opening"), body.alias("body")
    )
    turns = turns.withColumn("turn", F.concat("opening", "body", suffix))
    preceding_window = (
        Window.partitionBy("conv_id", "leaf_id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Compute lengths first, so that the window sort carries each text only once, in the turn column.
    turns = turns.withColumns(
        {
            "lead": F.length("opening"),
            "answer": F.when(role == ASSISTANT, F.length("body")),
        }
    )
    start = F.coalesce(
        F.sum(F.length("turn")).over(preceding_window), F.lit(0)
    ) + F.col("lead")
    span = F.struct(start.cast("int").alias("start"), F.col("answer").alias("length"))
    turns = turns.withColumn("span", F.when(F.col("answer").isNotNull(), span))
    return turns.groupBy("conv_id", *_BRANCH_COLUMNS).agg(
        F.count("*").alias("n_turns"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "turn")))["turn"], ""
        ).alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )
