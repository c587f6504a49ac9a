"""Select conversations from reply trees using only DataFrame functions.

Path scores are computed by pointer jumping: each self-join doubles the distance covered towards the
root, so a message at depth d takes part in log2(d) joins. Only the selected leaves are expanded
into full paths, reusing the same jump tables, and the message texts are joined last.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    nanvl,
    nullifzero,
    row_number,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from tillstream.llm.frames import text_or_empty
from tillstream.operators.joins import prefilter_by_keys
from tillstream.operators.ranking import top_per_group
from tillstream.session import materialize

_MESSAGE_KEYS = ["tree_id", "message_id"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows into messages for ``select_best_branches``.

    Each row's parent is the previous row. Rows with the same turn, including duplicates, are
    ordered by role and text, and rows with a null turn come last.
    """
    role = coalesce("role", lit("")).alias("role")
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    position = row_number().over(turn_window)
    return turns.select("conv_id", "turn", role, text_or_empty()).select(
        col("conv_id").alias("tree_id"),
        position.alias("message_id"),
        nullifzero(position - 1).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def select_best_branches(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Return the top ``per_tree`` root-to-leaf paths of each tree, or all paths if it is None.

    ``messages`` has tree_id, message_id, parent_id, role, text and score. The result has tree_id,
    leaf_id, ``place`` (1-based rank), ``score`` (the mean along the path) and ``turns`` (role and
    text, root first). Ties are broken by the longer path, then the smaller leaf id.

    A message whose parent is null or missing is a root. A null role or text is treated as empty,
    and a null or NaN score as 0. Rows with the same ids are deduplicated, keeping the highest
    score. Rows with a null tree or message id, or whose ancestors form a cycle, are excluded.
    """
    nodes = materialize(_deduplicate_messages(messages))
    totals, jump_tables = _compute_path_totals(nodes)
    parents = nodes.select("tree_id", col("parent_id").alias("message_id")).distinct()
    mean = (col("total") / col("length")).alias("score")
    leaves = totals.join(parents, _MESSAGE_KEYS, "left_anti").select(
        *_MESSAGE_KEYS, "length", mean
    )
    order = [desc("score"), desc("length"), "message_id"]
    top_leaves = top_per_group(
        leaves, ["tree_id"], order, 2**31 - 1 if per_tree is None else per_tree
    )
    path_rows = _expand_paths(materialize(top_leaves), jump_tables).join(
        nodes.drop("score"), _MESSAGE_KEYS
    )
    path = sort_array(collect_list(struct("height", "role", "text")), asc=False)
    return path_rows.groupBy("tree_id", "leaf_id", "place", "score").agg(
        transform(path, lambda turn: turn.dropFields("height")).alias("turns")
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    content = struct(
        score.alias("score"),
        "parent_id",
        coalesce("role", lit("")).alias("role"),
        text_or_empty(),
    )
    return (
        messages.select(*_MESSAGE_KEYS, content.alias("content"))
        .dropna(subset=_MESSAGE_KEYS)
        .groupBy(*_MESSAGE_KEYS)
        .agg(F.max("content").alias("content"))
        .select(*_MESSAGE_KEYS, "content.*")
    )


def _compute_path_totals(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``length`` and ``total`` score of each root-to-message path, and the jump tables.

    Jump table k maps each sufficiently deep message to its 2**k-th ancestor (``above``).
    """
    paths = nodes.select(
        *_MESSAGE_KEYS,
        col("parent_id").alias("above"),
        lit(1).cast("long").alias("length"),
        col("score").alias("total"),
    )
    reached_root = col("above").isNull()
    resolved = paths.where(reached_root)
    pending = paths.where(~reached_root)
    jump_tables, previous_count = [], None
    # Stop when an iteration resolves no messages: the remaining ones all lead into cycles.
    while (pending_count := pending.count()) not in (0, previous_count):
        ancestors = prefilter_by_keys(resolved, pending.select("tree_id")).union(
            pending
        )
        ancestors = ancestors.toDF(
            "tree_id", "above", "beyond", "upper_length", "upper_total"
        )
        paths = materialize(
            pending.join(ancestors, ["tree_id", "above"], "left").select(
                *_MESSAGE_KEYS,
                col("beyond").alias("above"),
                (col("length") + zeroifnull("upper_length")).alias("length"),
                (col("total") + zeroifnull("upper_total")).alias("total"),
            )
        )
        jump_tables.append(pending.select(*_MESSAGE_KEYS, "above"))
        resolved = resolved.union(paths.where(reached_root))
        pending = paths.where(~reached_root)
        previous_count = pending_count
    return resolved, jump_tables


def _expand_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Return one row per message on each leaf's path, with its ``height`` above the leaf.

    Each path starts with the longest jump that fits, so its row count doubles with each join.
    """
    branch_cols = ["tree_id", "leaf_id", "place", "score", "length"]
    leaf_rows = leaves.withColumn("leaf_id", col("message_id")).select(
        *branch_cols, "message_id", lit(0).cast("long").alias("height")
    )
    path_rows = leaf_rows.limit(0)
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        current = struct("message_id", "height")
        ancestor = struct(
            col("above").alias("message_id"), (col("height") + 2**level).alias("height")
        )
        path_rows = (
            path_rows.union(
                leaf_rows.where(col("length").between(2**level + 1, 2 ** (level + 1)))
            )
            .join(jump_table, _MESSAGE_KEYS, "left")
            .select(*branch_cols, inline(array(current, ancestor)))
            .where(col("height") < col("length"))
        )
    return path_rows.union(leaf_rows.where(col("length") == 1))
