"""Chat formatting of reply trees: the best-scored branches become training conversations.

Messages name their parent, so a discussion is a tree. Self-joins that double their reach
each time (parent, grandparent, 4th ancestor, ...) give every message its root and the score
of the branch down to it, and later list the messages of the chosen branches. The number of
joins follows the logarithm of the longest branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

#: Marks of one turn: START role TEXT text END.
START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: Control strings of common chat templates are an opener, then one of these.
_REST = r"(\||/?s>|/?INST\])"
_OPENER = r"([<\[])"


def escaped(text: Column) -> Column:
    """Text in which no control string is left: a backslash follows its first character.

    Backslashes that already stand there get one more, so `unescaped` restores every text.
    """
    return F.regexp_replace(text, rf"{_OPENER}(\\*){_REST}", r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    """The original of a text made by `escaped`."""
    return F.regexp_replace(text, rf"{_OPENER}\\(\\*){_REST}", r"$1$2$3")


def _climb(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Root and branch score of each message, and its ancestor 1, 2, 4, ... steps up.

    Each step brings messages to their root.  When one brings none, all that still climb are in
    a reply cycle or below one, and never end.
    """
    nodes = stored(messages.select("id", F.col("parent").alias("up"), F.col("id").alias("root"),
                                   F.coalesce("score", F.lit(0.0)).cast("double").alias("total")))
    steps: list[DataFrame] = []
    before = None
    while True:
        climbing = nodes.filter(F.col("up").isNotNull())
        left = climbing.count()
        if left in (0, before):
            break
        before = left
        above = nodes.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("root").alias("above_root"),
                             F.col("total").alias("above_total"))
        moved = climbing.join(above, "up", "left")
        steps.append(moved.filter(F.col("above_root").isNotNull()).select("id", "up"))
        nodes = stored(nodes.filter(F.col("up").isNull()).unionByName(moved.select(
            "id", F.col("next").alias("up"), F.coalesce("above_root", "root").alias("root"),
            (F.col("total") + F.coalesce("above_total", F.lit(0.0))).alias("total"))))
    return nodes.filter(F.col("up").isNull()), steps


def chosen_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Messages of the best branches: leaf, id, steps (0 at the leaf).

    `messages` has id (unique), parent (null at a root), score (null counts as 0). Branches
    from root to leaf are ranked within their tree by the sum of scores, ties to the smaller
    leaf id, and the best `per_tree` are listed. A message whose parent is missing is a root;
    messages in a reply cycle belong to no branch.
    """
    nodes, steps = _climb(messages)
    leaves = nodes.join(messages.select(F.col("parent").alias("id")), "id", "left_anti")
    order = Window.partitionBy("root").orderBy(F.desc("total"), "id")
    best = leaves.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_tree)
    path = best.select(F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("steps"))
    for power, step in reversed(list(enumerate(steps))):  # the longest first, while there are few rows
        both = F.array(F.struct("id", "steps"),
                       F.struct(F.col("up").alias("id"), (F.col("steps") + 2 ** power).alias("steps")))
        path = (path.join(step, "id", "left")
                .select("leaf", F.explode(F.filter(both, lambda x: x["id"].isNotNull())).alias("at"))
                .select("leaf", "at.id", "at.steps"))
    return path


def format_conversations(messages: DataFrame, per_tree: int = 1, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row for each chosen branch: leaf, formatted text, loss_spans.

    `messages` has id, parent, score, role and text; null roles and texts are empty. A turn
    is written as START role TEXT text END with role and text escaped. `loss_spans` has an
    entry for each turn: where in the turn the text under the loss mask starts (from 0), and
    its length, 0 for turns of other roles.
    """
    role, text = (escaped(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(START), role, F.lit(TEXT))
    bears_loss = F.coalesce(F.col("role").isin(*loss_roles), F.lit(False))
    turns = messages.select(
        "id", F.concat(head, text, F.lit(END)).alias("turn"),
        F.struct(F.length(head).alias("start"), F.when(bears_loss, F.length(text)).otherwise(0).alias("length")).alias("span"))
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("steps")).alias("at"), "turn", "span")))
    return (chosen_branches(messages, per_tree).join(turns, "id").groupBy("leaf").agg(ordered.alias("turns"))
            .select("leaf", F.array_join("turns.turn", "").alias("formatted"), F.col("turns.span").alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn, unescaped, from a formatted conversation."""
    def parts(turn: Column) -> Column:
        at = F.instr(turn, TEXT)
        return F.struct(unescaped(F.substring(turn, F.lit(len(START) + 1), at - len(START) - 1)).alias("role"),
                        unescaped(F.substring(turn, at + len(TEXT), F.length(turn))).alias("text"))

    return F.transform(_split_turns(formatted), parts)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, unescaped, one entry for each turn."""
    return F.zip_with(_split_turns(formatted), loss_spans,
                      lambda turn, span: unescaped(F.substring(turn, span["start"] + 1, span["length"])))


def _split_turns(formatted: Column) -> Column:
    """Turns without their END; what follows the last END is empty and left out."""
    turns = F.split(formatted, rf"\Q{END}\E")
    return F.slice(turns, F.lit(1), F.size(turns) - 1)


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as reply trees of one branch each.

    Each row replies to the one before it by turn; rows of one turn follow by role and text,
    and repeated rows stay. Ids hold conv_id and position; rows without conv_id go together.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
    at = F.col("at")
    return (conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("at"))
            .select("conv_id", F.concat_ws("/", name, at).alias("id"),
                    F.when(at > 1, F.concat_ws("/", name, at - 1)).alias("parent"),
                    F.lit(0.0).alias("score"), "role", "text"))
