"""Chart-of-accounts outline -> account classification.

The chart arrives as an outline in pre-order: each row names a label (``child``) and
the label it hangs under (``parent``).  A row hangs under the nearest earlier row whose
label equals its parent; paths run from below the root down to each node.  Account
nodes (``<corp> <6 digits> <name>``) are classified by the first levels of their path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import sql_literal
from ledgerlake.sources.rules import Rules
from ledgerlake.sources.sinks import stored

ACCOUNT_LABEL = r"^([^ ]*) ([0-9]{6}) (.*)$"


def resolve_parents(outline: DataFrame) -> DataFrame:
    """``row_no, child, parent_row``: each row's parent is the nearest earlier row whose
    ``child`` equals its ``parent``.

    Definitions and references share one stream per label, ordered by row; each
    reference takes the last definition before it, so no pairs of rows are formed.
    """
    stream = (outline.selectExpr("child AS label", "row_no AS pos", "1 AS kind", "row_no AS def_row",
                                 "CAST(NULL AS BIGINT) AS ref_row")
              .unionByName(outline.where("parent IS NOT NULL").selectExpr(
                  "parent AS label", "row_no AS pos", "0 AS kind", "CAST(NULL AS BIGINT) AS def_row",
                  "row_no AS ref_row")))
    parents = stream.selectExpr(
        "kind", "ref_row AS row_no",
        "last(def_row, true) OVER (PARTITION BY label ORDER BY pos, kind "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS parent_row").where("kind = 0").drop("kind")
    return outline.select("row_no", "child").join(parents, "row_no", "left")


def outline_paths(outline: DataFrame) -> DataFrame:
    """``row_no, child, path``: labels from below the root down to each node reaching it.

    Every node points at the top of the part of its parent chain known so far.  Joining the
    pointers with themselves doubles their reach, so outlines of any depth take few rounds
    (three joins reach 8 levels).  Parents stand above their children: there are no cycles.
    """
    reach = resolve_parents(outline).selectExpr(
        "row_no", "child", "array(child) AS labels", "row_no AS top", "parent_row AS up")
    while True:
        for _ in range(3):
            further = reach.selectExpr("row_no AS up", "labels AS more", "top AS higher", "up AS next")
            reach = reach.join(further, "up", "left").selectExpr(
                "row_no", "child", "IF(more IS NULL, labels, concat(labels, more)) AS labels",
                "coalesce(higher, top) AS top", "next AS up")
        reach = stored(reach)
        if reach.where("up IS NOT NULL").isEmpty():
            break
    root = outline.agg(F.min("row_no").alias("top"))
    return reach.join(root, "top").selectExpr(
        "row_no", "child", "reverse(slice(labels, 1, size(labels) - 1)) AS path")


def account_classification(outline: DataFrame, rules: Rules) -> DataFrame:
    """One row per account number with its accounting type, profit type, category and
    subcategory taken from the outline path; the highest ``row_no`` wins a repeat.

    A path is the labels from below the root down to the account; paths with a ``DNU``
    label or fewer than four labels are left out.  The fourth label is the subcategory
    unless it is the account itself or names the account's corp.
    """
    corp_list = ", ".join(sql_literal(c) for c in rules.corps) or "NULL"
    label = sql_literal(ACCOUNT_LABEL)
    accounts = outline_paths(outline).where(f"child RLIKE {label}").selectExpr(
        "row_no", "path", f"regexp_extract(child, {label}, 1) AS corp", f"regexp_extract(child, {label}, 2) AS digits")
    classified = accounts.where(
        f"corp IN ({corp_list}) AND size(path) >= 4 AND NOT exists(path, s -> contains(s, 'DNU'))").selectExpr(
        "concat(corp, digits) AS AccNum", "get(path, 0) AS AccountingType", "get(path, 1) AS ProfitType",
        "get(path, 2) AS Category",
        "CASE WHEN size(path) = 4 OR contains(get(path, 3), corp) THEN NULL ELSE get(path, 3) END AS Subcategory",
        "row_no")
    return classified.groupBy("AccNum").agg(F.expr(
        "max_by(struct(AccountingType, ProfitType, Category, Subcategory, row_no), row_no)").alias("w")).selectExpr(
        "AccNum", "w.AccountingType", "w.ProfitType", "w.Category", "w.Subcategory", "w.row_no")
