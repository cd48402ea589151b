"""Cattle cost allocation at mixed sites.

Mixed sites run both a cow-calf and a feedlot operation on one ledger location.  Their
P&L rows are moved to the two operations: rows whose class names the operation are
redirected whole, the rest are split by each operation's share of the site's latest
inventory.  Original rows are never altered; allocation only appends rows, each
offset by a negated copy at the source, so value is conserved and traceable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import MONEY, first_match, remap
from ledgerlake.operators.finance import ALLOCATION_COLUMNS, GOLD_COLUMNS
from ledgerlake.sources.rules import Rules

# Operation suffix -> pillar of the operation's location.
SUFFIX_PILLARS = {"(HD)": "Cattle-Feedlot", "(CC)": "Cattle-CowCalf"}
COW_CALF = "(CC)"
FEEDLOT = "(HD)"
HEAD_DAYS_PER_HEAD = 365
AMOUNT_COLUMNS = ("Amount", "AmountAdj", "AmountCAD", "AmountDisplay")
RECONCILE_TOLERANCE = "0.01"


def fail_when_any(df: DataFrame, bad: DataFrame, message: str) -> DataFrame:
    """``df`` unchanged, but the job fails if ``bad`` has any row.

    The guard is a branch of the same plan: a one-row count of violations whose filter
    fails on any and else lets nothing through.  As a filter it also runs when only rows
    are counted or few columns are read.
    """
    found = F.col("_violations") > 0
    fails = F.assert_true(~found, F.lit(message)).isNull()
    flagged = bad.agg(F.count(F.lit(1)).alias("_violations")).where(found & fails)
    guard = flagged.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema])
    return df.unionByName(guard)


# --- inventory --------------------------------------------------------------------

def month_column(d: dt.date) -> str:
    return f"m{d.year:04d}_{d.month:02d}"


def candidate_months(as_of: dt.date, count: int = 12) -> list[str]:
    """The ``count`` month columns before the month of ``as_of``, newest first."""
    out = []
    y, m = as_of.year, as_of.month
    for _ in range(count):
        m -= 1
        if m == 0:
            y, m = y - 1, 12
        out.append(month_column(dt.date(y, m, 1)))
    return out


def inventory_rows(site_inputs: DataFrame) -> DataFrame:
    return site_inputs.where(F.col("sheet") == "inventory")


def latest_inventory_month(site_inputs: DataFrame, as_of: dt.date,
                           max_null_share: float = 2 / 3) -> DataFrame:
    """The newest candidate month whose NULL count is below ``max_null_share`` of rows.

    One aggregation over the inventory sheet; the job fails if no month passes.
    """
    inv = inventory_rows(site_inputs)
    months = [c for c in candidate_months(as_of) if c in inv.columns]
    counts = inv.agg(F.count(F.lit(1)).alias("n"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in months])
    passing = [(F.col(c) < F.col("n") * F.lit(max_null_share), F.lit(c)) for c in months]
    chosen = first_match(passing, F.raise_error(F.lit("no inventory month is filled well enough")))
    return counts.select(chosen.cast("string").alias("month_column"))


def split_locations(rules: Rules) -> dict[str, tuple[str, str]]:
    """Operation location -> (site, suffix) for every mixed site."""
    out = {}
    for site in rules.mixed_sites:
        for suffix in (COW_CALF, FEEDLOT):
            out[f"{site} {suffix}"] = (site, suffix)
    return out


def inventory_shares(site_inputs: DataFrame, rules: Rules, as_of: dt.date) -> DataFrame:
    """Each operation's share of its site's inventory in the latest filled month.

    Cow-calf head counts become head-days (x 365); NULL counts 0.  The month is chosen
    inside the plan (a one-row join), so no value passes through the driver.
    """
    inv = inventory_rows(site_inputs)
    months = [c for c in candidate_months(as_of) if c in inv.columns]
    targets = split_locations(rules)
    if not targets or not months:
        raise ValueError("no mixed sites or no inventory months to share by")
    site_of = F.create_map(*[F.lit(x) for loc, (site, _) in targets.items() for x in (loc, site)])
    suffix_of = F.create_map(*[F.lit(x) for loc, (_, sfx) in targets.items() for x in (loc, sfx)])
    located = (inv.withColumn("Location", remap("location", rules.mapping("location.cattle_inputs")))
               .where(F.col("Location").isin(list(targets))))
    long = located.unpivot(["Location"], months, "month_column", "head")
    chosen = latest_inventory_month(site_inputs, as_of)
    picked = long.join(chosen, "month_column", "inner")
    factor = F.when(F.try_element_at(suffix_of, F.col("Location")) == COW_CALF,
                    F.lit(float(HEAD_DAYS_PER_HEAD))).otherwise(F.lit(1.0))
    rows = picked.select(
        F.try_element_at(site_of, F.col("Location")).alias("site"), "Location",
        (F.coalesce(F.col("head"), F.lit(0.0)) * factor).alias("inventory"))
    totals = rows.groupBy("site").agg(F.sum("inventory").alias("total"))
    return (rows.join(totals, "site")
            .select("site", "Location", "inventory", "total",
                    F.when(F.col("total") == 0, F.lit(None).cast("double"))
                     .otherwise(F.col("inventory") / F.col("total")).alias("share")))


# --- labels -----------------------------------------------------------------------

def class_label(rules: Rules) -> Column:
    """Operation suffix named by the class (whole word, any case), first label wins."""
    cases = []
    for label, suffix in rules.pairs("class_labels"):
        pattern = r"(?i)(^|[^A-Za-z0-9_])\Q" + label + r"\E($|[^A-Za-z0-9_])"
        cases.append((F.coalesce(F.col("Class").rlike(pattern), F.lit(False)), suffix))
    return first_match(cases, F.lit(None).cast("string"))


def _prefixed_memo(prefix: Column | str) -> Column:
    p = prefix if isinstance(prefix, Column) else F.lit(prefix)
    return F.concat(p, F.col("Memo"))


def _leg(record_type: str | None, source: str | None, location: Column, pillar_col: Column, memo: Column,
         split_perc: Column, amounts: dict[str, Column], split_source: Column) -> Column:
    """One output row of the allocation as a struct (gold columns plus lineage)."""
    fields = []
    for c in GOLD_COLUMNS:
        if c == "Location":
            fields.append(location.alias(c))
        elif c == "Pillar":
            fields.append(pillar_col.alias(c))
        elif c == "Memo":
            fields.append(memo.alias(c))
        elif c == "record_type" and record_type is not None:
            fields.append(F.lit(record_type).alias(c))
        elif c in amounts:
            fields.append(amounts[c].cast(MONEY).alias(c))
        else:
            fields.append(F.col(c).alias(c))
    fields += [F.lit(source).cast("string").alias("classification_source"),
               split_perc.cast("double").alias("split_perc"),
               F.col("_site").alias("_site"), split_source.alias("_split_source")]
    return F.struct(*fields)


def _suffix_pillar(suffix: Column) -> Column:
    return first_match([(suffix == s, p) for s, p in SUFFIX_PILLARS.items()], F.lit(None).cast("string"))


def site_shares(shares: DataFrame) -> DataFrame:
    """One row per site with its cow-calf and feedlot shares."""
    return (shares.withColumn("_suffix", F.when(F.col("Location").endswith(COW_CALF), COW_CALF)
                              .when(F.col("Location").endswith(FEEDLOT), FEEDLOT))
            .groupBy(F.col("site").alias("Location"))
            .agg(F.max(F.when(F.col("_suffix") == COW_CALF, F.col("share"))).alias("_cc"),
                 F.max(F.when(F.col("_suffix") == FEEDLOT, F.col("share"))).alias("_hd")))


def allocate(gold: DataFrame, shares: DataFrame, rules: Rules) -> DataFrame:
    """The gold P&L with every allocation row, produced in one pass over the ledger.

    Each gold row yields itself (``ORIGINAL``).  At a mixed site, a row whose class
    names an operation also yields a ``CLASS_DIRECT`` copy at that operation and a
    negated ``CLASS_OFFSET`` at the source; an unlabelled row yields two
    ``SYNTHETIC_SPLIT`` legs scaled by the site's inventory shares (the cow-calf leg
    rounded to 4 places, the feedlot leg taking the remainder, so the legs add up
    exactly) and a negated ``SYNTHETIC_OFFSET``.  A missing share fails the job.

    Besides the allocation columns, ``_site`` names the mixed site a row belongs to and
    ``_split_source`` marks the originals that were split; both feed reconciliation.
    """
    at_site = F.col("Location").isin(rules.mixed_sites)
    rows = (gold.withColumn("_label", F.when(at_site, class_label(rules)))
            .withColumn("_site", F.when(at_site, F.col("Location")))
            .join(site_shares(shares), "Location", "left"))
    labelled = at_site & F.col("_label").isNotNull()
    unlabelled = at_site & F.col("_label").isNull()
    missing = unlabelled & (F.col("_cc").isNull() | F.col("_hd").isNull())
    rows = rows.withColumn("_cc", F.when(missing, F.raise_error(F.lit("missing inventory share for a mixed site")))
                           .otherwise(F.col("_cc")))
    same = {c: F.col(c) for c in AMOUNT_COLUMNS}
    negated = {c: -F.col(c) for c in AMOUNT_COLUMNS}
    cc_amounts = {c: (F.col(c) * F.col("_cc")).cast(MONEY) for c in AMOUNT_COLUMNS}
    hd_amounts = {c: F.col(c) - cc_amounts[c] for c in AMOUNT_COLUMNS}
    no = F.lit(False)

    def split_memo(share: Column) -> Column:
        return F.concat(F.lit("Split "), F.format_string("%.2f", share * 100), F.lit("%-"), F.col("Memo"))

    original = _leg(None, None, F.col("Location"), F.col("Pillar"), F.col("Memo"),
                    F.lit(None), same, unlabelled)
    direct = _leg("CLASS_DIRECT", "CLASS_LABEL", F.concat(F.col("Location"), F.lit(" "), F.col("_label")),
                  _suffix_pillar(F.col("_label")), _prefixed_memo("Class Direct-"), F.lit(1.0), same, no)
    class_offset = _leg("CLASS_OFFSET", "CLASS_LABEL", F.col("Location"), F.col("Pillar"),
                        _prefixed_memo("Class Offset-"), F.lit(-1.0), negated, no)
    split_cc = _leg("SYNTHETIC_SPLIT", "CATTLE_INVENTORY", F.concat(F.col("Location"), F.lit(" " + COW_CALF)),
                    F.lit(SUFFIX_PILLARS[COW_CALF]), split_memo(F.col("_cc")), F.col("_cc"), cc_amounts, no)
    split_hd = _leg("SYNTHETIC_SPLIT", "CATTLE_INVENTORY", F.concat(F.col("Location"), F.lit(" " + FEEDLOT)),
                    F.lit(SUFFIX_PILLARS[FEEDLOT]), split_memo(F.col("_hd")), F.col("_hd"), hd_amounts, no)
    split_offset = _leg("SYNTHETIC_OFFSET", "CATTLE_INVENTORY", F.col("Location"), F.col("Pillar"),
                        _prefixed_memo("Offset-"), F.lit(-1.0), negated, no)
    legs = (F.when(labelled, F.array(original, direct, class_offset))
            .when(unlabelled, F.array(original, split_cc, split_hd, split_offset))
            .otherwise(F.array(original)))
    return rows.select(F.inline(legs))


def class_redirect(allocated: DataFrame) -> DataFrame:
    """Labelled mixed-site rows redirected to their operation, with offsets at the source."""
    return (allocated.where(F.col("record_type").isin("CLASS_DIRECT", "CLASS_OFFSET"))
            .select(*ALLOCATION_COLUMNS))


def inventory_split(allocated: DataFrame) -> DataFrame:
    """Unlabelled mixed-site rows split by inventory share, with offsets at the source."""
    return (allocated.where(F.col("record_type").isin("SYNTHETIC_SPLIT", "SYNTHETIC_OFFSET"))
            .select(*ALLOCATION_COLUMNS))


def allocated_ledger(allocated: DataFrame) -> DataFrame:
    """The gold P&L together with every allocation row, on the gold columns."""
    return allocated.select(*GOLD_COLUMNS)


def allocation_reconcile(spark: SparkSession, allocated: DataFrame, rules: Rules) -> DataFrame:
    """Per mixed site: split parts add up to the originals and the source nets to zero.

    One conditional aggregation over the site rows of the allocation.
    """
    def total(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("AmountDisplay")))

    rt = F.col("record_type")
    per_site = (allocated.where(F.col("_site").isNotNull())
                .groupBy(F.col("_site").alias("site"))
                .agg(total((rt == "ORIGINAL") & F.col("_split_source")).alias("original"),
                     total(rt == "SYNTHETIC_SPLIT").alias("split_total"),
                     total(rt == "SYNTHETIC_OFFSET").alias("offsets")))
    sites = spark.createDataFrame([(s,) for s in dict.fromkeys(rules.mixed_sites)], "site string")
    zero = F.lit(0).cast(MONEY)
    tol = F.lit(RECONCILE_TOLERANCE).cast(MONEY)
    out = (sites.join(per_site, "site", "left")
           .select("site",
                   F.coalesce(F.col("original").cast(MONEY), zero).alias("original"),
                   F.coalesce(F.col("split_total").cast(MONEY), zero).alias("split_total"),
                   (F.coalesce(F.col("original"), zero) + F.coalesce(F.col("offsets"), zero)).cast(MONEY)
                   .alias("source_net")))
    return out.withColumn("ok", (F.abs(F.col("original") - F.col("split_total")) <= tol)
                          & (F.abs(F.col("source_net")) <= tol))
