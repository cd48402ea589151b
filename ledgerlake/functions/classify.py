"""Rule-driven classifications: business pillar and commodity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.columns import sql_literal, sql_name
from ledgerlake.sources.rules import Rules

# Keywords that mark forage accounts when no commodity keyword matched.
FORAGE_KEYWORDS = ("straw", "forage", "hay bale")


def pillar_sql(location_sql: str, rules: Rules) -> str:
    """SQL text of the pillar rule for a location expression."""
    loc = location_sql
    parts = [f"WHEN {loc} IS NULL OR {loc} = 'Missing' THEN 'Missing'",
             f"WHEN lower({loc}) LIKE '%produce%' THEN 'Produce'",
             f"WHEN lower({loc}) LIKE '%grain%' THEN 'Grain'"]
    for name in rules.names("pillar_locations"):
        members = [v for n, v in rules.pairs("pillar_locations") if n == name]
        parts.append(f"WHEN lower({loc}) IN ({', '.join(sql_literal(m) for m in members)}) "
                     f"THEN {sql_literal(name)}")
    return "CASE " + " ".join(parts) + " ELSE 'Unclassified' END"


def pillar(location: str, rules: Rules) -> Column:
    """Business pillar of a standardized location column; the first rule that holds wins.

    NULL or ``Missing`` -> Missing; contains 'produce' -> Produce; contains 'grain' ->
    Grain; equal (lower case) to a listed location -> that list's pillar, lists tried
    in rule order; else Unclassified.
    """
    return F.expr(pillar_sql(sql_name(location), rules))


def _contains_sql(text_sql: str, needle: str) -> str:
    return f"coalesce(instr(lower({text_sql}), {sql_literal(needle.lower())}) > 0, false)"


def commodity(label: str, rules: Rules, corp: str | None = None, for_budget: bool = False) -> Column:
    """Commodity of an account from its label column; the first rule that holds wins.

    Ledger mode: a seed corp gives SeedProduct; 'float' gives Others; the first
    commodity keyword (rule order) found gives that keyword; straw, forage or hay bale
    gives Forage; else Others.  Budget mode skips the corp test and names forage
    Hay/Silage.  A NULL label gives Others.
    """
    text = sql_name(label)
    parts = []
    seeds = rules.names("seed_corps")
    if corp is not None and not for_budget and seeds:
        parts.append(f"WHEN {sql_name(corp)} IN ({', '.join(sql_literal(c) for c in seeds)}) THEN 'SeedProduct'")
    parts.append(f"WHEN {_contains_sql(text, 'float')} THEN 'Others'")
    for keyword in rules.values("commodities"):
        parts.append(f"WHEN {_contains_sql(text, keyword)} THEN {sql_literal(keyword)}")
    forage = " OR ".join(_contains_sql(text, kw) for kw in FORAGE_KEYWORDS)
    parts.append(f"WHEN {forage} THEN {sql_literal('Hay/Silage' if for_budget else 'Forage')}")
    return F.expr("CASE " + " ".join(parts) + " ELSE 'Others' END")
