"""Business rules: location maps, pillar lists, reroutes, report layouts.

Rules are configuration, not data: a few hundred rows at most, edited by people.
They are read once per job into a small immutable object and turned into ``Column``
expressions (``CASE`` chains and literal maps), so rule lookups cost no join and no
shuffle.  The read refuses a rule table larger than :data:`MAX_RULE_ROWS`, which keeps
that driver-side read bounded whatever the data size.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table

MAX_RULE_ROWS = 100_000


@dataclass(frozen=True)
class Rules:
    """Rule rows grouped by section, each a list of ``(name, value)`` in file order."""

    sections: dict[str, list[tuple[str, str]]] = field(default_factory=dict)

    def pairs(self, section: str) -> list[tuple[str, str]]:
        return list(self.sections.get(section, []))

    def mapping(self, section: str) -> dict[str, str]:
        """``name -> value``; the first row wins if a name repeats."""
        out: dict[str, str] = {}
        for name, value in self.pairs(section):
            out.setdefault(name, value)
        return out

    def names(self, section: str) -> list[str]:
        seen: list[str] = []
        for name, _ in self.pairs(section):
            if name not in seen:
                seen.append(name)
        return seen

    def values(self, section: str) -> list[str]:
        return [value for _, value in self.pairs(section)]

    def scalar(self, section: str, default: str | None = None) -> str | None:
        pairs = self.pairs(section)
        return pairs[0][1] if pairs else default

    # Typed accessors used across jobs.
    @property
    def corps(self) -> list[str]:
        return self.names("country")

    @property
    def us_corps(self) -> list[str]:
        return [c for c, country in self.pairs("country") if country == "US"]

    @property
    def stored_rate(self) -> Decimal:
        return Decimal(self.scalar("stored_rate", "1"))

    @property
    def stored_rate_time(self) -> str | None:
        return self.scalar("stored_rate_time")

    @property
    def default_offset_days(self) -> int:
        return int(self.scalar("default_offset_days", "0"))

    @property
    def earliest_shifted_date(self) -> str | None:
        return self.scalar("earliest_shifted_date")

    @property
    def regional_location(self) -> str | None:
        names = self.names("regional_ranches")
        return names[0] if names else None

    @property
    def regional_members(self) -> list[str]:
        return self.values("regional_ranches")

    @property
    def mixed_sites(self) -> list[str]:
        """Ledger locations of the sites whose cattle costs are split."""
        return self.values("mixed_sites")


def rules_from_rows(rows) -> Rules:
    """Build :class:`Rules` from ``(section, name, value, ord)`` rows."""
    sections: dict[str, list[tuple[int, str, str]]] = {}
    for section, name, value, ord_ in rows:
        sections.setdefault(section, []).append((ord_, name, value))
    return Rules({s: [(n, v) for _, n, v in sorted(items, key=lambda t: t[0])]
                  for s, items in sections.items()})


def rules_from_frame(df: DataFrame) -> Rules:
    rows = df.select("section", "name", "value", "ord").distinct().limit(MAX_RULE_ROWS + 1).collect()
    if len(rows) > MAX_RULE_ROWS:
        raise ValueError(f"rule table has more than {MAX_RULE_ROWS} rows; rules must stay small")
    return rules_from_rows([tuple(r) for r in rows])


def load_rules(spark: SparkSession, root: str) -> Rules:
    return rules_from_frame(read_table(spark, root, "rule_contracts"))


class OverrideRule(NamedTuple):
    """One of finance's override rules; NULL conditions always hold, NULL values change nothing."""

    rule_no: int
    corp: str | None = None
    from_year: int | None = None
    match: str = "exact"
    pattern: str = ""
    unless: str | None = None
    location: str | None = None
    pillar: str | None = None
    to_corp: str | None = None
    profit_type: str | None = None
    category: str | None = None


def load_overrides(spark: SparkSession, root: str, job: str) -> list[OverrideRule]:
    """The override rules of one job in rule order, under the same bound as other rules."""
    rows = (read_table(spark, root, "override_rules").where(F.col("job") == job)
            .select(*OverrideRule._fields).distinct().limit(MAX_RULE_ROWS + 1).collect())
    if len(rows) > MAX_RULE_ROWS:
        raise ValueError(f"job {job} has more than {MAX_RULE_ROWS} override rules; rules must stay small")
    return sorted((OverrideRule(*r) for r in rows), key=lambda r: r.rule_no)
