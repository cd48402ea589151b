"""Reference SQL (DuckDB dialect) for the cattle allocation jobs, run for 2026-12-31.

Each constant states what a job returns as plain SQL over the landed tables,
registered as views under their own names; the tests compare both.
"""

from __future__ import annotations

from ledgerlake.plans.finance_sql import _GOLD_CTES, _PILLAR, _REMAP

# The twelve inventory months before December 2026, newest first.
_CANDIDATE_MONTHS = ["m2026_11", "m2026_10", "m2026_09", "m2026_08", "m2026_07", "m2026_06", "m2026_05",
                     "m2026_04", "m2026_03", "m2026_02", "m2026_01", "m2025_12"]

_INVENTORY_CTES = f"""
inv AS (SELECT * FROM site_inputs WHERE sheet = 'inventory'),
inv_long AS (
  {" UNION ALL ".join(f"SELECT location, '{m}' AS month_column, {m} AS head FROM inv" for m in _CANDIDATE_MONTHS)}
),
month_nulls AS (
  SELECT month_column, count(*) FILTER (WHERE head IS NULL) AS nulls FROM inv_long GROUP BY month_column
),
latest_month AS (
  SELECT month_column FROM month_nulls
  WHERE nulls < (SELECT count(*) FROM inv) * 2.0 / 3 ORDER BY month_column DESC LIMIT 1
),
sites AS (SELECT value AS site FROM rule_contracts WHERE section = 'mixed_sites'),
targets AS (
  SELECT site, site || ' (CC)' AS Location, '(CC)' AS sfx FROM sites
  UNION ALL SELECT site, site || ' (HD)', '(HD)' FROM sites
),
inv_rows AS (
  SELECT t.site, t.Location, t.sfx,
         coalesce(l.head, 0) * CASE WHEN t.sfx = '(CC)' THEN 365 ELSE 1 END AS inventory
  FROM inv i
  JOIN targets t ON {_REMAP.format(section='location.cattle_inputs', v='i.location')} = t.Location
  JOIN inv_long l ON l.location = i.location AND l.month_column = (SELECT month_column FROM latest_month)
),
shares AS (
  SELECT site, Location, sfx, inventory, sum(inventory) OVER (PARTITION BY site) AS total,
         CASE WHEN sum(inventory) OVER (PARTITION BY site) = 0 THEN NULL
              ELSE inventory / sum(inventory) OVER (PARTITION BY site) END AS share
  FROM inv_rows
)"""

LATEST_INVENTORY_MONTH = f"WITH {_INVENTORY_CTES}\nSELECT month_column FROM latest_month"

INVENTORY_SHARES = f"WITH {_INVENTORY_CTES}\nSELECT site, Location, inventory, total, share FROM shares"

_GOLD_COLUMNS = (
    "Corp, Report, TransactionDate, TransactionType, DocNumber, IsAdjust, Name, Location, Class, Memo, SplitAcc, "
    "Amount, Balance, TransactionID_partial, NameID, SplitAccID, ClassID, FarmID, AccID, AccNum, AccName, Country, "
    "AmountAdj, AmountCAD, FXRate, LocationRaw, FiscalYear, Month, Pillar, AmountDisplay, record_type")

_ALLOCATION_CTES = _GOLD_CTES + "," + _INVENTORY_CTES + f""",
site_rows AS (
  SELECT g.*,
         (SELECT r.value FROM rule_contracts r WHERE r.section = 'class_labels'
            AND regexp_matches(g.Class, '(?i)(^|[^A-Za-z0-9_])' || r.name || '($|[^A-Za-z0-9_])')
          ORDER BY r.ord LIMIT 1) AS label
  FROM gold g WHERE g.Location IN (SELECT site FROM sites)
),
class_rows AS (
  SELECT * REPLACE (Location || ' ' || label AS Location,
                    CASE label WHEN '(HD)' THEN 'Cattle-Feedlot' ELSE 'Cattle-CowCalf' END AS Pillar,
                    'Class Direct-' || Memo AS Memo, 'CLASS_DIRECT' AS record_type),
         'CLASS_LABEL' AS classification_source, 1.0 AS split_perc
  FROM site_rows WHERE label IS NOT NULL
  UNION ALL
  SELECT * REPLACE (-Amount AS Amount, -AmountAdj AS AmountAdj, -AmountCAD AS AmountCAD,
                    -AmountDisplay AS AmountDisplay, 'Class Offset-' || Memo AS Memo,
                    'CLASS_OFFSET' AS record_type),
         'CLASS_LABEL', -1.0
  FROM site_rows WHERE label IS NOT NULL
),
to_split AS (
  SELECT s.* EXCLUDE (label), cc.share AS cc, hd.share AS hd
  FROM site_rows s
  JOIN shares cc ON cc.site = s.Location AND cc.sfx = '(CC)'
  JOIN shares hd ON hd.site = s.Location AND hd.sfx = '(HD)'
  WHERE s.label IS NULL
),
split_rows AS (
  SELECT * EXCLUDE (cc, hd) REPLACE (
           Location || ' (CC)' AS Location, 'Cattle-CowCalf' AS Pillar,
           'Split ' || printf('%.2f', cc * 100) || '%-' || Memo AS Memo, 'SYNTHETIC_SPLIT' AS record_type,
           CAST(Amount * cc AS DECIMAL(19,4)) AS Amount, CAST(AmountAdj * cc AS DECIMAL(19,4)) AS AmountAdj,
           CAST(AmountCAD * cc AS DECIMAL(19,4)) AS AmountCAD,
           CAST(AmountDisplay * cc AS DECIMAL(19,4)) AS AmountDisplay),
         'CATTLE_INVENTORY' AS classification_source, cc AS split_perc
  FROM to_split
  UNION ALL
  SELECT * EXCLUDE (cc, hd) REPLACE (
           Location || ' (HD)' AS Location, 'Cattle-Feedlot' AS Pillar,
           'Split ' || printf('%.2f', hd * 100) || '%-' || Memo AS Memo, 'SYNTHETIC_SPLIT' AS record_type,
           Amount - CAST(Amount * cc AS DECIMAL(19,4)) AS Amount,
           AmountAdj - CAST(AmountAdj * cc AS DECIMAL(19,4)) AS AmountAdj,
           AmountCAD - CAST(AmountCAD * cc AS DECIMAL(19,4)) AS AmountCAD,
           AmountDisplay - CAST(AmountDisplay * cc AS DECIMAL(19,4)) AS AmountDisplay),
         'CATTLE_INVENTORY', hd
  FROM to_split
  UNION ALL
  SELECT * EXCLUDE (cc, hd) REPLACE (
           -Amount AS Amount, -AmountAdj AS AmountAdj, -AmountCAD AS AmountCAD, -AmountDisplay AS AmountDisplay,
           'Offset-' || Memo AS Memo, 'SYNTHETIC_OFFSET' AS record_type),
         'CATTLE_INVENTORY', -1.0
  FROM to_split
)"""

CLASS_REDIRECT = f"""WITH RECURSIVE {_ALLOCATION_CTES}
SELECT {_GOLD_COLUMNS}, classification_source, CAST(split_perc AS DOUBLE) AS split_perc FROM class_rows"""

INVENTORY_SPLIT = f"""WITH RECURSIVE {_ALLOCATION_CTES}
SELECT {_GOLD_COLUMNS}, classification_source, CAST(split_perc AS DOUBLE) AS split_perc FROM split_rows"""

ALLOCATION_RECONCILE = f"""WITH RECURSIVE {_ALLOCATION_CTES},
per_site AS (
  SELECT s.site,
    (SELECT sum(AmountDisplay) FROM site_rows r WHERE r.Location = s.site AND r.label IS NULL) AS original,
    (SELECT sum(AmountDisplay) FROM split_rows r WHERE r.record_type = 'SYNTHETIC_SPLIT'
       AND (r.Location = s.site || ' (CC)' OR r.Location = s.site || ' (HD)')) AS split_total,
    (SELECT sum(AmountDisplay) FROM split_rows r WHERE r.record_type = 'SYNTHETIC_OFFSET'
       AND r.Location = s.site) AS offsets
  FROM (SELECT DISTINCT site FROM sites) s
)
SELECT site, CAST(coalesce(original, 0) AS DECIMAL(19,4)) AS original,
       CAST(coalesce(split_total, 0) AS DECIMAL(19,4)) AS split_total,
       CAST(coalesce(original, 0) + coalesce(offsets, 0) AS DECIMAL(19,4)) AS source_net,
       abs(coalesce(original, 0) - coalesce(split_total, 0)) <= 0.01
         AND abs(coalesce(original, 0) + coalesce(offsets, 0)) <= 0.01 AS ok
FROM per_site"""

MONTHLY_ACTUALS_ALLOCATED = f"""WITH RECURSIVE {_ALLOCATION_CTES},
allocated AS (
  SELECT {_GOLD_COLUMNS} FROM gold
  UNION ALL SELECT {_GOLD_COLUMNS} FROM class_rows
  UNION ALL SELECT {_GOLD_COLUMNS} FROM split_rows
)
SELECT Location, AccNum, AccID, FiscalYear, Month, 'Actual' AS DataType,
       CAST(sum(AmountDisplay) AS DECIMAL(19,4)) AS AmountCAD, CAST(NULL AS DECIMAL(12,6)) AS FXRate,
       {_PILLAR.format(loc='Location')} AS Pillar
FROM allocated
WHERE FiscalYear >= 2021 AND Location IS NOT NULL AND AccNum IS NOT NULL AND Month IS NOT NULL
  AND AccID IS NOT NULL
GROUP BY Location, AccNum, FiscalYear, Month, AccID"""
