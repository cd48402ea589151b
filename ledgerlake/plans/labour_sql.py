"""Reference SQL (DuckDB dialect) for the time-tracking and labour jobs.

Each constant states what a job returns as plain SQL over the landed tables,
registered as views under their own names; the tests compare both.
"""

from __future__ import annotations

from ledgerlake.plans.finance_sql import _GOLD_CTES, _PILLAR, _REMAP, _TRIM

_TIME_CTES = """
ts_best AS (
  SELECT organisation, id,
         arg_max({'user_id': user_id, 'jobcode_id': jobcode_id, 'created_by_user_id': created_by_user_id,
                  'state': state, 'start': "start", 'end': "end", 'duration': duration, 'date': "date",
                  'tz': tz, 'type': "type", 'on_the_clock': on_the_clock, 'notes': notes}, page) AS r
  FROM timesheet_rows GROUP BY organisation, id
),
silver_timesheets AS (
  SELECT cs || CAST(id AS VARCHAR) AS id, cs || CAST(r.user_id AS VARCHAR) AS user_id,
         cs || CAST(r.jobcode_id AS VARCHAR) AS jobcode_id,
         cs || CAST(r.created_by_user_id AS VARCHAR) AS created_by_user_id, r.state AS state,
         CASE WHEN r.start = '' THEN NULL ELSE CAST(substr(r.start, 1, 19) AS TIMESTAMP) END AS "start",
         CASE WHEN r."end" = '' THEN NULL ELSE CAST(substr(r."end", 1, 19) AS TIMESTAMP) END AS "end",
         r.duration / 3600.0 AS duration, CAST(r.date AS DATE) AS "date",
         CAST(date_trunc('week', CAST(r.date AS DATE)) AS DATE) AS weekof,
         r.tz AS tz, r.type AS "type", r.on_the_clock AS on_the_clock, r.notes AS notes,
         organisation AS corp, cs AS corp_short
  FROM (SELECT *, regexp_replace(organisation, '[^A-Z]', '', 'g') AS cs FROM ts_best)
),
refs AS (SELECT *, regexp_replace(organisation, '[^A-Z]', '', 'g') AS cs FROM time_refs),
silver_users AS (
  SELECT cs || CAST(id AS VARCHAR) AS user_id, cs || CAST(group_id AS VARCHAR) AS group_id, first_name,
         last_name, first_name || ' ' || last_name AS full_name, username, employee_number, active, created,
         last_modified, organisation AS corp, cs AS corp_short
  FROM refs WHERE kind = 'user'
),
silver_refs AS (
  SELECT kind, cs || CAST(id AS VARCHAR) AS ref_id, name, "type", active,
         CASE WHEN kind = 'group' THEN
           CASE WHEN manager_ids IS NULL OR len(manager_ids) = 0 THEN 'NA'
                ELSE array_to_string(list_transform(manager_ids, lambda m: cs || m), ',') END END AS managers,
         organisation AS corp, cs AS corp_short
  FROM refs WHERE (kind = 'group' AND active) OR kind = 'jobcode'
)"""

SILVER_TIMESHEETS = f"WITH {_TIME_CTES}\nSELECT * FROM silver_timesheets"
SILVER_TIME_USERS = f"WITH {_TIME_CTES}\nSELECT * FROM silver_users"
SILVER_TIME_GROUPS_JOBCODES = f"WITH {_TIME_CTES}\nSELECT * FROM silver_refs"

TIME_DIMENSION_KEY_CHECK = f"""WITH {_TIME_CTES},
dups AS (
  SELECT 'user' AS dimension, user_id AS key, count(*) AS copies FROM silver_users GROUP BY user_id
  HAVING count(*) > 1
  UNION ALL
  SELECT kind, ref_id, count(*) FROM silver_refs GROUP BY kind, ref_id HAVING count(*) > 1
),
used AS (
  SELECT DISTINCT 'user' AS dimension, user_id AS key FROM silver_timesheets
  UNION SELECT DISTINCT 'group', u.group_id FROM silver_timesheets t JOIN silver_users u ON t.user_id = u.user_id
  UNION SELECT DISTINCT 'jobcode', jobcode_id FROM silver_timesheets
)
SELECT d.dimension, d.key, CAST(d.copies AS BIGINT) AS copies FROM dups d
JOIN used u ON d.dimension = u.dimension AND d.key = u.key"""

_OFFSET = """coalesce((SELECT CAST(r.value AS INTEGER) FROM rule_contracts r WHERE r.section = 'period_offset_days'
            AND r.name = {loc} ORDER BY r.ord LIMIT 1),
          (SELECT CAST(value AS INTEGER) FROM rule_contracts WHERE section = 'default_offset_days' LIMIT 1))"""

_EARLIEST = "(SELECT CAST(value AS DATE) FROM rule_contracts WHERE section = 'earliest_shifted_date' LIMIT 1)"

_PERIOD_NAME = "right(CAST(c.Cycle AS VARCHAR), 2) || '-PP' || lpad(CAST(c.PP AS VARCHAR), 2, '0')"

_REGION = "(SELECT name FROM rule_contracts WHERE section = 'regional_ranches' ORDER BY ord LIMIT 1)"

_UNIT_CTES = f"""
location_units AS (
  SELECT {_REMAP.format(section='location.units', v=_TRIM.format(v='location'))} AS Location, unit AS Unit
  FROM site_inputs WHERE sheet = 'units'
),
location_units_p AS (SELECT Location, Unit, {_PILLAR.format(loc='Location')} AS Pillar FROM location_units),
member_units AS (
  SELECT Location, max(Unit) AS Unit FROM location_units
  WHERE Location IN (SELECT value FROM rule_contracts WHERE section = 'regional_ranches') GROUP BY Location
),
unit_rollup AS (
  SELECT Location,
         CASE WHEN u = 0 THEN 1.0 ELSE u END AS Unit, Pillar
  FROM (SELECT Location, Pillar,
               CASE WHEN Location = {_REGION} THEN (SELECT sum(Unit) FROM member_units) ELSE Unit END AS u
        FROM location_units_p)
)"""

LOCATION_UNITS = f"WITH {_UNIT_CTES}\nSELECT * FROM location_units_p"
UNIT_ROLLUP = f"WITH {_UNIT_CTES}\nSELECT * FROM unit_rollup"

_PAYROLL_CTES = _GOLD_CTES + "," + _UNIT_CTES + f""",
payroll_select AS (
  SELECT * FROM gold
  WHERE AccID IN (SELECT AccID FROM silver_accounts WHERE Category = 'Labour')
    AND TransactionDate >= {_EARLIEST}
    AND NOT coalesce(contains(lower(Memo), 'accrual'), false)
),
payroll_shifted AS (
  SELECT *, {_OFFSET.format(loc='Location')} AS off FROM payroll_select
),
payroll_placed AS (
  SELECT p.*, c.PP AS PPNum, c.Cycle AS Cycle, {_PERIOD_NAME} AS PPName
  FROM payroll_shifted p
  LEFT JOIN pay_calendar c ON p.TransactionDate - p.off * INTERVAL 1 DAY BETWEEN c.START AND c."END"
  WHERE p.TransactionDate - p.off * INTERVAL 1 DAY >= {_EARLIEST}
),
pay_period_assign AS (
  SELECT * REPLACE (CASE WHEN PPName IS NULL THEN FiscalYear
                         ELSE max(FiscalYear) OVER (PARTITION BY off, PPName) END AS FiscalYear)
  FROM payroll_placed
)"""

_GOLD_AND_PERIOD_COLUMNS = (
    "Corp, Report, TransactionDate, TransactionType, DocNumber, IsAdjust, Name, Location, Class, Memo, "
    "SplitAcc, Amount, Balance, TransactionID_partial, NameID, SplitAccID, ClassID, FarmID, AccID, AccNum, "
    "AccName, Country, AmountAdj, AmountCAD, FXRate, LocationRaw, FiscalYear, Month, Pillar, AmountDisplay, "
    "record_type")

PAYROLL_SELECT = f"WITH RECURSIVE {_PAYROLL_CTES}\nSELECT {_GOLD_AND_PERIOD_COLUMNS} FROM payroll_select"

PAY_PERIOD_ASSIGN = f"""WITH RECURSIVE {_PAYROLL_CTES}
SELECT {_GOLD_AND_PERIOD_COLUMNS}, PPNum, PPName, Cycle FROM pay_period_assign"""

PAY_PERIOD_DIMENSION = f"""WITH RECURSIVE {_PAYROLL_CTES}
SELECT PPName, min(PPNum) AS PPNum, min(Cycle) AS Cycle, min(FiscalYear) AS FiscalYear
FROM pay_period_assign WHERE PPName IS NOT NULL GROUP BY PPName"""

_LEVEL1 = """
{name} AS (
  SELECT s.Location, s.PPName, s.Pillar, s.FiscalYear, s.Cycle, s.PPNum, s.TotalAmount, u.Unit,
         s.TotalAmount / u.Unit * 26 AS AmountPerUnit, CAST(1 AS BIGINT) AS Count, '{mode}' AS Mode
  FROM (
    SELECT Location, PPName, Pillar, FiscalYear, Cycle, PPNum, CAST(sum({measure}) AS DOUBLE) AS TotalAmount
    FROM (SELECT * REPLACE (CASE WHEN Location IN (SELECT value FROM rule_contracts
                                                   WHERE section = 'regional_ranches')
                                 THEN """ + _REGION + """ ELSE Location END AS Location) FROM {source})
    WHERE Location IS NOT NULL AND PPName IS NOT NULL AND Pillar IS NOT NULL AND FiscalYear IS NOT NULL
      AND Cycle IS NOT NULL AND PPNum IS NOT NULL
    GROUP BY Location, PPName, Pillar, FiscalYear, Cycle, PPNum) s
  LEFT JOIN unit_rollup u ON s.Location = u.Location
),
{name}_2 AS (
  SELECT Location, FiscalYear, Pillar, avg(AmountPerUnit) AS AmountPerUnit, CAST(sum(Count) AS BIGINT) AS Count,
         '{mode}' AS Mode
  FROM {name} GROUP BY Location, FiscalYear, Pillar
),
{name}_3 AS (
  SELECT FiscalYear, Pillar, avg(AmountPerUnit) AS AmountPerUnit, CAST(sum(Count) AS BIGINT) AS Count,
         '{mode}' AS Mode
  FROM {name}_2 GROUP BY FiscalYear, Pillar
)"""

_PAYROLL_LEVEL_CTES = _PAYROLL_CTES + "," + _LEVEL1.format(name="payroll", mode="Payroll", measure="AmountDisplay",
                                                           source="pay_period_assign")

PAYROLL_BY_PERIOD = f"WITH RECURSIVE {_PAYROLL_LEVEL_CTES}\nSELECT * FROM payroll"
PAYROLL_BY_LOCATION = f"WITH RECURSIVE {_PAYROLL_LEVEL_CTES}\nSELECT * FROM payroll_2"
PAYROLL_BY_PILLAR = f"WITH RECURSIVE {_PAYROLL_LEVEL_CTES}\nSELECT * FROM payroll_3"

_GROUP_LOCATIONS = f"""
group_details AS (
  SELECT g.corp, g.corp_short, g.ref_id AS group_id, g.group_name,
         (SELECT arg_max(r.location, r.rule_no) FROM override_rules r
          WHERE r.job = 'hours' AND r.location IS NOT NULL AND (r.corp IS NULL OR r.corp = g.corp_short)
            AND (r.match = 'any' OR (r.match = 'exact' AND g.group_name = r.pattern)
                 OR (r.match = 'contains' AND contains(lower(g.group_name), lower(r.pattern))))) AS LocationDetail
  FROM (SELECT *, {_TRIM.format(v='name')} AS group_name FROM silver_refs WHERE kind = 'group') g
),
group_locations AS (
  SELECT *, CASE WHEN LocationDetail IN (SELECT value FROM rule_contracts WHERE section = 'regional_ranches')
                 THEN {_REGION} ELSE LocationDetail END AS Location
  FROM group_details
)"""

HOURS_LOCATION_RULES = f"WITH {_TIME_CTES},{_GROUP_LOCATIONS}\nSELECT * FROM group_locations"

UNMAPPED_TIME_GROUPS = f"""WITH {_TIME_CTES},{_GROUP_LOCATIONS}
SELECT corp, group_id, group_name,
       (SELECT count(*) FROM silver_users u WHERE u.group_id = g.group_id) AS users,
       coalesce((SELECT sum(t.duration) FROM silver_timesheets t JOIN silver_users u ON t.user_id = u.user_id
                 WHERE u.group_id = g.group_id), 0.0) AS hours
FROM group_locations g WHERE Location IS NULL"""

_HOURS_BODY = f""",{_GROUP_LOCATIONS},
hours_enriched AS (
  SELECT t.id, t.user_id, u.full_name, g.group_name, g.Location, j.name AS jobcode_name,
         t."date", t.duration, t.corp,
         CAST(year(t."date") + CASE WHEN month(t."date") >= 11 THEN 1 ELSE 0 END AS INTEGER) AS FiscalYear
  FROM silver_timesheets t
  LEFT JOIN silver_users u ON t.user_id = u.user_id
  LEFT JOIN group_locations g ON u.group_id = g.group_id
  LEFT JOIN (SELECT * FROM silver_refs WHERE kind = 'jobcode') j ON t.jobcode_id = j.ref_id
),
hours_shifted AS (
  SELECT *, replace({_PILLAR.format(loc='Location')}, 'Missing', 'Unclassified') AS Pillar,
         {_OFFSET.format(loc='Location')} AS off
  FROM hours_enriched
),
hours_placed AS (
  SELECT h.*, c.PP AS PPNum, c.Cycle AS Cycle, {_PERIOD_NAME} AS PPName
  FROM hours_shifted h
  LEFT JOIN pay_calendar c ON h."date" - h.off * INTERVAL 1 DAY BETWEEN c.START AND c."END"
  WHERE h."date" - h.off * INTERVAL 1 DAY >= {_EARLIEST}
),
hours_detail AS (
  SELECT id, user_id, full_name, group_name, jobcode_name, Location, Pillar, "date", duration,
         CASE WHEN PPName IS NULL THEN FiscalYear ELSE max(FiscalYear) OVER (PARTITION BY off, PPName) END
           AS FiscalYear,
         PPNum, PPName, Cycle, corp
  FROM hours_placed
),""" + _LEVEL1.format(name="hours", mode="Hours", measure="duration", source="hours_detail")
_HOURS_CTES = _TIME_CTES + "," + _UNIT_CTES + _HOURS_BODY

HOURS_DETAIL = f"WITH {_HOURS_CTES}\nSELECT * FROM hours_detail"
HOURS_BY_PERIOD = f"WITH {_HOURS_CTES}\nSELECT * FROM hours"
HOURS_BY_LOCATION = f"WITH {_HOURS_CTES}\nSELECT * FROM hours_2"
HOURS_BY_PILLAR = f"WITH {_HOURS_CTES}\nSELECT * FROM hours_3"

PAY_CALENDAR_CHECK = """WITH ordered AS (
  SELECT START, "END", lead(START) OVER (ORDER BY START, "END") AS next_START FROM pay_calendar
)
SELECT START, "END", next_START, CASE WHEN next_START <= "END" THEN 'overlap' ELSE 'gap' END AS problem
FROM ordered WHERE next_START IS NOT NULL AND next_START <> "END" + INTERVAL 1 DAY
UNION ALL
SELECT START, "END", CAST(NULL AS DATE), 'inverted' FROM pay_calendar WHERE "END" < START"""


_LABOUR_CTES = _PAYROLL_LEVEL_CTES + "," + _TIME_CTES + _HOURS_BODY

_LEVEL_COLUMNS = "Mode, Location, PPName, Pillar, FiscalYear, Cycle, PPNum, TotalAmount, Unit, AmountPerUnit, Count"

LABOUR_SUMMARY = f"""WITH RECURSIVE {_LABOUR_CTES}
SELECT 1 AS level, {_LEVEL_COLUMNS} FROM payroll
UNION ALL SELECT 1, {_LEVEL_COLUMNS} FROM hours
UNION ALL SELECT 2, Mode, Location, NULL, Pillar, FiscalYear, NULL, NULL, NULL, NULL, AmountPerUnit, Count
  FROM payroll_2
UNION ALL SELECT 2, Mode, Location, NULL, Pillar, FiscalYear, NULL, NULL, NULL, NULL, AmountPerUnit, Count
  FROM hours_2
UNION ALL SELECT 3, Mode, NULL, NULL, Pillar, FiscalYear, NULL, NULL, NULL, NULL, AmountPerUnit, Count FROM payroll_3
UNION ALL SELECT 3, Mode, NULL, NULL, Pillar, FiscalYear, NULL, NULL, NULL, NULL, AmountPerUnit, Count FROM hours_3"""

UNITS_COVERAGE = f"""WITH RECURSIVE {_LABOUR_CTES}
SELECT DISTINCT Mode, Location FROM (SELECT Mode, Location FROM payroll UNION ALL SELECT Mode, Location FROM hours)
WHERE Location NOT IN (SELECT Location FROM unit_rollup)
  AND Location NOT IN (SELECT value FROM rule_contracts WHERE section = 'regional_ranches')"""
