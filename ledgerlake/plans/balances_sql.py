"""Reference SQL (DuckDB dialect) for balances, receivables, the cash ahead and overlapping hours."""

from __future__ import annotations

from ledgerlake.plans.finance_sql import _BUDGET_CTES, _GOLD_CTES, _PILLAR, _RATE, _REMAP
from ledgerlake.plans.labour_sql import _TIME_CTES

_DATE = "DATE '2026-12-31'"

_OPEN_CTE = f"""open_items AS (
  SELECT entity, Corp, Corp || CustomerRef.value AS CustomerID, coalesce(DueDate, TxnDate) AS due,
         CAST(CASE WHEN entity = 'CreditMemo' THEN -Balance ELSE Balance END
              * CASE WHEN Corp IN (SELECT name FROM rule_contracts WHERE section = 'country' AND value = 'US')
                     THEN {_RATE} ELSE 1 END AS DECIMAL(19,4)) AS amount
  FROM (SELECT DISTINCT * FROM txn_documents) WHERE TxnDate <= {_DATE} AND Balance > 0)"""

RECEIVABLES_AGING = f"""WITH {_OPEN_CTE},
days AS (SELECT *, {_DATE} - due AS past FROM open_items WHERE entity IN ('Invoice', 'CreditMemo'))
SELECT d.Corp, d.CustomerID,
  (SELECT min(r.FullyQualifiedName) FROM entity_records r WHERE r.entity = 'Customer' AND r.Corp || r.Id = d.CustomerID) AS Customer,
  coalesce(sum(amount) FILTER (past <= 0), 0) AS NotDue,
  coalesce(sum(amount) FILTER (past BETWEEN 1 AND 30), 0) AS Days1To30,
  coalesce(sum(amount) FILTER (past BETWEEN 31 AND 60), 0) AS Days31To60,
  coalesce(sum(amount) FILTER (past BETWEEN 61 AND 90), 0) AS Days61To90,
  coalesce(sum(amount) FILTER (past > 90), 0) AS Days91Up, sum(amount) AS Total
FROM days d GROUP BY d.Corp, d.CustomerID"""

MONTH_END_BALANCES = f"""WITH RECURSIVE {_GOLD_CTES},
sheet AS (
  SELECT l.Corp, a.ProfitType, a.Category, l.TransactionDate AS d, l.AmountCAD AS amount
  FROM ledger_sign_fx l JOIN silver_accounts a ON a.AccID = l.AccID
  WHERE l.Report = 'GL' AND l.TransactionDate <= {_DATE} AND a.AccountingType = 'Balance Sheet'),
firsts AS (SELECT Corp, ProfitType, Category, date_trunc('month', min(d)) AS m FROM sheet GROUP BY Corp, ProfitType, Category),
months AS (SELECT * REPLACE (unnest(generate_series(m, date_trunc('month', {_DATE}), INTERVAL 1 MONTH)) AS m) FROM firsts)
SELECT m.Corp, m.ProfitType, m.Category, last_day(CAST(m.m AS DATE)) AS MonthEnd,
       coalesce(sum(s.amount) FILTER (s.d >= m.m), 0) AS Movement, coalesce(sum(s.amount), 0) AS Balance
FROM months m JOIN sheet s ON s.Corp = m.Corp AND s.ProfitType IS NOT DISTINCT FROM m.ProfitType
  AND s.Category IS NOT DISTINCT FROM m.Category AND s.d <= last_day(CAST(m.m AS DATE))
GROUP BY m.Corp, m.ProfitType, m.Category, m.m"""

CASH_OUTLOOK = f"""WITH RECURSIVE {_GOLD_CTES}, {_OPEN_CTE},
weeks AS (SELECT name AS Corp, w AS Week FROM (SELECT DISTINCT name FROM rule_contracts WHERE section = 'country'), range(1, 14) t(w)),
flows AS (
  SELECT w.Corp, w.Week, {_DATE} + CAST(7 * w.Week AS INT) AS WeekEnd,
    coalesce((SELECT sum(amount) FROM open_items i WHERE i.Corp = w.Corp AND entity IN ('Invoice', 'CreditMemo')
      AND due <= {_DATE} + CAST(7 * w.Week AS INT) AND (w.Week = 1 OR due > {_DATE} + CAST(7 * w.Week - 7 AS INT))), 0) AS Inflow,
    coalesce((SELECT sum(amount) FROM open_items i WHERE i.Corp = w.Corp AND entity = 'Bill'
      AND due <= {_DATE} + CAST(7 * w.Week AS INT) AND (w.Week = 1 OR due > {_DATE} + CAST(7 * w.Week - 7 AS INT))), 0) AS Outflow
  FROM weeks w),
start AS (
  SELECT Corp, sum(AmountCAD) AS amount FROM ledger_sign_fx WHERE Report = 'GL' AND TransactionDate <= {_DATE}
    AND AccID IN (SELECT Corp || Id FROM entity_records WHERE entity = 'Account' AND AccountType = 'Bank') GROUP BY Corp),
closed AS (
  SELECT f.*, coalesce(s.amount, 0) + sum(Inflow - Outflow) OVER (PARTITION BY f.Corp ORDER BY Week) AS Closing
  FROM flows f LEFT JOIN start s ON s.Corp = f.Corp)
SELECT Corp, Week, WeekEnd, Closing - Inflow + Outflow AS Opening, Inflow, Outflow, Closing FROM closed"""

LEGACY_BUDGET = f"""WITH {_BUDGET_CTES},
moved AS (
  SELECT * REPLACE ({_REMAP.format(section="location.budgets", v="b.Location")} AS Location)
  FROM budget_long b WHERE FiscalYear = 2025 AND Location IS DISTINCT FROM 'Shop'),
today AS (SELECT * REPLACE ({_REMAP.format(section="location.ledger", v="m.Location")} AS Location) FROM moved m)
SELECT Location, AccNum, AccID, FiscalYear, Month, DataType, AmountCAD, CAST(NULL AS DECIMAL(12,6)) AS FXRate,
       {_PILLAR.format(loc="t.Location")} AS Pillar FROM today t"""

# Between two neighbouring starts or ends of a worker's day, the same timesheets are open.
DOUBLE_COUNTED_HOURS = f"""WITH {_TIME_CTES},
pieces AS (
  SELECT corp, user_id, CAST(d AS DATE) AS day, greatest("start", d) AS a, least("end", d + INTERVAL 1 DAY) AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('day', "start"), date_trunc('day', "end"), INTERVAL 1 DAY)) AS d
        FROM silver_timesheets WHERE "end" > "start")),
moments AS (SELECT corp, user_id, day, a AS t FROM pieces WHERE b > a UNION SELECT corp, user_id, day, b FROM pieces WHERE b > a),
spans AS (SELECT *, lead(t) OVER (PARTITION BY corp, user_id, day ORDER BY t) AS u FROM moments),
open AS (
  SELECT s.corp, s.user_id, s.day, epoch(s.u - s.t) / 3600 AS hours, count(*) AS n
  FROM spans s JOIN pieces p ON p.corp = s.corp AND p.user_id = s.user_id AND p.day = s.day AND p.a <= s.t AND p.b >= s.u
  GROUP BY s.corp, s.user_id, s.day, s.t, s.u)
SELECT corp, user_id, day, sum(hours * n) AS LoggedHours, sum(hours) AS CoveredHours, sum(hours * (n - 1)) AS DoubleHours
FROM open GROUP BY corp, user_id, day HAVING max(n) > 1"""
