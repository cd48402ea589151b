"""Reference SQL (DuckDB dialect) for the finance, budget and accounting jobs.

Each constant states what a job returns as plain SQL over the landed tables,
registered as views under their own names.  The tests run both and compare; the SQL
is a second, independent statement of the rules, not the way the jobs run.
"""

from __future__ import annotations

# Pillar of a location expression ({loc}), first rule that holds.
_PILLAR = """CASE WHEN {loc} IS NULL OR {loc} = 'Missing' THEN 'Missing'
  WHEN contains(lower({loc}), 'produce') THEN 'Produce'
  WHEN contains(lower({loc}), 'grain') THEN 'Grain'
  ELSE coalesce((SELECT r.name FROM rule_contracts r WHERE r.section = 'pillar_locations'
                 AND r.value = lower({loc}) ORDER BY r.ord LIMIT 1), 'Unclassified') END"""

# Exact single-pass replacement of {v} by a rule section ({section}).
_REMAP = """coalesce((SELECT r.value FROM rule_contracts r WHERE r.section = '{section}' AND r.name = {v}
          ORDER BY r.ord LIMIT 1), {v})"""

_TRIM = "regexp_replace({v}, '^\\s+|\\s+$', '', 'g')"

_RATE = "(SELECT CAST(value AS DECIMAL(12,6)) FROM rule_contracts WHERE section = 'stored_rate' ORDER BY ord LIMIT 1)"

_ACCOUNT_CLASSIFICATION_CTES = """
o AS (SELECT row_no, child, parent FROM account_outline),
par AS (
  SELECT c.row_no, c.child,
         (SELECT max(p.row_no) FROM o p WHERE p.child = c.parent AND p.row_no < c.row_no) AS parent_row
  FROM o c
),
paths(row_no, child, path) AS (
  SELECT row_no, child, CAST([] AS VARCHAR[]) FROM par WHERE row_no = (SELECT min(row_no) FROM o)
  UNION ALL
  SELECT c.row_no, c.child, list_append(p.path, c.child) FROM par c JOIN paths p ON c.parent_row = p.row_no
),
accs AS (
  SELECT row_no, path,
         regexp_extract(child, '^([^ ]*) ([0-9]{6}) (.*)$', 1) AS corp,
         regexp_extract(child, '^([^ ]*) ([0-9]{6}) (.*)$', 2) AS digits
  FROM paths WHERE regexp_matches(child, '^([^ ]*) ([0-9]{6}) (.*)$')
),
cls AS (
  SELECT corp || digits AS AccNum, path[1] AS AccountingType, path[2] AS ProfitType, path[3] AS Category,
         CASE WHEN len(path) = 4 OR contains(path[4], corp) THEN NULL ELSE path[4] END AS Subcategory,
         row_no
  FROM accs
  WHERE corp IN (SELECT name FROM rule_contracts WHERE section = 'country')
    AND len(path) >= 4
    AND NOT list_bool_or(list_transform(path, lambda s: contains(s, 'DNU')))
),
classification AS (
  SELECT AccNum, AccountingType, ProfitType, Category, Subcategory, row_no FROM (
    SELECT *, row_number() OVER (PARTITION BY AccNum ORDER BY row_no DESC) AS rn FROM cls) WHERE rn = 1
),
silver_accounts AS (
  SELECT a.AccID, a.AccNum, a.AccName, a.AccountType, a.Active, a.CurrencyID, a.Corp,
         c.AccountingType, c.ProfitType, c.Category, c.Subcategory, a.DisplayName, a.CreatedAt, a.UpdatedAt
  FROM (
    SELECT Corp || Id AS AccID,
           CASE WHEN AcctNum IN ('None', 'nan') THEN NULL ELSE Corp || AcctNum END AS AccNum,
           Name AS AccName, AccountType, Active, struct_extract(CurrencyRef, 'value') AS CurrencyID, Corp,
           CASE WHEN AcctNum IN ('None', 'nan') THEN NULL ELSE AcctNum || ' ' || Name END AS DisplayName,
           timezone('UTC', CAST(struct_extract(MetaData, 'CreateTime') AS TIMESTAMPTZ)) AS CreatedAt,
           timezone('UTC', CAST(struct_extract(MetaData, 'LastUpdatedTime') AS TIMESTAMPTZ)) AS UpdatedAt
    FROM entity_records WHERE entity = 'Account') a
  LEFT JOIN classification c ON a.AccNum = c.AccNum
)"""

ACCOUNT_CLASSIFICATION = f"""WITH RECURSIVE {_ACCOUNT_CLASSIFICATION_CTES}
SELECT AccNum, AccountingType, ProfitType, Category, Subcategory, row_no FROM classification"""

SILVER_ACCOUNTS = f"""WITH RECURSIVE {_ACCOUNT_CLASSIFICATION_CTES}
SELECT * FROM silver_accounts"""

_LEDGER_SIGN_FX_CTE = f"""
negated AS (
  SELECT DISTINCT Corp || Id AS AccID FROM entity_records
  WHERE entity = 'Account' AND AccountType IN ('Expense', 'Cost of Goods Sold', 'Other Expense')
),
signed AS (
  SELECT l.*,
         (SELECT r.value FROM rule_contracts r WHERE r.section = 'country' AND r.name = l.Corp
          ORDER BY r.ord LIMIT 1) AS Country,
         CAST(CASE WHEN n.AccID IS NOT NULL THEN -coalesce(l.Amount, 0) ELSE coalesce(l.Amount, 0) END
              AS DECIMAL(19,4)) AS AmountAdj
  FROM ledger_detail l LEFT JOIN negated n ON l.AccID = n.AccID
),
ledger_sign_fx AS (
  SELECT *, CAST(CASE WHEN Country = 'US' THEN AmountAdj * {_RATE} ELSE AmountAdj END AS DECIMAL(19,4))
              AS AmountCAD,
         {_RATE} AS FXRate
  FROM signed
)"""

LEDGER_SIGN_FX = f"""WITH {_LEDGER_SIGN_FX_CTE}
SELECT Corp, Report, TransactionDate, TransactionType, DocNumber, IsAdjust, Name, Location, Class, Memo,
       SplitAcc, Amount, Balance, TransactionID_partial, NameID, SplitAccID, ClassID, FarmID, AccID, AccNum,
       AccName, Country, AmountAdj, AmountCAD, FXRate
FROM ledger_sign_fx"""

LEDGER_FX_CHECK = f"""WITH {_LEDGER_SIGN_FX_CTE}
SELECT FXRate, count(*) AS rows FROM ledger_sign_fx GROUP BY FXRate"""

_LOCATION_RAW = """coalesce((SELECT r.value FROM rule_contracts r WHERE r.section = 'forced_location'
                    AND r.name = {corp} ORDER BY r.ord LIMIT 1), {loc})"""

_STD_LOCATION = _TRIM.format(v=_REMAP.format(section="location.ledger", v="coalesce({raw}, 'Missing')"))

LOCATION_PILLARS = f"""WITH pairs AS (SELECT DISTINCT Corp, Location FROM ledger_detail WHERE Report = 'PL'),
std AS (
  SELECT Corp, Location AS SourceLocation, {_LOCATION_RAW.format(corp='Corp', loc='Location')} AS LocationRaw
  FROM pairs
),
std2 AS (SELECT *, {_STD_LOCATION.format(raw='LocationRaw')} AS Location FROM std)
SELECT Corp, SourceLocation, LocationRaw, Location, {_PILLAR.format(loc='Location')} AS Pillar FROM std2"""

_GOLD_CTES = _ACCOUNT_CLASSIFICATION_CTES + "," + _LEDGER_SIGN_FX_CTE + f""",
pl AS (
  SELECT *, {_LOCATION_RAW.format(corp='Corp', loc='Location')} AS LocationRaw FROM ledger_sign_fx WHERE Report = 'PL'
),
pl2 AS (
  SELECT * REPLACE ({_STD_LOCATION.format(raw='LocationRaw')} AS Location,
                    {_REMAP.format(section='accid_reroute', v='AccID')} AS AccID),
         CAST(year(TransactionDate) + CASE WHEN month(TransactionDate) >= 11 THEN 1 ELSE 0 END AS INTEGER)
           AS FiscalYear,
         monthname(TransactionDate) AS Month
  FROM pl
),
flipped AS (
  SELECT DISTINCT AccID FROM silver_accounts
  WHERE ProfitType IN ('Cost of Goods Sold', 'Direct Operating Expenses', 'Operating Overheads', 'Other Expense')
),
gold AS (
  SELECT p.Corp, p.Report, p.TransactionDate, p.TransactionType, p.DocNumber, p.IsAdjust, p.Name, p.Location,
         p.Class, p.Memo, p.SplitAcc, p.Amount, p.Balance, p.TransactionID_partial, p.NameID, p.SplitAccID,
         p.ClassID, p.FarmID, p.AccID, p.AccNum, p.AccName, p.Country, p.AmountAdj, p.AmountCAD, p.FXRate,
         p.LocationRaw, p.FiscalYear, p.Month, {_PILLAR.format(loc='p.Location')} AS Pillar,
         CAST(CASE WHEN f.AccID IS NOT NULL THEN -p.AmountCAD ELSE p.AmountCAD END AS DECIMAL(19,4))
           AS AmountDisplay,
         'ORIGINAL' AS record_type
  FROM pl2 p LEFT JOIN flipped f ON p.AccID = f.AccID
),
actuals AS (
  SELECT Location, AccNum, AccID, FiscalYear, Month, 'Actual' AS DataType,
         CAST(sum(AmountDisplay) AS DECIMAL(19,4)) AS AmountCAD, CAST(NULL AS DECIMAL(12,6)) AS FXRate,
         {_PILLAR.format(loc='Location')} AS Pillar
  FROM gold
  WHERE FiscalYear >= 2021 AND Location IS NOT NULL AND AccNum IS NOT NULL AND Month IS NOT NULL
    AND AccID IS NOT NULL
  GROUP BY Location, AccNum, FiscalYear, Month, AccID
)"""

GOLD_FINANCE_LEDGER = f"""WITH RECURSIVE {_GOLD_CTES}
SELECT * FROM gold"""

MONTHLY_ACTUALS = f"""WITH RECURSIVE {_GOLD_CTES}
SELECT * FROM actuals"""

_BUDGET_CTES = """
months AS (
  UNPIVOT budget_wide ON November, December, January, February, March, April, May, June, July, August,
    September, October INTO NAME Month VALUE amount
),
acc_ids AS (
  SELECT AccNum, arg_min(AccID, id_no) AS AccID FROM (
    SELECT Corp || AcctNum AS AccNum, Corp || Id AS AccID, CAST(Id AS BIGINT) AS id_no
    FROM entity_records
    WHERE entity = 'Account' AND Active AND AcctNum IS NOT NULL AND AcctNum NOT IN ('None', 'nan'))
  GROUP BY AccNum
),
budget_rows AS (
  SELECT """ + _TRIM.format(v=_REMAP.format(section="location.budgets", v="m.Location")) + """ AS Location,
         """ + _REMAP.format(section="accnum_reroute",
                             v="(split_part(m.Account, ' ', 1) || split_part(m.Account, ' ', 2))") + """ AS AccNum,
         CAST(regexp_extract(m.source_file, '([0-9]+)', 1) AS INTEGER) AS FiscalYear,
         m.Month, 'Budget' AS DataType,
         CAST(CASE WHEN m.Currency = 'USD' THEN m.amount * """ + _RATE + """ ELSE m.amount END AS DECIMAL(19,4))
           AS AmountCAD,
         CASE WHEN m.Currency = 'USD' THEN """ + _RATE + """ ELSE CAST(1 AS DECIMAL(12,6)) END AS FXRate,
         m.Account
  FROM months m WHERE m.amount IS NOT NULL AND m.amount <> 0
),
budget_long AS (
  SELECT b.Location, b.AccNum, coalesce(a.AccID, 'Unsuccessful') AS AccID, b.FiscalYear, b.Month, b.DataType,
         b.AmountCAD, b.FXRate, """ + _PILLAR.format(loc="b.Location") + """ AS Pillar, b.Account
  FROM budget_rows b LEFT JOIN acc_ids a ON b.AccNum = a.AccNum
)"""

BUDGET_LONG = f"""WITH {_BUDGET_CTES}
SELECT Location, AccNum, AccID, FiscalYear, Month, DataType, AmountCAD, FXRate, Pillar FROM budget_long"""

UNMAPPED_BUDGET_REPORT = f"""WITH {_BUDGET_CTES}
SELECT Location, FiscalYear, AccNum, CAST(sum(AmountCAD) AS DECIMAL(19,4)) AS AmountCAD
FROM budget_long WHERE AccID = 'Unsuccessful' AND AmountCAD > 0
GROUP BY Location, FiscalYear, AccNum"""

_BUDGET_ACTUAL_CTES = _GOLD_CTES + "," + _BUDGET_CTES + """,
budget_actual AS (
  SELECT Location, AccNum, AccID, FiscalYear, Month, DataType, AmountCAD, FXRate, Pillar FROM budget_long
  UNION ALL
  SELECT Location, AccNum, AccID, FiscalYear, Month, DataType, AmountCAD, FXRate, Pillar FROM actuals
),
summary AS (
  SELECT b.FiscalYear, b.Month, b.Location, b.Pillar, a.ProfitType, b.DataType,
         CAST(sum(b.AmountCAD) AS DECIMAL(19,4)) AS AmountDisplay
  FROM budget_actual b
  JOIN (SELECT DISTINCT AccID, ProfitType FROM silver_accounts WHERE AccountingType = 'Income Statement') a
    ON b.AccID = a.AccID
  WHERE b.FiscalYear IS NOT NULL AND b.Month IS NOT NULL AND b.Location IS NOT NULL AND b.Pillar IS NOT NULL
    AND a.ProfitType IS NOT NULL AND b.DataType IS NOT NULL
  GROUP BY b.FiscalYear, b.Month, b.Location, b.Pillar, a.ProfitType, b.DataType
)"""

BUDGET_VS_ACTUAL = f"""WITH RECURSIVE {_BUDGET_ACTUAL_CTES}
SELECT * FROM budget_actual"""

BUDGET_ACTUAL_COVERAGE = f"""WITH RECURSIVE {_BUDGET_ACTUAL_CTES}
SELECT Location, 'budget_only' AS side FROM (
  SELECT DISTINCT Location FROM budget_long WHERE Location IS NOT NULL
  EXCEPT SELECT DISTINCT Location FROM actuals)
UNION ALL
SELECT Location, 'actual_only' AS side FROM (
  SELECT DISTINCT Location FROM actuals WHERE Location IS NOT NULL
  EXCEPT SELECT DISTINCT Location FROM budget_long)"""

SUMMARY_GRAIN_CHECK = f"""WITH RECURSIVE {_BUDGET_ACTUAL_CTES}
SELECT FiscalYear, Month, Location, DataType, count(DISTINCT Pillar) AS pillars
FROM budget_actual GROUP BY FiscalYear, Month, Location, DataType HAVING count(DISTINCT Pillar) > 1"""

PROFIT_TYPE_SUMMARY = f"""WITH RECURSIVE {_BUDGET_ACTUAL_CTES}
SELECT * FROM summary"""

INCOME_STATEMENT = f"""WITH RECURSIVE {_BUDGET_ACTUAL_CTES},
parts AS (
  SELECT FiscalYear, Month, Location, Pillar, DataType,
    coalesce(sum(AmountDisplay) FILTER (WHERE ProfitType = 'Sales Revenue'), 0) AS s,
    coalesce(sum(AmountDisplay) FILTER (WHERE ProfitType = 'Cost of Goods Sold'), 0) AS c,
    coalesce(sum(AmountDisplay) FILTER (WHERE ProfitType = 'Direct Operating Expenses'), 0) AS d,
    coalesce(sum(AmountDisplay) FILTER (WHERE ProfitType = 'Other Operating Revenue'), 0) AS o,
    coalesce(sum(AmountDisplay) FILTER (WHERE ProfitType = 'Operating Overheads'), 0) AS h,
    coalesce(sum(AmountDisplay) FILTER (WHERE ProfitType = 'Other Income'), 0) AS i,
    coalesce(sum(AmountDisplay) FILTER (WHERE ProfitType = 'Other Expense'), 0) AS e
  FROM summary GROUP BY FiscalYear, Month, Location, Pillar, DataType
)
SELECT * FROM summary
UNION ALL SELECT FiscalYear, Month, Location, Pillar, 'Gross Margin', DataType,
  CAST(s - c AS DECIMAL(19,4)) FROM parts
UNION ALL SELECT FiscalYear, Month, Location, Pillar, 'Contribution Margin', DataType,
  CAST(s - c - d + o AS DECIMAL(19,4)) FROM parts
UNION ALL SELECT FiscalYear, Month, Location, Pillar, 'EBITDA', DataType,
  CAST(s - c - d + o - h AS DECIMAL(19,4)) FROM parts
UNION ALL SELECT FiscalYear, Month, Location, Pillar, 'Net Income', DataType,
  CAST(s - c - d + o - h + i - e AS DECIMAL(19,4)) FROM parts"""

FX_RATE_SELECT = """WITH cand AS (
  SELECT provider, arg_max(rate, (observed_at, quote_id)) AS rate,
         arg_max(priority, (observed_at, quote_id)) AS priority,
         arg_max(observed_at, (observed_at, quote_id)) AS observed_at
  FROM fx_quotes GROUP BY provider
),
ok AS (SELECT * FROM cand WHERE rate > 0.5 AND rate < 3.0 ORDER BY priority, provider LIMIT 1)
SELECT coalesce((SELECT rate FROM ok),
                (SELECT CAST(value AS DOUBLE) FROM rule_contracts WHERE section = 'stored_rate')) AS rate,
       coalesce((SELECT provider FROM ok), 'stored') AS provider,
       coalesce((SELECT timezone('UTC', observed_at) FROM ok),
                (SELECT timezone('UTC', CAST(value AS TIMESTAMPTZ)) FROM rule_contracts
                 WHERE section = 'stored_rate_time')) AS observed_at"""

REPORT_SLICE_SELECTION = """WITH best AS (
  SELECT Corp, report, slice_start, arg_max(slice_id, (fetched_at, slice_id)) AS slice_id,
         max(fetched_at) AS fetched_at
  FROM report_slices
  WHERE (slice_start BETWEEN DATE '2026-01-01' AND DATE '2026-12-31') OR slice_start = DATE '2025-10-01'
  GROUP BY Corp, report, slice_start
)
SELECT slice_id, Corp, report, slice_start, timezone('UTC', fetched_at) AS fetched_at FROM best"""

LOAD_AUDIT = """WITH counts AS (
  SELECT Corp, source, sum(n) AS n FROM (
    SELECT Corp, entity AS source, count(*) AS n FROM txn_documents GROUP BY ALL
    UNION ALL SELECT Corp, entity, count(*) FROM entity_records GROUP BY ALL
    UNION ALL SELECT Corp, report, count(*) FROM report_slices GROUP BY ALL) GROUP BY ALL
),
grid AS (
  SELECT c.name AS Corp, s.source FROM (SELECT DISTINCT name FROM rule_contracts WHERE section = 'country') c,
       (SELECT DISTINCT source FROM counts) s
)
SELECT g.Corp, g.source, CAST(coalesce(n, 0) AS BIGINT) AS rows, coalesce(n, 0) = 0 AS missing
FROM grid g LEFT JOIN counts c ON g.Corp = c.Corp AND g.source = c.source"""

REPORTING_WINDOWS = """SELECT DISTINCT TransactionDate,
  CAST(date_trunc('quarter', TransactionDate) AS DATE) AS quarter_start,
  TransactionDate BETWEEN DATE '2026-12-27' - INTERVAL 20 DAY AND DATE '2026-12-27' AS in_time_window,
  TransactionDate BETWEEN DATE '2025-12-01' AND DATE '2026-12-31' AS in_bank_year
FROM ledger_detail WHERE TransactionDate IS NOT NULL"""

SILVER_ITEMS = """SELECT Corp || Id AS ItemID, Name, Description, FullyQualifiedName, Type, Active, Taxable, SubItem,
  Level, Corp || struct_extract(IncomeAccountRef, 'value') AS IncomeAccountID,
  Corp || struct_extract(ExpenseAccountRef, 'value') AS ExpenseAccountID,
  Corp || struct_extract(ParentRef, 'value') AS ParentID, Corp,
  timezone('UTC', CAST(struct_extract(MetaData, 'CreateTime') AS TIMESTAMPTZ)) AS CreatedAt,
  timezone('UTC', CAST(struct_extract(MetaData, 'LastUpdatedTime') AS TIMESTAMPTZ)) AS UpdatedAt
FROM entity_records WHERE entity = 'Item'"""

SILVER_TERMS = """SELECT Corp || Id AS TermID, Name, DueDays, Active, Corp FROM entity_records WHERE entity = 'Term'"""

SILVER_CLASSES_FARMS = """SELECT CASE WHEN entity = 'Class' THEN 'Class' ELSE 'Farm' END AS kind, Corp || Id AS ID,
  Name, FullyQualifiedName, Active, CASE WHEN entity = 'Class' THEN SubClass ELSE SubDepartment END AS IsSub,
  Corp || struct_extract(ParentRef, 'value') AS ParentID, Corp
FROM entity_records WHERE entity IN ('Class', 'Department')"""

# Commodity of an account label ({label}); {seed} is the seed-corp test or FALSE in budget mode.
_COMMODITY = """CASE WHEN {seed} THEN 'SeedProduct'
  WHEN coalesce(contains(lower({label}), 'float'), false) THEN 'Others'
  WHEN (SELECT r.value FROM rule_contracts r WHERE r.section = 'commodities'
        AND contains(lower({label}), lower(r.value)) ORDER BY r.ord LIMIT 1) IS NOT NULL
    THEN (SELECT r.value FROM rule_contracts r WHERE r.section = 'commodities'
          AND contains(lower({label}), lower(r.value)) ORDER BY r.ord LIMIT 1)
  WHEN coalesce(contains(lower({label}), 'straw') OR contains(lower({label}), 'forage')
                OR contains(lower({label}), 'hay bale'), false) THEN '{forage}'
  ELSE 'Others' END"""

GOLD_ACCOUNTS = f"""WITH RECURSIVE {_ACCOUNT_CLASSIFICATION_CTES}
SELECT *, {_COMMODITY.format(
    seed="Corp IN (SELECT name FROM rule_contracts WHERE section = 'seed_corps')",
    label='AccName', forage='Forage')} AS Commodity
FROM silver_accounts"""

BUDGET_COMMODITY = f"""WITH {_BUDGET_CTES}
SELECT Location, AccNum, AccID, FiscalYear, Month, DataType, AmountCAD, FXRate, Pillar, Account,
       {_COMMODITY.format(seed='FALSE', label='Account', forage='Hay/Silage')} AS Commodity
FROM budget_long"""

DASHBOARD_EXTRACTS = f"""WITH RECURSIVE {_GOLD_CTES}
SELECT d.dashboard, g.*
FROM gold g JOIN (VALUES ('Produce'), ('Grain'), ('Cattle'), ('Seed')) AS d(dashboard)
  ON contains(g.Pillar, d.dashboard)"""

REPORT_SLICE_STREAM_LATEST = """SELECT arg_max(slice_id, (fetched_at, slice_id)) AS slice_id, Corp, report, slice_start,
       timezone('UTC', max(fetched_at)) AS fetched_at
FROM report_slices GROUP BY Corp, report, slice_start"""

_RATE_HISTORY_CTES = f"""
quotes AS (SELECT *, CAST(timezone('UTC', observed_at) AS DATE) AS day FROM fx_quotes WHERE pair = 'USDCAD'),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM quotes),
latest AS (
  SELECT d.day, q.provider, arg_max({{'rate': q.rate, 'priority': q.priority, 'id': q.quote_id}},
                                    (q.observed_at, q.quote_id)) AS q
  FROM days d JOIN quotes q ON q.day <= d.day GROUP BY d.day, q.provider
),
chosen AS (
  SELECT day, arg_min({{'rate': CAST(q.rate AS DECIMAL(12,6)), 'provider': provider}}, (q.priority, -q.id)) AS b
  FROM latest WHERE q.rate > 0.5 AND q.rate < 3.0 AND NOT isnan(q.rate) GROUP BY day
),
kept AS (SELECT day, last_value(b IGNORE NULLS) OVER (ORDER BY day) AS b FROM days LEFT JOIN chosen USING (day)),
rate_history AS (SELECT day, coalesce(b.rate, {_RATE}) AS rate, coalesce(b.provider, 'stored') AS provider FROM kept)"""

FX_RATE_HISTORY = f"""WITH {_RATE_HISTORY_CTES}
SELECT day, rate, provider FROM rate_history"""

FX_EFFECT_BY_MONTH = f"""WITH {_LEDGER_SIGN_FX_CTE}, {_RATE_HISTORY_CTES},
rated AS (
  SELECT l.Corp, l.TransactionDate AS d, CAST(l.AmountAdj AS DECIMAL(28,4)) AS amount,
         coalesce(h.rate, {_RATE}) AS rate
  FROM ledger_sign_fx l LEFT JOIN rate_history h
    ON h.day = least(l.TransactionDate, (SELECT max(day) FROM rate_history))
  WHERE l.Report = 'PL' AND l.Country = 'US'
)
SELECT Corp, CAST(year(d) + CASE WHEN month(d) >= 11 THEN 1 ELSE 0 END AS INTEGER) AS FiscalYear, monthname(d) AS Month,
       CAST(sum(amount) AS DECIMAL(19,4)) AS AmountUSD, CAST(sum(amount * {_RATE}) AS DECIMAL(19,4)) AS AmountOneRate,
       CAST(sum(amount * rate) AS DECIMAL(19,4)) AS AmountDayRate,
       CAST(sum(amount * rate) - sum(amount * {_RATE}) AS DECIMAL(19,4)) AS FXEffect
FROM rated GROUP BY ALL"""

BUDGET_VARIANCE_TO_DATE = f"""WITH statement AS ({INCOME_STATEMENT}),
sides AS (
  SELECT FiscalYear, Month, Location, Pillar, ProfitType,
         coalesce(sum(AmountDisplay) FILTER (WHERE DataType = 'Budget'), 0) AS Budget,
         coalesce(sum(AmountDisplay) FILTER (WHERE DataType = 'Actual'), 0) AS Actual,
         list_position(['November', 'December', 'January', 'February', 'March', 'April', 'May', 'June', 'July',
                        'August', 'September', 'October'], Month) AS place
  FROM statement GROUP BY ALL
)
SELECT a.FiscalYear, a.Month, a.Location, a.Pillar, a.ProfitType, any_value(a.Budget) AS Budget,
       any_value(a.Actual) AS Actual, any_value(a.Actual - a.Budget) AS Variance, sum(b.Budget) AS BudgetToDate,
       sum(b.Actual) AS ActualToDate, sum(b.Actual - b.Budget) AS VarianceToDate
FROM sides a JOIN sides b ON a.FiscalYear = b.FiscalYear AND a.Location = b.Location AND a.Pillar = b.Pillar
  AND a.ProfitType = b.ProfitType AND b.place <= a.place
GROUP BY a.FiscalYear, a.Month, a.Location, a.Pillar, a.ProfitType"""
