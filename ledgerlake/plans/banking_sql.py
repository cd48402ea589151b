"""Reference SQL (DuckDB dialect) for the document facts and the bank activity jobs.

Each constant states what a job returns as plain SQL over the landed tables,
registered as views under their own names; the tests compare both.
"""

from __future__ import annotations

_FACT_CTES = """
lines AS (
  SELECT d.Corp, d.entity, d.Id, d.TxnDate, d.DocNumber, d.AccountRef, d.DepositToAccountRef, d.EntityRef,
         d.LinkedTxn, unnest(d.Line) AS ln, generate_subscripts(d.Line, 1) - 1 AS line_pos
  FROM txn_documents d
),
kept AS (
  SELECT * FROM lines
  WHERE ln['Id'] IS NOT NULL
    AND (ln['DetailType'] IS NULL OR ln['DetailType'] NOT IN ('SubTotalLineDetail', 'DescriptionOnly'))
),
items AS (
  SELECT Corp || Id AS ItemID, Corp || IncomeAccountRef['value'] AS inc, Corp || ExpenseAccountRef['value'] AS exp
  FROM entity_records WHERE entity = 'Item'
),
resolved AS (
  SELECT k.*, k.Corp || coalesce(k.ln['SalesItemLineDetail']['ItemRef']['value'],
                                 k.ln['ItemBasedExpenseLineDetail']['ItemRef']['value']) AS ItemID,
         CASE WHEN k.entity IN ('Invoice', 'SalesReceipt') THEN i.inc
              WHEN k.entity = 'Bill' AND k.ln['ItemBasedExpenseLineDetail']['ItemRef']['value'] IS NOT NULL
                THEN i.exp
              ELSE k.Corp || coalesce(k.ln['AccountBasedExpenseLineDetail']['AccountRef']['value'],
                                      k.ln['JournalEntryLineDetail']['AccountRef']['value'],
                                      k.ln['DepositLineDetail']['AccountRef']['value']) END AS AccID
  FROM kept k
  LEFT JOIN items i ON i.ItemID = k.Corp || coalesce(k.ln['SalesItemLineDetail']['ItemRef']['value'],
                                                     k.ln['ItemBasedExpenseLineDetail']['ItemRef']['value'])
),
roles AS (
  SELECT *,
    CASE entity WHEN 'Purchase' THEN EntityRef['type']
                WHEN 'JournalEntry' THEN ln['JournalEntryLineDetail']['Entity']['Type']
                WHEN 'Deposit' THEN ln['DepositLineDetail']['Entity']['type'] END AS etype,
    CASE entity WHEN 'Purchase' THEN EntityRef['value']
                WHEN 'JournalEntry' THEN ln['JournalEntryLineDetail']['Entity']['EntityRef']['value']
                WHEN 'Deposit' THEN ln['DepositLineDetail']['Entity']['value'] END AS eid
  FROM resolved
),
fact_lines AS (
  SELECT DISTINCT
    left(entity, 1) || '-' || Corp || Id || '-' || ln['Id'] AS TransactionID,
    Corp || Id AS TransactionID_partial, entity AS TransactionType, Corp, TxnDate,
    CASE WHEN DocNumber IS NULL OR DocNumber IN ('None', 'nan') THEN NULL ELSE Corp || '-' || DocNumber END
      AS DocNumber,
    ln['Id'] AS LineId, ln['DetailType'] AS DetailType, CAST(ln['Amount'] AS DECIMAL(19,4)) AS Amount,
    ItemID, AccID,
    CASE entity WHEN 'Purchase' THEN Corp || AccountRef['value']
                WHEN 'Deposit' THEN Corp || DepositToAccountRef['value'] END AS BankAccID,
    CASE WHEN lower(etype) = 'vendor' THEN Corp || eid END AS VendorID,
    CASE WHEN lower(etype) = 'customer' THEN Corp || eid END AS CustomerID,
    CASE WHEN lower(etype) = 'employee' THEN Corp || eid END AS EmployeeID,
    ln['JournalEntryLineDetail']['PostingType'] AS PostingType,
    line_pos
  FROM roles
),
links AS (
  SELECT DISTINCT Corp || lk['TxnId'] AS TxnId, lk['TxnType'] AS TxnType, Corp || Id AS TransactionID, AccID,
         Corp, entity, line_pos
  FROM (SELECT *, unnest(LinkedTxn) AS lk FROM resolved WHERE entity IN ('Invoice', 'SalesReceipt', 'Bill'))
  WHERE lk['TxnId'] IS NOT NULL
),
banks AS (
  SELECT Corp || Id AS AccID, CurrencyRef['value'] AS Currency FROM entity_records
  WHERE entity = 'Account' AND AccountType = 'Bank'
),
candidates AS (
  SELECT TxnId, TxnType, AccID, CASE entity WHEN 'Invoice' THEN 1 ELSE 2 END AS priority, line_pos
  FROM links WHERE entity IN ('Invoice', 'Bill')
  UNION ALL
  SELECT TransactionID_partial, CASE TransactionType WHEN 'Purchase' THEN 'Expense' WHEN 'Deposit' THEN 'Deposit'
                                   WHEN 'SalesReceipt' THEN 'Sales Receipt' ELSE 'Journal Entry' END,
         AccID, CASE TransactionType WHEN 'Purchase' THEN 3 WHEN 'Deposit' THEN 4 WHEN 'SalesReceipt' THEN 5
                                     ELSE 6 END,
         line_pos
  FROM fact_lines
  WHERE TransactionType IN ('Purchase', 'Deposit', 'SalesReceipt')
     OR (TransactionType = 'JournalEntry' AND (AccID IS NULL OR AccID NOT IN (SELECT AccID FROM banks)))
),
txn_map AS (
  SELECT TxnId, TxnType, AccID FROM (
    SELECT *, row_number() OVER (PARTITION BY TxnId ORDER BY priority, line_pos, AccID NULLS FIRST, TxnType NULLS FIRST) AS rn
    FROM candidates) WHERE rn = 1
),
bank_activity AS (
  SELECT l.Corp, l.TransactionDate,
         CASE WHEN l.TransactionType IN ('Bill Payment (Cheque)', 'Bill Payment (Check)') THEN 'BillPaymentCheck'
              ELSE l.TransactionType END AS TransactionType,
         l.TransactionID_partial, l.DocNumber, l.Name, l.Memo, l.SplitAcc, l.SplitAccID, l.AccID AS BankAccID,
         l.AccNum AS BankAccNum, l.AccName AS BankAccName, l.Amount AS BankAmount,
         CASE WHEN l.Amount >= 0 THEN 'Positive' ELSE 'Negative' END AS Sign, b.Currency
  FROM ledger_detail l JOIN banks b ON l.AccID = b.AccID
  WHERE l.Report = 'GL' AND l.TransactionDate >= DATE '2025-12-01'
),
matched AS (
  SELECT a.* REPLACE (CASE WHEN a.TransactionType IN ('Cheque Expense', 'Check') THEN 'Expense'
                           ELSE a.TransactionType END AS TransactionType)
  FROM bank_activity a
),
bank_activity_match AS (
  SELECT m.*,
         CASE WHEN m.TransactionType = 'Transfer' THEN m.SplitAccID ELSE t.AccID END AS ActivityAccID,
         CASE WHEN m.TransactionType = 'Transfer' THEN
           CASE WHEN contains(lower(m.SplitAcc), 'visa') THEN 'Visa Payment'
                WHEN contains(lower(m.SplitAcc), 'due') THEN 'Bank Transfer' ELSE 'Other Transfer' END
         END AS TransferType
  FROM matched m
  LEFT JOIN txn_map t ON m.TransactionType <> 'Transfer' AND t.TxnId = m.TransactionID_partial
                     AND t.TxnType = m.TransactionType
)"""

SILVER_FACT_LINES = f"WITH {_FACT_CTES}\nSELECT DISTINCT * EXCLUDE (line_pos) FROM fact_lines"

SILVER_LINKED_TXN = f"""WITH {_FACT_CTES}
SELECT DISTINCT TxnId, TxnType, TransactionID, AccID, Corp FROM links"""

TXN_ACCOUNT_MAP = f"WITH {_FACT_CTES}\nSELECT * FROM txn_map"

BANK_ACTIVITY = f"WITH {_FACT_CTES}\nSELECT * FROM bank_activity"

BANK_ACTIVITY_MATCH = f"WITH {_FACT_CTES}\nSELECT * FROM bank_activity_match"

UNMATCHED_BANK_REPORT = f"""WITH {_FACT_CTES}
SELECT TransactionType, count(*) AS rows FROM bank_activity_match
WHERE TransactionType <> 'Transfer' AND ActivityAccID IS NULL GROUP BY TransactionType"""

SILVER_CUSTOMERS = """SELECT Corp || Id AS CustomerID, FullyQualifiedName AS Name, Active, Balance,
  CurrencyRef['value'] AS CurrencyID, Corp || SalesTermRef['value'] AS TermID,
  BillAddr['Id'] AS BillAddr_Id, BillAddr['Line1'] AS BillAddr_Line1, BillAddr['City'] AS BillAddr_City,
  BillAddr['CountrySubDivisionCode'] AS BillAddr_CountrySubDivisionCode,
  BillAddr['PostalCode'] AS BillAddr_PostalCode, PrimaryEmailAddr['Address'] AS PrimaryEmailAddr_Address,
  PrimaryPhone['FreeFormNumber'] AS PrimaryPhone_FreeFormNumber, Mobile['FreeFormNumber'] AS Mobile_FreeFormNumber,
  Corp
FROM entity_records WHERE entity = 'Customer'"""

SILVER_VENDORS = """SELECT Corp || Id AS VendorID, DisplayName, Active, Vendor1099, Balance,
  CurrencyRef['value'] AS CurrencyID,
  BillAddr['Id'] AS BillAddr_Id, BillAddr['Line1'] AS BillAddr_Line1, BillAddr['City'] AS BillAddr_City,
  BillAddr['CountrySubDivisionCode'] AS BillAddr_CountrySubDivisionCode,
  BillAddr['PostalCode'] AS BillAddr_PostalCode, PrimaryEmailAddr['Address'] AS PrimaryEmailAddr_Address,
  PrimaryPhone['FreeFormNumber'] AS PrimaryPhone_FreeFormNumber, Corp
FROM entity_records WHERE entity = 'Vendor'"""
