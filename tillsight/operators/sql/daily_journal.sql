WITH e AS (
  SELECT created_at::DATE AS day, CASE payment_method WHEN 'utang' THEN 'receivables' ELSE payment_method END AS d, 'sales' AS c, grand_total AS a
  FROM transactions WHERE status <> 'pending'
  UNION ALL SELECT updated_at::DATE, 'sales', CASE payment_method WHEN 'utang' THEN 'receivables' ELSE payment_method END, grand_total
  FROM transactions WHERE status = 'void'
  UNION ALL SELECT created_at::DATE, 'cash', 'receivables', amount FROM credit_ledger WHERE type = 'payment'
  UNION ALL SELECT created_at::DATE, 'receivables', 'manual_charges', amount FROM credit_ledger WHERE type = 'charge' AND transaction_id IS NULL
  UNION ALL SELECT expense_date, 'expenses', 'cash', amount FROM expenses
)
SELECT day, account, sum(debit) AS debit, sum(credit) AS credit
FROM (SELECT day, d AS account, a AS debit, 0 AS credit FROM e UNION ALL SELECT day, c, 0, a FROM e) GROUP BY day, account
