-- Close of every day with a header, an expense or a fund row.
WITH days AS (
  SELECT CAST(created_at AS DATE) AS day FROM transactions
  UNION SELECT expense_date FROM expenses
  UNION SELECT fund_date FROM cash_fund
), sales AS (
  SELECT CAST(created_at AS DATE) AS day, SUM(grand_total) AS net_sales FROM transactions
  WHERE status = 'completed' GROUP BY 1
), profit AS (
  SELECT CAST(t.created_at AS DATE) AS day, SUM((i.unit_price - i.buy_price) * i.quantity) AS profit
  FROM transactions t JOIN transaction_items i ON i.transaction_id = t.id WHERE t.status = 'completed' GROUP BY 1
), spend AS (
  SELECT expense_date AS day, SUM(amount) AS expenses FROM expenses GROUP BY 1
), fund AS (
  SELECT fund_date AS day, balance FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fund_date ORDER BY id DESC) AS r FROM cash_fund) WHERE r = 1
)
SELECT d.day, CAST(COALESCE(s.net_sales, 0) AS DECIMAL(24,2)) AS net_sales,
       CAST(COALESCE(p.profit, 0) AS DECIMAL(24,2)) AS profit, CAST(COALESCE(e.expenses, 0) AS DECIMAL(24,2)) AS expenses,
       CAST(COALESCE(p.profit, 0) - COALESCE(e.expenses, 0) AS DECIMAL(24,2)) AS net_profit,
       CAST(f.balance AS DECIMAL(12,2)) AS closing_fund
FROM days d LEFT JOIN sales s USING (day) LEFT JOIN profit p USING (day) LEFT JOIN spend e USING (day)
LEFT JOIN fund f USING (day)
