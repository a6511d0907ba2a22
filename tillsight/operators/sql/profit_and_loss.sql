-- Profit and loss over the default range in one row.
WITH sold AS (
  SELECT * FROM transactions
  WHERE status = 'completed' AND CAST(created_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
), s AS (
  SELECT COUNT(*) AS transactions, COALESCE(SUM(grand_total), 0) AS net_sales,
         COALESCE(SUM(discount_amount), 0) AS discounts FROM sold
), p AS (
  SELECT COALESCE(SUM((unit_price - buy_price) * quantity), 0) AS profit FROM transaction_items
  WHERE transaction_id IN (SELECT id FROM sold)
), e AS (
  SELECT COALESCE(SUM(amount), 0) AS expenses FROM expenses
  WHERE expense_date BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
)
SELECT s.transactions, CAST(s.net_sales AS DECIMAL(24,2)) AS net_sales, CAST(s.discounts AS DECIMAL(24,2)) AS discounts,
       CAST(CASE WHEN s.transactions = 0 THEN 0 ELSE ROUND(CAST(s.net_sales AS DECIMAL(38,12)) / s.transactions, 6) END
            AS DECIMAL(18,6)) AS avg_txn,
       CAST(p.profit AS DECIMAL(24,2)) AS profit, CAST(e.expenses AS DECIMAL(24,2)) AS expenses,
       CAST(p.profit - e.expenses AS DECIMAL(24,2)) AS net_profit
FROM s, p, e
