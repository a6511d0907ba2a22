-- Profit and loss for the seven preset ranges ending 2025-06-30 (a Monday).
WITH presets(preset, date_from) AS (
  VALUES ('today', DATE '2025-06-30'), ('week', DATE '2025-06-30'), ('month', DATE '2025-06-01'),
         ('year', DATE '2025-01-01'), ('last_7', DATE '2025-06-23'), ('last_30', DATE '2025-05-31'),
         ('last_90', DATE '2025-04-01')
), heads AS (
  SELECT id, CAST(created_at AS DATE) AS day, grand_total, discount_amount FROM transactions WHERE status = 'completed'
), profit AS (
  SELECT h.day, SUM((i.unit_price - i.buy_price) * i.quantity) AS profit
  FROM heads h JOIN transaction_items i ON i.transaction_id = h.id GROUP BY 1
)
SELECT p.preset, p.date_from, DATE '2025-06-30' AS date_to,
       (SELECT COUNT(*) FROM heads WHERE day BETWEEN p.date_from AND DATE '2025-06-30') AS transactions,
       CAST((SELECT COALESCE(SUM(grand_total), 0) FROM heads WHERE day BETWEEN p.date_from AND DATE '2025-06-30')
            AS DECIMAL(24,2)) AS net_sales,
       CAST((SELECT COALESCE(SUM(discount_amount), 0) FROM heads WHERE day BETWEEN p.date_from AND DATE '2025-06-30')
            AS DECIMAL(24,2)) AS discounts,
       CAST((SELECT CASE WHEN COUNT(*) = 0 THEN 0 ELSE ROUND(CAST(SUM(grand_total) AS DECIMAL(38,12)) / COUNT(*), 6) END
             FROM heads WHERE day BETWEEN p.date_from AND DATE '2025-06-30') AS DECIMAL(18,6)) AS avg_txn,
       CAST((SELECT COALESCE(SUM(profit), 0) FROM profit WHERE day BETWEEN p.date_from AND DATE '2025-06-30')
            AS DECIMAL(24,2)) AS profit,
       CAST((SELECT COALESCE(SUM(amount), 0) FROM expenses WHERE expense_date BETWEEN p.date_from AND DATE '2025-06-30')
            AS DECIMAL(24,2)) AS expenses,
       CAST((SELECT COALESCE(SUM(profit), 0) FROM profit WHERE day BETWEEN p.date_from AND DATE '2025-06-30')
            - (SELECT COALESCE(SUM(amount), 0) FROM expenses WHERE expense_date BETWEEN p.date_from AND DATE '2025-06-30')
            AS DECIMAL(24,2)) AS net_profit
FROM presets p
