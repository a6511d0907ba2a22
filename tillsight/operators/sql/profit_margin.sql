-- Daily margin: profit / net sales * 100, half up to one decimal.
WITH heads AS (
  SELECT CAST(created_at AS DATE) AS day, SUM(grand_total) AS net_sales FROM transactions
  WHERE status = 'completed' GROUP BY 1
), profits AS (
  SELECT CAST(t.created_at AS DATE) AS day, SUM((i.unit_price - i.buy_price) * i.quantity) AS profit
  FROM transactions t JOIN transaction_items i ON i.transaction_id = t.id
  WHERE t.status = 'completed' GROUP BY 1
)
SELECT h.day, CAST(h.net_sales AS DECIMAL(24,2)) AS net_sales, CAST(COALESCE(p.profit, 0) AS DECIMAL(24,2)) AS profit,
       CAST(CASE WHEN h.net_sales > 0
            THEN ROUND(CAST(COALESCE(p.profit, 0) AS DECIMAL(38,10)) * 100 / h.net_sales, 1) END AS DECIMAL(10,1)) AS margin
FROM heads h LEFT JOIN profits p ON p.day = h.day
