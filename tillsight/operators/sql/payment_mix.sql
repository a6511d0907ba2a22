-- Per day and payment method, with the share of the day's total.
WITH m AS (
  SELECT CAST(created_at AS DATE) AS day, payment_method, COUNT(*) AS cnt, SUM(grand_total) AS total
  FROM transactions WHERE status = 'completed' GROUP BY 1, 2
)
SELECT day, payment_method, cnt, CAST(total AS DECIMAL(24,2)) AS total,
       CAST(ROUND(CAST(total AS DECIMAL(38,12)) * 100
             / CASE WHEN SUM(total) OVER (PARTITION BY day) = 0 THEN 1 ELSE SUM(total) OVER (PARTITION BY day) END,
             1) AS DECIMAL(5,1)) AS share
FROM m
