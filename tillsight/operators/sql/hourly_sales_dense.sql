-- The 24 hours of the business date, zeros for idle hours.
WITH h AS (SELECT CAST(range AS INTEGER) AS hr FROM range(24)),
s AS (
  SELECT hour(created_at) AS hr, COUNT(*) AS cnt, SUM(grand_total) AS sales FROM transactions
  WHERE status = 'completed' AND CAST(created_at AS DATE) = DATE '2025-06-30' GROUP BY 1
)
SELECT h.hr, COALESCE(s.cnt, 0) AS cnt, CAST(COALESCE(s.sales, 0) AS DECIMAL(24,2)) AS sales
FROM h LEFT JOIN s ON s.hr = h.hr
