-- Completed sales per date over the eight dates ending on the business date.
SELECT CAST(created_at AS DATE) AS day, CAST(SUM(grand_total) AS DECIMAL(24,2)) AS sales
FROM transactions
WHERE status = 'completed' AND created_at >= TIMESTAMP '2025-06-23 00:00:00'
  AND CAST(created_at AS DATE) <= DATE '2025-06-30'
GROUP BY 1
