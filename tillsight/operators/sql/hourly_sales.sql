-- Completed sales per day and hour.
SELECT CAST(created_at AS DATE) AS day, CAST(hour(created_at) AS INTEGER) AS hr, COUNT(*) AS cnt,
       CAST(SUM(grand_total) AS DECIMAL(24,2)) AS sales
FROM transactions WHERE status = 'completed' GROUP BY 1, 2
