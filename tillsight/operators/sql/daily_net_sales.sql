-- Net sales per sale date from headers alone.
SELECT CAST(created_at AS DATE) AS period, CAST(SUM(grand_total) AS DECIMAL(24,2)) AS net_sales
FROM transactions
WHERE status = 'completed' AND CAST(created_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
GROUP BY 1
