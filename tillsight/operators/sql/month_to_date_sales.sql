-- Net sales from the first of the month through the business date.
SELECT DATE '2025-06-30' AS as_of, CAST(COALESCE(SUM(grand_total), 0) AS DECIMAL(24,2)) AS net_sales
FROM transactions
WHERE status = 'completed' AND CAST(created_at AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
