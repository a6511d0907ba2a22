-- Per payment method, from sold headers alone.
SELECT payment_method, COUNT(*) AS transactions, CAST(SUM(grand_total) AS DECIMAL(24,2)) AS total_amount
FROM transactions
WHERE status = 'completed' AND CAST(created_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
GROUP BY payment_method
