-- Per staff member, from sold headers alone.
SELECT u.id, u.username AS cashier, u.full_name, COUNT(*) AS transactions,
       CAST(SUM(t.grand_total) AS DECIMAL(24,2)) AS net_sales
FROM transactions t JOIN users u ON u.id = t.user_id
WHERE t.status = 'completed' AND CAST(t.created_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
GROUP BY u.id, u.username, u.full_name
