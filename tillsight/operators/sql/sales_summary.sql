-- One-row summary of sold headers; the mean is rounded half up to six decimals.
SELECT COUNT(*) AS transactions, CAST(COALESCE(SUM(grand_total), 0) AS DECIMAL(24,2)) AS net_sales,
       CAST(COALESCE(SUM(discount_amount), 0) AS DECIMAL(24,2)) AS discounts,
       CAST(CASE WHEN COUNT(*) = 0 THEN 0
            ELSE ROUND(CAST(SUM(grand_total) AS DECIMAL(38,12)) / COUNT(*), 6) END AS DECIMAL(18,6)) AS avg_txn
FROM transactions
WHERE status = 'completed' AND CAST(created_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
