-- Profit over every line of the sold headers.
SELECT CAST(COALESCE(SUM((unit_price - buy_price) * quantity), 0) AS DECIMAL(24,2)) AS profit
FROM transaction_items
WHERE transaction_id IN (SELECT id FROM transactions WHERE status = 'completed'
                         AND CAST(created_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-06-30')
