-- Pending headers posted: units, movements and credit charge.
SELECT t.id, COALESCE(SUM(i.quantity), 0) AS units, COUNT(i.id) AS movements,
       CAST(CASE WHEN t.payment_method = 'utang' AND t.customer_id IN (SELECT id FROM customers) THEN t.grand_total
            ELSE 0 END AS DECIMAL(14,2)) AS credit_charge
FROM transactions t LEFT JOIN transaction_items i ON i.transaction_id = t.id
WHERE t.status = 'pending' GROUP BY t.id, t.payment_method, t.customer_id, t.grand_total
