-- Each customer's credit history replayed into a closing balance.
WITH ids AS (SELECT id AS customer_id FROM customers UNION SELECT customer_id FROM credit_ledger),
sums AS (
  SELECT customer_id, SUM(amount) FILTER (WHERE type = 'charge') AS charges,
         SUM(amount) FILTER (WHERE type = 'payment') AS payments
  FROM credit_ledger GROUP BY 1
), voided AS (
  SELECT c.customer_id, SUM(t.grand_total) AS voided_credit
  FROM (SELECT DISTINCT customer_id, transaction_id FROM credit_ledger
        WHERE type = 'charge' AND transaction_id IS NOT NULL) c
  JOIN transactions t ON t.id = c.transaction_id AND t.status = 'void' AND t.payment_method = 'utang'
  GROUP BY 1
)
SELECT i.customer_id, CAST(COALESCE(s.charges, 0) AS DECIMAL(24,2)) AS charges,
       CAST(COALESCE(s.payments, 0) AS DECIMAL(24,2)) AS payments,
       CAST(COALESCE(v.voided_credit, 0) AS DECIMAL(24,2)) AS voided_credit,
       CAST(COALESCE(s.charges, 0) - COALESCE(s.payments, 0) - COALESCE(v.voided_credit, 0) AS DECIMAL(24,2)) AS closing,
       c.balance AS stored_balance
FROM ids i LEFT JOIN sums s USING (customer_id) LEFT JOIN voided v USING (customer_id)
LEFT JOIN customers c ON c.id = i.customer_id
