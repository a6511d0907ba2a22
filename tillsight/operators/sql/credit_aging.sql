WITH r AS (
  SELECT l.customer_id AS c, l.id, l.created_at, l.type,
         CASE WHEN l.type = 'charge' AND h.status = 'void' AND h.updated_at::DATE <= DATE '2025-06-30' THEN 0 ELSE l.amount END AS amount
  FROM credit_ledger l LEFT JOIN transactions h ON h.id = l.transaction_id
  WHERE l.created_at::DATE <= DATE '2025-06-30' AND l.amount > 0
), p AS (
  SELECT c, sum(CASE WHEN type = 'payment' THEN amount ELSE 0 END) AS paid, sum(CASE WHEN type = 'charge' THEN amount ELSE 0 END) AS charged
  FROM r GROUP BY c
), d AS (
  SELECT r.c, r.created_at::DATE AS day, DATE '2025-06-30' - r.created_at::DATE AS age,
         greatest(0, least(r.amount, sum(r.amount) OVER (PARTITION BY r.c ORDER BY r.created_at, r.id) - p.paid)) AS due
  FROM r JOIN p ON p.c = r.c WHERE r.type = 'charge'
)
SELECT p.c AS customer_id,
       coalesce(sum(due) FILTER (WHERE age <= 30), 0) AS due_30, coalesce(sum(due) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS due_60,
       coalesce(sum(due) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS due_90, coalesce(sum(due) FILTER (WHERE age > 90), 0) AS due_older,
       greatest(0, any_value(p.paid) - any_value(p.charged)) AS overpaid, min(day) FILTER (WHERE due > 0) AS oldest_due
FROM p LEFT JOIN d ON d.c = p.c GROUP BY p.c
