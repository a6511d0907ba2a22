WITH l AS (SELECT x.* FROM credit_ledger x JOIN customers c ON c.id = x.customer_id WHERE c.is_active),
ch AS (
  SELECT customer_id AS c, created_at::DATE AS day, CASE WHEN type = 'charge' THEN amount ELSE 0 END AS charged,
         CASE WHEN type = 'payment' THEN amount ELSE 0 END AS paid, 0 AS voided FROM l
  UNION ALL
  SELECT v.customer_id, h.updated_at::DATE, 0, 0, h.grand_total
  FROM (SELECT DISTINCT customer_id, transaction_id FROM l WHERE type = 'charge') v JOIN transactions h ON h.id = v.transaction_id
  WHERE h.status = 'void' AND h.payment_method = 'utang'
), days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM ch),
balance AS (
  SELECT d.day, ch.c, sum(ch.charged - ch.paid - ch.voided) AS b FROM days d JOIN ch ON ch.day <= d.day GROUP BY d.day, ch.c
), ends AS (SELECT day, sum(b) AS receivables, count(*) FILTER (WHERE b > 0) AS in_debt FROM balance GROUP BY day),
moved AS (SELECT day, sum(charged) AS charged, sum(paid) AS paid, sum(voided) AS voided FROM ch GROUP BY day)
SELECT e.day, coalesce(m.charged, 0) AS charged, coalesce(m.paid, 0) AS paid, coalesce(m.voided, 0) AS voided, e.receivables, e.in_debt
FROM ends e LEFT JOIN moved m ON m.day = e.day
