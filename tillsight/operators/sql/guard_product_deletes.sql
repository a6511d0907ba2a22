-- Inactive products and what blocks deleting them.
WITH l AS (
  SELECT i.product_id, COUNT(*) AS lines, MAX(CASE WHEN t.status = 'completed' THEN 1 ELSE 0 END) AS done
  FROM transaction_items i LEFT JOIN transactions t ON t.id = i.transaction_id GROUP BY 1
), m AS (SELECT product_id, COUNT(*) AS movements FROM stock_movements GROUP BY 1)
SELECT p.id AS product_id,
       CASE WHEN l.done = 1 THEN 'blocked_completed' WHEN l.lines > 0 THEN 'blocked_line' ELSE 'deletable' END AS verdict,
       COALESCE(l.lines, 0) AS lines, COALESCE(m.movements, 0) AS movements
FROM products p LEFT JOIN l ON l.product_id = p.id LEFT JOIN m ON m.product_id = p.id
WHERE NOT p.is_active
