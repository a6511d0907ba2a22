-- Per day, the ten best-selling (product id, frozen name) groups.
WITH g AS (
  SELECT CAST(t.created_at AS DATE) AS day, i.product_id, i.product_name, SUM(i.quantity) AS qty,
         SUM(i.line_total) AS sales
  FROM transaction_items i JOIN transactions t ON t.id = i.transaction_id
  WHERE t.status = 'completed' GROUP BY 1, 2, 3
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY sales DESC, product_id, product_name) AS rank FROM g
)
SELECT day, CAST(rank AS INTEGER) AS rank, product_id, product_name, qty, CAST(sales AS DECIMAL(24,2)) AS sales
FROM r WHERE rank <= 10
