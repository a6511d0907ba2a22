-- Running stock per product rebuilt from the first recorded quantity.
WITH m AS (
  SELECT *, first_value(qty_before) OVER (PARTITION BY product_id ORDER BY created_at, id) AS opening,
         COALESCE(SUM(qty_change) OVER (PARTITION BY product_id ORDER BY created_at, id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM stock_movements
)
SELECT id, product_id, qty_change, opening + earlier AS computed_before, opening + earlier + qty_change AS computed_after,
       qty_before = opening + earlier AND qty_after = opening + earlier + qty_change AS matches
FROM m
