-- Products whose stock differs from the quantity their latest movement recorded.
WITH last AS (
  SELECT product_id, arg_max(qty_after, (created_at, id)) AS last_qty, SUM(qty_change) AS movement_net,
         COUNT(*) AS movements
  FROM stock_movements GROUP BY 1
)
SELECT l.product_id, p.stock_qty, l.last_qty, l.movement_net, l.movements
FROM last l JOIN products p ON p.id = l.product_id WHERE p.stock_qty <> l.last_qty
