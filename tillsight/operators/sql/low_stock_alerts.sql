-- The eight active products lowest in stock among those at or below threshold.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY p.stock_qty, p.id) AS INTEGER) AS rank, p.id, p.name, p.stock_qty, p.low_stock,
       c.name AS category, CASE WHEN p.stock_qty = 0 THEN 'danger' ELSE 'warning' END AS severity
FROM products p JOIN categories c ON c.id = p.category_id
WHERE p.is_active AND p.stock_qty <= p.low_stock
ORDER BY p.stock_qty, p.id LIMIT 8
