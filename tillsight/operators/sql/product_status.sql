-- Stock status and seven-day expiry flag of every product.
SELECT id, CASE WHEN stock_qty = 0 THEN 'out' WHEN stock_qty <= low_stock THEN 'low' ELSE 'ok' END AS status,
       COALESCE(expiry_date <= DATE '2025-07-07', false) AS expiring
FROM products
