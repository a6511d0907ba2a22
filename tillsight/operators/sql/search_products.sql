-- The active catalogue of existing categories, by name then id, first 500.
SELECT p.id, p.name, p.barcode, p.category_id, c.name AS category, c.color AS cat_color, p.sell_price, p.stock_qty,
       p.low_stock, p.expiry_date
FROM products p JOIN categories c ON c.id = p.category_id
WHERE p.is_active ORDER BY p.name, p.id LIMIT 500
