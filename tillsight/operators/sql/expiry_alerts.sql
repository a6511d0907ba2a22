-- The eight active products expiring soonest within fourteen days.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY expiry_date, id) AS INTEGER) AS rank, id, name, stock_qty, expiry_date,
       CAST(expiry_date - DATE '2025-06-30' AS INTEGER) AS days_left,
       CASE WHEN expiry_date - DATE '2025-06-30' <= 3 THEN 'danger' ELSE 'warning' END AS severity
FROM products
WHERE is_active AND expiry_date IS NOT NULL AND expiry_date <= DATE '2025-07-14'
ORDER BY expiry_date, id LIMIT 8
