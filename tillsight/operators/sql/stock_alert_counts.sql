-- Active products at or below threshold, and expiring within seven days of the business date.
SELECT COUNT(*) FILTER (WHERE stock_qty <= low_stock) AS low_stock,
       COUNT(*) FILTER (WHERE expiry_date IS NOT NULL AND expiry_date <= DATE '2025-07-07') AS near_expiry,
       COUNT(*) FILTER (WHERE stock_qty <= low_stock)
         + COUNT(*) FILTER (WHERE expiry_date IS NOT NULL AND expiry_date <= DATE '2025-07-07') AS total_alerts
FROM products WHERE is_active
