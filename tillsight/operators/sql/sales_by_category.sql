-- Per current product category, over lines of sold headers.
SELECT c.id, c.name AS category, SUM(i.quantity) AS units_sold, CAST(SUM(i.line_total) AS DECIMAL(24,2)) AS gross_sales,
       CAST(SUM((i.unit_price - i.buy_price) * i.quantity) AS DECIMAL(24,2)) AS gross_profit
FROM transaction_items i
JOIN products p ON p.id = i.product_id
JOIN categories c ON c.id = p.category_id
WHERE i.transaction_id IN (SELECT id FROM transactions WHERE status = 'completed'
                           AND CAST(created_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-06-30')
GROUP BY c.id, c.name
