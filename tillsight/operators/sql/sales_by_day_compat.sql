-- Daily sales as the store computes them: header totals repeat once per line.
SELECT CAST(t.created_at AS DATE) AS period, COUNT(DISTINCT t.id) AS transactions, SUM(i.quantity) AS units_sold,
       CAST(SUM(i.line_total) AS DECIMAL(24,2)) AS gross_sales,
       CAST(SUM((i.unit_price - i.buy_price) * i.quantity) AS DECIMAL(24,2)) AS gross_profit,
       CAST(SUM(t.discount_amount) AS DECIMAL(24,2)) AS discounts, CAST(SUM(t.grand_total) AS DECIMAL(24,2)) AS net_sales
FROM transactions t JOIN transaction_items i ON i.transaction_id = t.id
WHERE t.status = 'completed' AND CAST(t.created_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
GROUP BY 1
