-- Daily sales, each sold header counted once (default range, no filters).
WITH sold AS (
  SELECT id, CAST(created_at AS DATE) AS day, discount_amount, grand_total
  FROM transactions
  WHERE status = 'completed' AND CAST(created_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
), per_header AS (
  SELECT transaction_id, SUM(quantity) AS units, SUM(line_total) AS gross,
         SUM((unit_price - buy_price) * quantity) AS profit
  FROM transaction_items GROUP BY transaction_id
)
SELECT day AS period, COUNT(*) AS transactions, SUM(units) AS units_sold,
       CAST(SUM(gross) AS DECIMAL(24,2)) AS gross_sales, CAST(SUM(profit) AS DECIMAL(24,2)) AS gross_profit,
       CAST(SUM(discount_amount) AS DECIMAL(24,2)) AS discounts, CAST(SUM(grand_total) AS DECIMAL(24,2)) AS net_sales
FROM sold JOIN per_header ON per_header.transaction_id = sold.id
GROUP BY day
