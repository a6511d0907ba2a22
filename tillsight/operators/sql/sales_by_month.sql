-- Monthly sales, each sold header counted once.
WITH sold AS (
  SELECT id, strftime(created_at, '%Y-%m') AS period, grand_total FROM transactions
  WHERE status = 'completed' AND CAST(created_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
), per_header AS (
  SELECT transaction_id, SUM(quantity) AS units, SUM((unit_price - buy_price) * quantity) AS profit
  FROM transaction_items GROUP BY transaction_id
)
SELECT period, COUNT(*) AS transactions, SUM(units) AS units_sold, CAST(SUM(grand_total) AS DECIMAL(24,2)) AS net_sales,
       CAST(SUM(profit) AS DECIMAL(24,2)) AS gross_profit
FROM sold JOIN per_header ON per_header.transaction_id = sold.id
GROUP BY 1
