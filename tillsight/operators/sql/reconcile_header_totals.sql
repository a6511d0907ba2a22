-- Headers whose stored totals disagree with their lines or the header arithmetic.
WITH s AS (SELECT transaction_id, SUM(line_total) AS line_sum FROM transaction_items GROUP BY 1),
h AS (
  SELECT t.id, t.subtotal, COALESCE(s.line_sum, 0) AS line_sum, t.grand_total,
         GREATEST(0, t.subtotal - t.discount_amount) AS expected_grand,
         list_filter([
           CASE WHEN t.change_due <> GREATEST(0, t.amount_tendered - t.grand_total) THEN 'change_due' END,
           CASE WHEN t.grand_total <> GREATEST(0, t.subtotal - t.discount_amount) THEN 'grand_total' END,
           CASE WHEN t.subtotal <> COALESCE(s.line_sum, 0) THEN 'subtotal' END,
           CASE WHEN t.tax_amount <> 0 THEN 'tax' END], lambda x: x IS NOT NULL) AS issues
  FROM transactions t LEFT JOIN s ON s.transaction_id = t.id
)
SELECT id, subtotal, CAST(line_sum AS DECIMAL(24,2)) AS line_sum, grand_total,
       CAST(expected_grand AS DECIMAL(14,2)) AS expected_grand, issues
FROM h WHERE len(issues) > 0
