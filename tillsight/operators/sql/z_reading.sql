-- End-of-day register reading for every day with headers.
SELECT CAST(created_at AS DATE) AS day,
       COUNT(*) FILTER (WHERE status = 'completed') AS total_transactions,
       COUNT(*) FILTER (WHERE status = 'void') AS void_transactions,
       CAST(COALESCE(SUM(subtotal) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(24,2)) AS gross_sales,
       CAST(COALESCE(SUM(discount_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(24,2)) AS total_discounts,
       CAST(COALESCE(SUM(grand_total) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(24,2)) AS net_sales,
       CAST(COALESCE(SUM(grand_total) FILTER (WHERE status = 'completed' AND payment_method = 'cash'), 0) AS DECIMAL(24,2)) AS cash_sales,
       CAST(COALESCE(SUM(grand_total) FILTER (WHERE status = 'completed' AND payment_method = 'gcash'), 0) AS DECIMAL(24,2)) AS gcash_sales,
       CAST(COALESCE(SUM(grand_total) FILTER (WHERE status = 'completed' AND payment_method = 'maya'), 0) AS DECIMAL(24,2)) AS maya_sales,
       CAST(COALESCE(SUM(grand_total) FILTER (WHERE status = 'completed' AND payment_method = 'card'), 0) AS DECIMAL(24,2)) AS card_sales,
       CAST(COALESCE(SUM(grand_total) FILTER (WHERE status = 'completed' AND payment_method = 'utang'), 0) AS DECIMAL(24,2)) AS utang_sales,
       CAST(COALESCE(ROUND(CAST(SUM(grand_total) FILTER (WHERE status = 'completed') AS DECIMAL(38,12))
             / NULLIF(COUNT(*) FILTER (WHERE status = 'completed'), 0), 6), 0) AS DECIMAL(18,6)) AS avg_transaction,
       COUNT(DISTINCT user_id) AS cashier_count
FROM transactions GROUP BY 1
