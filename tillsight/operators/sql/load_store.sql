-- Rows read per table.
SELECT 'categories' AS table_name, COUNT(*) AS rows FROM categories
UNION ALL SELECT 'users', COUNT(*) FROM users
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'customers', COUNT(*) FROM customers
UNION ALL SELECT 'transactions', COUNT(*) FROM transactions
UNION ALL SELECT 'transaction_items', COUNT(*) FROM transaction_items
UNION ALL SELECT 'stock_movements', COUNT(*) FROM stock_movements
UNION ALL SELECT 'credit_ledger', COUNT(*) FROM credit_ledger
UNION ALL SELECT 'expenses', COUNT(*) FROM expenses
UNION ALL SELECT 'cash_fund', COUNT(*) FROM cash_fund
UNION ALL SELECT 'form_posts', COUNT(*) FROM form_posts
