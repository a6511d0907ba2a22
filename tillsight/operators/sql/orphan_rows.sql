-- Rows whose non-null foreign key names no existing row.
SELECT DISTINCT * FROM (
  SELECT 'products' AS table_name, id AS row_id, 'category_id' AS column_name, category_id AS missing_id FROM products
    WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL)
  UNION ALL SELECT 'transactions', id, 'user_id', user_id FROM transactions
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'transactions', id, 'customer_id', customer_id FROM transactions
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
  UNION ALL SELECT 'transaction_items', id, 'transaction_id', transaction_id FROM transaction_items
    WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT id FROM transactions WHERE id IS NOT NULL)
  UNION ALL SELECT 'transaction_items', id, 'product_id', product_id FROM transaction_items
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
  UNION ALL SELECT 'credit_ledger', id, 'customer_id', customer_id FROM credit_ledger
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
  UNION ALL SELECT 'stock_movements', id, 'product_id', product_id FROM stock_movements
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
)
