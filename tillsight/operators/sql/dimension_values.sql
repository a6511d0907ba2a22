-- Option lists for the report and checkout forms.
SELECT 'category' AS kind, id, name AS label, CAST(NULL AS DECIMAL(12,2)) AS balance,
       CAST(NULL AS DECIMAL(12,2)) AS credit_limit FROM categories
UNION ALL SELECT 'user', id, username, NULL, NULL FROM users WHERE is_active
UNION ALL SELECT 'customer', id, name, balance, credit_limit FROM customers WHERE is_active
