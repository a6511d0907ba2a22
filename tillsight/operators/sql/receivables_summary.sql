-- Credit owed by active customers.
SELECT CAST(COALESCE(SUM(balance), 0) AS DECIMAL(24,2)) AS total_balance, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE balance > 0) AS in_debt
FROM customers WHERE is_active
