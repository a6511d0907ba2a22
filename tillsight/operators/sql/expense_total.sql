-- Expenses dated in the range.
SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(24,2)) AS expenses
FROM expenses WHERE expense_date BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
