-- Expenses in range recorded by known staff.
SELECT e.id, e.expense_date, e.category, e.description, e.amount, e.notes, u.username
FROM expenses e JOIN users u ON u.id = e.user_id
WHERE e.expense_date BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
