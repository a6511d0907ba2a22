-- Pending headers and how many lines go with them.
SELECT t.id, COUNT(i.id) AS lines_deleted
FROM transactions t LEFT JOIN transaction_items i ON i.transaction_id = t.id
WHERE t.status = 'pending' GROUP BY t.id
