-- Each customer's fifty latest ledger rows with the recording staff member.
SELECT l.customer_id, CAST(l.position AS INTEGER) AS position, l.id, l.type, l.amount, l.balance_after, l.notes,
       u.username, l.created_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY created_at DESC, id DESC) AS position
      FROM credit_ledger) l
LEFT JOIN users u ON u.id = l.user_id
WHERE l.position <= 50
