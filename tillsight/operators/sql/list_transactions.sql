-- The hundred newest headers of known cashiers in range, with line counts.
WITH h AS (
  SELECT t.*, u.username AS cashier, u.full_name FROM transactions t JOIN users u ON u.id = t.user_id
  WHERE CAST(t.created_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
  ORDER BY t.created_at DESC, t.id DESC LIMIT 100
)
SELECT h.id, h.reference_no, h.status, h.payment_method, h.grand_total, h.created_at, h.cashier, h.full_name,
       c.name AS customer_name, COUNT(i.id) AS item_count, SUM(i.quantity) AS total_qty
FROM h LEFT JOIN customers c ON c.id = h.customer_id LEFT JOIN transaction_items i ON i.transaction_id = h.id
GROUP BY ALL
