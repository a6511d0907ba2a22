-- Every receipt with its ordered lines.
WITH l AS (
  SELECT transaction_id,
         list({'id': id, 'product_id': product_id, 'product_name': product_name, 'unit_price': unit_price,
               'quantity': quantity, 'discount_pct': discount_pct, 'line_total': line_total} ORDER BY id) AS items
  FROM transaction_items GROUP BY 1
)
SELECT t.id, t.reference_no, t.status, t.payment_method, t.subtotal, t.discount_amount, t.grand_total,
       t.amount_tendered, t.change_due, t.created_at, u.username AS cashier, c.name AS customer_name,
       COALESCE(l.items, []) AS items
FROM transactions t LEFT JOIN users u ON u.id = t.user_id LEFT JOIN customers c ON c.id = t.customer_id
LEFT JOIN l ON l.transaction_id = t.id
