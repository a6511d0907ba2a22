-- One audit row per movement whose recorded quantity changed.
SELECT m.id AS movement_id, 'STOCK_CHANGE' AS action, 'products' AS table_name, m.product_id AS record_id,
       CAST(NULL AS BIGINT) AS user_id,
       'Stock: ' || m.qty_before || ' → ' || m.qty_after || ' | Product: ' || p.name AS details, m.created_at
FROM stock_movements m LEFT JOIN products p ON p.id = m.product_id
WHERE m.qty_before <> m.qty_after
