WITH basket AS (
  SELECT DISTINCT i.transaction_id AS t, i.product_id AS p
  FROM transaction_items i JOIN transactions h ON h.id = i.transaction_id WHERE h.status = 'completed'
), n AS (SELECT count(DISTINCT t) AS total FROM basket), per AS (SELECT p, count(*) AS n FROM basket GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS baskets, count(*) / any_value(n.total) AS share,
       (count(*) / any_value(n.total)) / ((any_value(x.n) / any_value(n.total)) * (any_value(y.n) / any_value(n.total))) AS lift
FROM basket a JOIN basket b ON a.t = b.t AND a.p < b.p JOIN per x ON x.p = a.p JOIN per y ON y.p = b.p CROSS JOIN n
GROUP BY a.p, b.p HAVING 1000 * count(*) >= any_value(n.total)
