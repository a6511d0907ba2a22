with daily_receivables as (
WITH l AS (SELECT x.* FROM credit_ledger x JOIN customers c ON c.id = x.customer_id WHERE c.is_active),
ch AS (
  SELECT customer_id AS c, created_at::DATE AS day, CASE WHEN type = 'charge' THEN amount ELSE 0 END AS charged,
         CASE WHEN type = 'payment' THEN amount ELSE 0 END AS paid, 0 AS voided FROM l
  UNION ALL
  SELECT v.customer_id, h.updated_at::DATE, 0, 0, h.grand_total
  FROM (SELECT DISTINCT customer_id, transaction_id FROM l WHERE type = 'charge') v JOIN transactions h ON h.id = v.transaction_id
  WHERE h.status = 'void' AND h.payment_method = 'utang'
), days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM ch),
balance AS (
  SELECT d.day, ch.c, sum(ch.charged - ch.paid - ch.voided) AS b FROM days d JOIN ch ON ch.day <= d.day GROUP BY d.day, ch.c
), ends AS (SELECT day, sum(b) AS receivables, count(*) FILTER (WHERE b > 0) AS in_debt FROM balance GROUP BY day),
moved AS (SELECT day, sum(charged) AS charged, sum(paid) AS paid, sum(voided) AS voided FROM ch GROUP BY day)
SELECT e.day, coalesce(m.charged, 0) AS charged, coalesce(m.paid, 0) AS paid, coalesce(m.voided, 0) AS voided, e.receivables, e.in_debt
FROM ends e LEFT JOIN moved m ON m.day = e.day
), months as (
  select unnest(generate_series(date_trunc('month', min(created_at)), date_trunc('month', max(created_at)), interval 1 month)) as m from stock_movements
), ends as (select last_day(m::date) as month_end from months where m is not null), lines as (
  select l.product_id, l.id, l.buy_price, h.created_at from transaction_items l join transactions h on h.id = l.transaction_id
), costs as (
  select e.month_end, l.product_id, max(struct_pack(a := l.created_at, i := l.id, c := l.buy_price)).c as cost
  from ends e join lines l on l.created_at::date <= e.month_end group by all
), later as (
  select e.month_end, s.product_id, sum(qty_change) as moved from ends e join stock_movements s on s.created_at::date > e.month_end group by all
), stock as (
  select e.month_end, sum(p.stock_qty - coalesce(l.moved, 0)) as units,
    sum((p.stock_qty - coalesce(l.moved, 0)) * coalesce(c.cost, p.buy_price, 0)) as stock_value
  from ends e cross join products p left join later l on l.month_end = e.month_end and l.product_id = p.id
  left join costs c on c.month_end = e.month_end and c.product_id = p.id group by e.month_end
), position as (
  select month_end, units::bigint as units, stock_value::decimal(24,2) as stock_value,
    coalesce((select max(struct_pack(d := day, r := receivables)).r from daily_receivables where day <= month_end), 0)::decimal(24,2) as receivables,
    coalesce((select max(struct_pack(i := id, b := balance)).b from cash_fund where fund_date <= month_end), 0)::decimal(24,2) as cash
  from stock
)
select *, (stock_value + receivables + cash)::decimal(24,2) as total from position
