with pairs as (
  select transaction_id as id, product_id, quantity as units, 0 as taken, 0 as returned from transaction_items
  union all
  select h.id, m.product_id, 0, case when m.type = 'sale' then -qty_change else 0 end, case when m.type = 'void' then qty_change else 0 end
  from stock_movements m join transactions h on h.reference_no = m.reference where m.type in ('sale', 'void')
), goods as (
  select id, product_id, sum(units) as units, sum(taken) as taken, sum(returned) as returned from pairs group by all
), checked as (
  select h.id, h.status, coalesce(sum(units), 0)::bigint as units, coalesce(sum(taken), 0)::bigint as taken,
    coalesce(sum(returned), 0)::bigint as returned,
    case when h.status <> 'pending' and h.payment_method = 'utang' and h.customer_id is not null then h.grand_total else 0 end as owed,
    coalesce((select sum(amount) from credit_ledger c where c.type = 'charge' and c.transaction_id = h.id), 0) as charged,
    exists (select 1 from credit_ledger c where c.type = 'charge' and c.transaction_id = h.id and c.customer_id is distinct from h.customer_id) as stranger,
    coalesce(bool_or(taken <> case when h.status = 'pending' then 0 else units end), false) as sale,
    coalesce(bool_or(returned <> case when h.status = 'void' then units else 0 end), false) as void
  from transactions h left join goods g on g.id = h.id
  group by h.id, h.status, h.payment_method, h.customer_id, h.grand_total
)
select id, status, units, taken, returned, owed, charged,
  list_filter([case when stranger or owed <> charged then 'credit' end, case when sale then 'sale' end, case when void then 'void' end], lambda x: x is not null) as issues
from checked where stranger or owed <> charged or sale or void
