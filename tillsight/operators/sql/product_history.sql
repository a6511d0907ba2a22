with lines as (
  select l.*, h.created_at, h.status,
    lag(struct_pack(n := product_name, u := unit_price, b := buy_price)) over w
      is distinct from struct_pack(n := product_name, u := unit_price, b := buy_price) as is_new
  from transaction_items l join transactions h on h.id = l.transaction_id
  window w as (partition by product_id order by h.created_at, l.id)
), numbered as (
  select *, sum(is_new::int) over (partition by product_id order by created_at, id) as version from lines
)
select product_id, version::int as version, any_value(product_name) as product_name, any_value(unit_price) as unit_price,
  any_value(buy_price) as buy_price, min(created_at) as first_seen, max(created_at) as last_seen,
  coalesce(sum(quantity) filter (status = 'completed'), 0)::bigint as units
from numbered group by product_id, version
