with moves as (
  select *, first_value(qty_before) over w + sum(qty_change) over w as after_it, lead(created_at) over w as next_at
  from stock_movements where created_at < timestamp '2025-07-01'
  window w as (partition by product_id order by created_at, id)
), marked as (
  select *, after_it <= 0 as is_out, coalesce(lag(after_it) over (partition by product_id order by created_at, id), 1) > 0 as was_in from moves
), gaps as (
  select id, product_id, created_at as began,
    (select min(struct_pack(c := n.created_at, i := n.id)).c from marked n
     where n.product_id = m.product_id and not n.is_out and (n.created_at, n.id) > (m.created_at, m.id)) as ended
  from marked m where is_out and was_in
), paced as (
  select g.*, date_diff('microsecond', began, coalesce(ended, timestamp '2025-07-01')) / 86400e6 as days,
    coalesce((select -sum(qty_change) from stock_movements s where s.type = 'sale' and s.product_id = g.product_id
      and s.created_at between g.began - interval 28 days and g.began), 0) / 28.0::double as daily_units
  from gaps g
)
select id as movement_id, product_id, began, ended, days, daily_units, days * daily_units as lost_units from paced
