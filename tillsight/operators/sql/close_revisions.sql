with lines as (
  select h.created_at::date as day, greatest(coalesce(a.arrived_at::date, h.created_at::date), h.created_at::date) as entered,
    case when h.status = 'void' then h.updated_at::date end as gone,
    l.quantity as units, l.line_total as sales, (l.unit_price - l.buy_price) * l.quantity as profit
  from transaction_items l join transactions h on h.id = l.transaction_id left join item_arrivals a on a.id = l.id
  where h.status in ('completed', 'void')
), dates as (
  select day, day as known_on from lines union select day, entered from lines union select day, gone from lines where gone > day
), known as (
  select d.day, d.known_on, coalesce(sum(units) filter (here), 0) as units, coalesce(sum(sales) filter (here), 0) as sales,
    coalesce(sum(profit) filter (here), 0) as profit
  from dates d join (select * from lines) l on l.day = d.day
  cross join lateral (select l.entered <= d.known_on and (l.gone is null or l.gone > d.known_on) as here)
  group by d.day, d.known_on
)
select day, known_on, units::bigint as units, sales::decimal(24,2) as sales, profit::decimal(24,2) as profit from known
qualify known_on = day or (units, sales, profit) is distinct from lag((units, sales, profit)) over (partition by day order by known_on)
