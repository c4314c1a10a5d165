-- Completed fiat volume per month, currency and flow.
with r as (
  select id_user, kind, transaction_type, fetched_at, unnest(from_json(body, '{"data":["JSON"]}').data) as r
  from fiat_pages where coalesce(case when json_valid(body) then json_type(body) end = 'OBJECT', false)
),
c as (
  select distinct on (id_user, kind, r->>'orderNo')
    case when kind = 'transfer' then (case when transaction_type = 0 then 'D' else 'W' end)
         else (case when transaction_type = 0 then 'B' else 'S' end) end as flow,
    r->>'fiatCurrency' as fiat_currency,
    cast(date_trunc('month', make_timestamp(cast(r->>'createTime' as bigint) * 1000)) as date) as month,
    cast(case when kind = 'transfer' then r->>'indicatedAmount' else r->>'sourceAmount' end as decimal(38,12)) as amount
  from r
  where r->>'status' = 'Completed'
    and regexp_full_match(case when kind = 'transfer' then r->>'indicatedAmount' else r->>'sourceAmount' end, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
select month, fiat_currency, flow, count(*) as n_orders, sum(amount)::double as amount from c group by 1, 2, 3
