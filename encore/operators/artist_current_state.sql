-- Current artist state: latest day's values, first and last day, number of days.
with u as (
  select distinct endpoint, request_key, page, date_save, fetched_at, body
  from payloads where status = 200 and json_valid(body) and endpoint = 'artists'
),
el as (
  select u.date_save, u.fetched_at, e->>'id' as id, e->>'name' as name,
         (e->'followers'->>'total')::bigint as followers, (e->>'popularity')::bigint as popularity
  from u, unnest(json_extract(u.body, '$.artists[*]')) as t(e) where json_type(e) = 'OBJECT'
),
d as (
  select id, date_save, max({'f': fetched_at, 'fo': followers, 'p': popularity, 'n': name}) as m from el group by id, date_save
)
select id, arg_max(m.n, date_save) as name, arg_max(m.fo, date_save) as followers, arg_max(m.p, date_save) as popularity,
       min(date_save) as first_seen, max(date_save) as last_seen, count(*)::int as days
from d group by id
