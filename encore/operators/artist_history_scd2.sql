-- Type-2 history of artist name and popularity.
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
),
f as (
  select id, date_save, m.n as name, m.p as popularity,
         lag(m.n) over w as pn, lag(m.p) over w as pp, lag(date_save) over w as pd
  from d window w as (partition by id order by date_save)
),
s as (
  select * from f where pd is null or pn is distinct from name or pp is distinct from popularity
)
select id, name, popularity, date_save as valid_from,
       lead(date_save) over (partition by id order by date_save) as valid_to,
       lead(date_save) over (partition by id order by date_save) is null as is_current
from s
