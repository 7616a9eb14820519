-- Daily artist followers and popularity with the change since the previous reported day.
with u as (
  select distinct endpoint, request_key, page, status, date_save, fetched_at, body
  from payloads where status = 200 and json_valid(body) and endpoint = 'artists'
),
el as (
  select u.date_save, u.fetched_at, e->>'id' as id, e->>'name' as name,
         (e->'followers'->>'total')::bigint as followers, (e->>'popularity')::bigint as popularity
  from u, unnest(json_extract(u.body, '$.artists[*]')) as t(e)
  where json_type(e) = 'OBJECT'
),
daily as (
  select id, date_save,
         max({'f': fetched_at, 'fo': followers, 'p': popularity, 'n': name}) as m
  from el group by id, date_save
)
select id, date_save, m.n as name, m.fo as followers, m.p as popularity,
       m.fo - lag(m.fo) over (partition by id order by date_save) as followers_change
from daily
