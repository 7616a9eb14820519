-- Followers and popularity per artist and day, from the latest-landed response of the day.
with u as (
  select date_save, fetched_at, body from payloads where status = 200 and json_valid(body) and endpoint = 'artists'
),
el as (
  select u.date_save, e->>'id' as id,
         {'at': fetched_at, 'f': (e->'followers'->>'total')::bigint, 'p': (e->>'popularity')::bigint} as m
  from u, unnest(json_extract(u.body, '$.artists[*]')) as t(e) where json_type(e) = 'OBJECT'
),
d as (select id, date_save, max(m) as m from el group by all)
select id, date_save, m.f as followers, m.p as popularity from d
