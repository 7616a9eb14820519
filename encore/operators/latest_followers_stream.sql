-- Each artist's values from its latest day (ties: latest landing).
with u as (
  select distinct endpoint, request_key, page, date_save, fetched_at, body
  from payloads where status = 200 and json_valid(body) and endpoint = 'artists'
),
el as (
  select u.date_save, u.fetched_at, e->>'id' as id, e->>'name' as name,
         (e->'followers'->>'total')::bigint as followers, (e->>'popularity')::bigint as popularity
  from u, unnest(json_extract(u.body, '$.artists[*]')) as t(e) where json_type(e) = 'OBJECT'
),
b as (select id, max({'d': date_save, 'f': fetched_at, 'n': name, 'fo': followers, 'p': popularity}) as m from el group by id)
select id, m.n as name, m.fo as followers, m.p as popularity, m.d as date_save from b
