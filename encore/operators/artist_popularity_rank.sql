-- Dense rank of artists by popularity per day.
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
  select id, date_save, max({'f': fetched_at, 'fo': followers, 'p': popularity, 'n': name}).p as popularity
  from el group by id, date_save
)
select date_save, id, popularity, dense_rank() over (partition by date_save order by popularity desc nulls last)::int as rank
from d
