-- Least-squares follower trend per artist over days since 2026-05-04.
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
  select id, (date_save - date '2026-05-04')::double as t,
         max({'f': fetched_at, 'fo': followers, 'p': popularity, 'n': name}).fo::double as y
  from el group by id, date_save
),
g as (
  select id, count(*)::int as days, regr_slope(y, t) as slope, regr_intercept(y, t) as intercept,
         regr_r2(y, t) as r2, var_pop(y) as vy, max(t) as tmax
  from d where y is not null group by id
)
select id, days, slope, intercept, case when vy > 0 then r2 end as r2, intercept + slope * (tmax + 1) as next_day
from g where days >= 2
