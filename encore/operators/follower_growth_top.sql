-- Top artists by follower growth between first and last reported day.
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
  select id, date_save, max({'f': fetched_at, 'fo': followers, 'p': popularity, 'n': name}).fo as followers
  from el group by id, date_save
),
g as (
  select id, min(date_save) as first_day, max(date_save) as last_day,
         arg_min(followers, date_save) as followers_first, arg_max(followers, date_save) as followers_last
  from d group by id
)
select row_number() over (order by followers_last - followers_first desc nulls last, id)::int as rank,
       id, first_day, last_day, followers_first, followers_last, followers_last - followers_first as growth
from g order by rank limit 10
