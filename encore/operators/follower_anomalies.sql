-- Days whose follower change is more than three deviations from the artist's mean change.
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
c as (
  select id, date_save, followers - lag(followers) over (partition by id order by date_save) as change from d
),
s as (
  select id, count(*) as n, avg(change) as mean, stddev_pop(change) as stddev from c where change is not null group by id
)
select c.id, c.date_save, c.change, s.mean, s.stddev, (c.change - s.mean) / s.stddev as z
from c join s using (id)
where c.change is not null and s.n >= 5 and s.stddev > 0 and abs(c.change - s.mean) > 3 * s.stddev
