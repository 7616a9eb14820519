-- Views gained per video between its first and last day with a view count.
with u as (
  select distinct request_key, page, date_save, body
  from payloads where status = 200 and json_valid(body) and endpoint = 'video_statistics'
),
i as (
  select u.date_save, e->>'id' as video_id,
         regexp_replace(e->'statistics'->>'viewCount', '[\t\p{Zs}\x{180E}]', '', 'g') as v
  from u, unnest(json_extract(u.body, '$.items[*]')) as x(e) where json_type(e) = 'OBJECT' and (e->>'id') is not null
),
d as (
  select video_id, date_save, max(case when regexp_full_match(v, '[0-9]+') then try_cast(v as bigint) end) as views
  from i group by video_id, date_save
),
g as (
  select video_id, min(date_save) as first_day, max(date_save) as last_day,
         arg_min(views, date_save) as views_first, arg_max(views, date_save) as views_last
  from d where views is not null group by video_id
)
select video_id, first_day, last_day, views_first, views_last, views_last - views_first as gained,
       case when last_day > first_day then (views_last - views_first) / (last_day - first_day) end as per_day
from g
