-- Daily engagement per uploads playlist.
with u as (
  select distinct endpoint, request_key, page, date_save, body
  from payloads where status = 200 and json_valid(body) and endpoint in ('playlist_items', 'video_statistics')
),
pl as (
  select distinct u.request_key as playlist_id, u.date_save, e->'snippet'->'resourceId'->>'videoId' as video_id
  from u, unnest(json_extract(u.body, '$.items[*]')) as x(e)
  where u.endpoint = 'playlist_items' and json_type(e) = 'OBJECT' and (e->'snippet'->'resourceId'->>'videoId') is not null
),
i as (
  select u.date_save, e->>'id' as video_id,
         regexp_replace(e->'statistics'->>'viewCount', '[\t\p{Zs}\x{180E}]', '', 'g') as v,
         regexp_replace(e->'statistics'->>'likeCount', '[\t\p{Zs}\x{180E}]', '', 'g') as l
  from u, unnest(json_extract(u.body, '$.items[*]')) as x(e)
  where u.endpoint = 'video_statistics' and json_type(e) = 'OBJECT' and (e->>'id') is not null
),
s as (
  select video_id, date_save,
         max(case when regexp_full_match(v, '[0-9]+') then try_cast(v as bigint) end) as views,
         max(case when regexp_full_match(l, '[0-9]+') then try_cast(l as bigint) end) as likes
  from i group by video_id, date_save
),
j as (select * from pl join s using (video_id, date_save))
select playlist_id, date_save, count(*) as videos, sum(views) as views, sum(likes) as likes,
       case when sum(views) filter (where views is not null and likes is not null) <> 0
            then sum(likes) filter (where views is not null and likes is not null)
                 / sum(views) filter (where views is not null and likes is not null) end as like_rate
from j group by playlist_id, date_save
