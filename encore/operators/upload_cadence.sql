-- Uploads per playlist and UTC calendar month.
with u as (
  select distinct request_key, page, date_save, body
  from payloads where status = 200 and json_valid(body) and endpoint = 'playlist_items'
),
i as (
  select u.request_key as playlist_id, e->'snippet'->'resourceId'->>'videoId' as video_id,
         try_strptime(e->'snippet'->>'publishedAt', '%Y-%m-%dT%H:%M:%SZ') as published
  from u, unnest(json_extract(u.body, '$.items[*]')) as x(e) where json_type(e) = 'OBJECT'
),
f as (
  select playlist_id, video_id, min(published) as published from i where video_id is not null group by all
)
select playlist_id, cast(date_trunc('month', published) as date) as month, count(*) as uploads
from f where published is not null group by all
