-- One row per video seen in playlists or snippet lookups.
with u as (
  select distinct endpoint, request_key, page, date_save, body
  from payloads where status = 200 and json_valid(body) and endpoint in ('playlist_items', 'video_snippet')
),
r as (
  select e->'snippet'->'resourceId'->>'videoId' as video_id, u.request_key as playlist_id,
         e->'snippet'->>'title' as title, e->'snippet'->>'publishedAt' as pub, u.date_save, 1 as pref
  from u, unnest(json_extract(u.body, '$.items[*]')) as x(e) where u.endpoint = 'playlist_items' and json_type(e) = 'OBJECT'
  union all
  select e->>'id', null, e->'snippet'->>'title', e->'snippet'->>'publishedAt', u.date_save, 0
  from u, unnest(json_extract(u.body, '$.items[*]')) as x(e) where u.endpoint = 'video_snippet' and json_type(e) = 'OBJECT'
),
g as (
  select video_id, max({'d': date_save, 'p': pref, 't': title, 'pub': pub}) as b, min(playlist_id) as playlist_id,
         min(date_save) as first_seen, max(date_save) as last_seen
  from r where video_id is not null group by video_id
)
select video_id, playlist_id, b.t as title,
       timezone('UTC', try_strptime(b.pub, '%Y-%m-%dT%H:%M:%SZ')) as published, first_seen, last_seen
from g
