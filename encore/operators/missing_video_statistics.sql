-- Playlist videos of the latest day that were requested for statistics but got none.
with d as (select max(date_save) as d from payloads),
u as (
  select distinct p.endpoint, p.request_key, p.page, p.body from payloads p, d
  where p.status = 200 and json_valid(p.body) and p.date_save = d.d
),
listed as (
  select distinct u.request_key as playlist_id, e->'snippet'->'resourceId'->>'videoId' as video_id
  from u, unnest(json_extract(u.body, '$.items[*]')) as x(e) where u.endpoint = 'playlist_items' and json_type(e) = 'OBJECT'
),
requested as (select distinct unnest(string_split(request_key, ',')) as video_id from u where endpoint = 'video_statistics'),
answered as (
  select distinct e->>'id' as video_id
  from u, unnest(json_extract(u.body, '$.items[*]')) as x(e) where u.endpoint = 'video_statistics' and json_type(e) = 'OBJECT'
)
select playlist_id, video_id from listed
where video_id in (select video_id from requested)
  and video_id not in (select video_id from answered where video_id is not null)
