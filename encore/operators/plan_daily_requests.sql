-- Batches of the albums, tracks and video statistics that each day's listings call for.
with u as (select distinct date_save, endpoint, request_key, page, body from payloads where status = 200 and json_valid(body)),
listing as (
  select u.date_save, u.request_key as artist_id, e->>'id' as id, e->>'name' as name, t.pos
  from u, unnest(json_extract(u.body, '$.items[*]')) with ordinality as t(e, pos)
  where u.endpoint = 'artist_albums' and u.page = 0 and json_type(e) = 'OBJECT' and e->>'album_type' = 'album'
    and u.request_key in (select id from registry)
),
albums as (select distinct date_save, id from (select date_save, arg_min(id, pos) as id from listing group by date_save, artist_id, name)),
tracks as (
  select o.date_save, unnest(list_transform(json_extract(o.e, '$.tracks.items[*]'), lambda x: x->>'id')) as id
  from (select u.date_save, e from u, unnest(json_extract(u.body, '$.albums[*]')) as t(e) where u.endpoint = 'albums') o
  join albums a on a.date_save = o.date_save and a.id = o.e->>'id'
),
keys as (
  select distinct coalesce('user/' || nullif(username, 'Null'), 'channel/' || nullif(channel, 'Null')) as request_key from channel_map
),
found as (
  select date_save, request_key,
         max(case when endpoint = 'channel_content'
             then json_extract(body, '$.items')->0->'contentDetails'->'relatedPlaylists'->>'uploads' end) as uploads
  from u where endpoint in ('channel_content', 'channel_statistics') and request_key in (select request_key from keys)
  group by all
  having bool_or(endpoint = 'channel_statistics' and coalesce(json_array_length(json_extract(body, '$.items')), 0) > 0)
),
pages as (
  select date_save, request_key, page, bool_or(status = 200 and json_valid(body)) as ok,
         max(case when status = 200 and json_valid(body) then json_array_length(json_extract(body, '$.items')) end) as n
  from payloads where endpoint = 'playlist_items' group by all
),
lists as (
  select date_save, request_key from pages group by all having bool_and(ok) and coalesce(sum(n), 0) >= 10
),
videos as (
  select u.date_save, e->'snippet'->'resourceId'->>'videoId' as id
  from u, unnest(json_extract(u.body, '$.items[*]')) as t(e)
  where u.endpoint = 'playlist_items'
    and exists (select 1 from lists l where l.date_save = u.date_save and l.request_key = u.request_key)
    and exists (select 1 from found f where f.date_save = u.date_save and f.uploads = u.request_key)
),
ids as (
  select date_save, 'albums' as endpoint, 20 as size, id from albums
  union select date_save, 'tracks', 50, id from tracks
  union select date_save, 'video_statistics', 40, id from videos
),
ranked as (
  select *, (row_number() over (partition by date_save, endpoint order by id) - 1) // size as batch from ids where id <> ''
)
select date_save, endpoint, batch, string_agg(id, ',' order by id) as request_key, count(*)::int as n
from ranked group by date_save, endpoint, batch
