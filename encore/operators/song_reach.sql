-- Per tracked artist and song: tracks, popularity, videos on the artist's channel and their latest views.
with t as (
  select distinct unnest(artist_ids) as artist_id, track_id, popularity,
         trim(lower(regexp_split_to_array(name, '\(|\[| - ')[1]), ' ') as song
  from $track_dimension$
),
tr as (
  select artist_id, song, count(*) as tracks, max(popularity) as popularity
  from t where song <> '' and artist_id in (select id from registry) group by all
),
keys as (
  select distinct r.id as artist_id,
         coalesce('user/' || nullif(m.username, 'Null'), 'channel/' || nullif(m.channel, 'Null')) as request_key
  from channel_map m join registry r on r.name_common = replace(lower(regexp_replace(m.artist, '^\x{FEFF}', '')), ' ', '')
),
listed as (
  select distinct p.request_key as uploads, e->'snippet'->'resourceId'->>'videoId' as video_id
  from payloads p, unnest(json_extract(p.body, '$.items[*]')) as x(e)
  where p.endpoint = 'playlist_items' and p.status = 200 and json_valid(p.body)
),
av as (
  select distinct k.artist_id, l.video_id
  from keys k join $channel_directory$ d on d.request_key = k.request_key join listed l on l.uploads = d.uploads
),
titles as (
  select video_id, case when position(' - ' in title) > 0 then substr(title, position(' - ' in title) + 3) else title end as title
  from $video_catalog$
),
latest as (select video_id, arg_max(views, date_save) as views from $video_daily_stats$ where views is not null group by all),
v as (
  select av.artist_id, trim(lower(regexp_split_to_array(c.title, '\(|\[| - ')[1]), ' ') as song,
         count(*) as videos, sum(latest.views)::bigint as views
  from av join titles c on c.video_id = av.video_id left join latest on latest.video_id = av.video_id group by all
)
select tr.artist_id, tr.song, tr.tracks, coalesce(v.videos, 0) as videos, tr.popularity, v.views
from tr left join v on v.artist_id = tr.artist_id and v.song = tr.song
