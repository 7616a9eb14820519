-- Daily artist x catalog snapshot (top tracks, deduplicated full albums, album tracks).
with u as (
  select distinct endpoint, request_key, page, date_save, fetched_at, body
  from payloads where status = 200 and json_valid(body)
),
reg as (select distinct name, name_common, id from registry),
art as (
  select u.date_save, e->>'id' as id, e->>'name' as name,
         (e->'followers'->>'total')::bigint as followers, (e->>'popularity')::bigint as popularity
  from u, unnest(json_extract(u.body, '$.artists[*]')) as t(e)
  where u.endpoint = 'artists' and json_type(e) = 'OBJECT'
),
tracked as (
  select a.date_save, a.id, r.name_common as artist_name, a.followers, a.popularity as artist_popularity
  from art a join reg r on a.name = r.name
  where a.id in (select id from reg)
),
tops as (
  select u.date_save,
         array_to_string(list_transform(json_extract(e, '$.album.artists[*]'), lambda x: x->>'id'), '') as artist_id,
         e->>'id' as track_id, e->>'name' as track_name,
         (e->>'popularity')::bigint as track_popularity, (e->>'track_number')::bigint as track_number,
         e->'album'->>'id' as album_id, e->'album'->>'name' as album_name,
         e->'album'->>'release_date' as album_date, e->'album'->>'album_type' as album_type,
         e->>'type' as type
  from u, unnest(json_extract(u.body, '$.tracks[*]')) as t(e)
  where u.endpoint = 'top_tracks' and json_type(e) = 'OBJECT'
    and u.request_key in (select id from reg)
),
listing as (
  select u.date_save, u.request_key as artist_id, e->>'id' as id, e->>'name' as name, t.pos
  from u, unnest(json_extract(u.body, '$.items[*]')) with ordinality as t(e, pos)
  where u.endpoint = 'artist_albums' and u.page = 0 and json_type(e) = 'OBJECT'
    and e->>'album_type' = 'album' and u.request_key in (select id from reg)
),
kept as (
  select distinct date_save, arg_min(id, pos) as id from listing group by date_save, artist_id, name
),
album_objs as (
  select u.date_save, e
  from u, unnest(json_extract(u.body, '$.albums[*]')) as t(e)
  where u.endpoint = 'albums' and json_type(e) = 'OBJECT'
),
albums as (
  select a.date_save,
         json_extract(e, '$.artists[*]')[1]->>'id' as artist_id,
         coalesce(array_to_string(list_transform(json_extract(e, '$.tracks.items[*]'), lambda x: x->>'id'), ','), '') as track_id,
         coalesce(array_to_string(list_transform(json_extract(e, '$.tracks.items[*]'), lambda x: x->>'name'), ','), '') as track_name,
         (e->>'popularity')::bigint as track_popularity, (e->>'total_tracks')::bigint as track_number,
         e->>'id' as album_id, e->>'name' as album_name, e->>'release_date' as album_date,
         e->>'album_type' as album_type, e->>'type' as type
  from album_objs a
  where e->>'album_type' = 'album'
    and exists (select 1 from kept k where k.date_save = a.date_save and k.id = a.e->>'id')
),
album_track_ids as (
  select distinct date_save, unnest(string_split(track_id, ',')) as tid from albums
),
track_objs as (
  select u.date_save, e
  from u, unnest(json_extract(u.body, '$.tracks[*]')) as t(e)
  where u.endpoint = 'tracks' and json_type(e) = 'OBJECT'
),
album_tracks as (
  select o.date_save, json_extract(e, '$.artists[*]')[1]->>'id' as artist_id,
         e->>'id' as track_id, e->>'name' as track_name,
         (e->>'popularity')::bigint as track_popularity, (e->>'track_number')::bigint as track_number,
         e->'album'->>'id' as album_id, e->'album'->>'name' as album_name,
         e->'album'->>'release_date' as album_date, e->'album'->>'album_type' as album_type, e->>'type' as type
  from track_objs o
  where exists (select 1 from album_track_ids i where i.date_save = o.date_save and i.tid = o.e->>'id' and i.tid <> '')
),
catalog as (
  select * from tops union all select * from albums union all select * from album_tracks
)
select distinct t.artist_name, t.followers, t.artist_popularity, c.artist_id, c.track_id, c.track_name,
       c.track_popularity, c.track_number, c.album_id, c.album_name, c.album_date, c.album_type, c.type,
       c.date_save
from catalog c join tracked t on c.artist_id = t.id and c.date_save = t.date_save
