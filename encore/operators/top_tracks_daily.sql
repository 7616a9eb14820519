-- Tracked artists' top tracks per day, straight from the flat landed tables.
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
)
select distinct t.artist_name, t.followers, t.artist_popularity, c.artist_id, c.track_id, c.track_name,
       c.track_popularity, c.track_number, c.album_id, c.album_name, c.album_date, c.album_type, c.type,
       c.date_save
from tops c join tracked t on c.artist_id = t.id and c.date_save = t.date_save
