-- One row per track from its latest object.
with u as (
  select distinct endpoint, request_key, page, date_save, body
  from payloads where status = 200 and json_valid(body) and endpoint in ('top_tracks', 'tracks')
),
t as (
  select u.date_save, e->>'id' as track_id, (e->>'popularity')::bigint as popularity, e->>'name' as name,
         e->'album'->>'id' as album_id, e->'album'->>'name' as album_name, e->'album'->>'album_type' as album_type,
         e->'album'->>'release_date' as release_date,
         list_transform(json_extract(e, '$.artists[*]'), lambda x: x->>'id') as artist_ids
  from u, unnest(json_extract(u.body, '$.tracks[*]')) as x(e) where json_type(e) = 'OBJECT' and (e->>'id') is not null
),
g as (
  select track_id,
         max({'d': date_save, 'p': popularity, 'n': name, 'ai': album_id, 'an': album_name, 'at': album_type, 'r': release_date, 'ids': artist_ids}) as o,
         count(distinct date_save)::int as days_seen
  from t group by track_id
)
select track_id, o.n as name, o.ai as album_id, o.an as album_name, o.at as album_type, o.r as release_date,
       o.ids as artist_ids, o.p as popularity, days_seen
from g
