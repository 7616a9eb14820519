-- Listed releases by type per artist and day.
with u as (
  select distinct request_key, page, date_save, body
  from payloads where status = 200 and json_valid(body) and endpoint = 'artist_albums'
),
i as (
  select u.request_key as artist_id, u.date_save, e->>'id' as id, e->>'name' as name, e->>'album_type' as t
  from u, unnest(json_extract(u.body, '$.items[*]')) as x(e) where json_type(e) = 'OBJECT'
)
select artist_id, date_save, count(distinct id) as releases,
       count(distinct id) filter (where t = 'album') as albums,
       count(distinct id) filter (where t = 'single') as singles,
       count(distinct id) filter (where t = 'compilation') as compilations,
       count(distinct name) filter (where t = 'album') as album_names
from i group by artist_id, date_save
