-- Album-detail batches of 20 each artist needs on the latest day.
with d as (select max(date_save) as d from payloads),
u as (
  select distinct p.request_key, p.body from payloads p, d
  where p.status = 200 and json_valid(p.body) and p.date_save = d.d and p.endpoint = 'artist_albums' and p.page = 0
),
i as (
  select u.request_key as artist_id, x.pos, e->>'id' as id, e->>'name' as name, e->>'album_type' as t
  from u, unnest(json_extract(u.body, '$.items[*]')) with ordinality as x(e, pos) where json_type(e) = 'OBJECT'
),
kept as (select artist_id, name, arg_min(id, pos) as id from i where t = 'album' group by all),
n as (select artist_id, count(distinct id) as albums from kept group by artist_id),
a as (select distinct request_key as artist_id from u)
select a.artist_id, coalesce(n.albums, 0) as albums, ceil(coalesce(n.albums, 0) / 20)::bigint as batches
from a left join n using (artist_id)
