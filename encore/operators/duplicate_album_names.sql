-- Same-name full albums in an artist's first listing page on the latest day.
with d as (select max(date_save) as d from payloads),
u as (
  select distinct p.request_key, p.body from payloads p, d
  where p.status = 200 and json_valid(p.body) and p.date_save = d.d and p.endpoint = 'artist_albums' and p.page = 0
),
i as (
  select distinct u.request_key as artist_id, x.pos, e->>'id' as id, e->>'name' as name
  from u, unnest(json_extract(u.body, '$.items[*]')) with ordinality as x(e, pos)
  where json_type(e) = 'OBJECT' and e->>'album_type' = 'album'
)
select artist_id, name, list(id order by pos) as album_ids, arg_min(id, pos) as kept_id
from i group by artist_id, name having count(*) >= 2
