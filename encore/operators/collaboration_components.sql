-- Connected components of the co-credit graph (smallest member id as label).
with recursive u as (
  select distinct endpoint, request_key, page, date_save, body
  from payloads where status = 200 and json_valid(body) and endpoint in ('top_tracks', 'tracks', 'albums')
),
o as (
  select u.endpoint, e from u, unnest(json_extract(u.body, '$.tracks[*]')) as x(e)
  where u.endpoint in ('top_tracks', 'tracks') and json_type(e) = 'OBJECT'
),
w as (
  select e->>'id' as work, list_transform(json_extract(e, '$.artists[*]'), lambda x: x->>'id') as ids from o
  union all
  select e->'album'->>'id', list_transform(json_extract(e, '$.album.artists[*]'), lambda x: x->>'id') from o where endpoint = 'top_tracks'
  union all
  select e->>'id', list_transform(json_extract(e, '$.artists[*]'), lambda x: x->>'id')
  from u, unnest(json_extract(u.body, '$.albums[*]')) as x(e) where u.endpoint = 'albums' and json_type(e) = 'OBJECT'
),
a as (select distinct work, unnest(ids) as artist from w where work is not null),
edges as (
  select distinct a1.artist as s, a2.artist as t from a a1 join a a2 on a1.work = a2.work and a1.artist <> a2.artist
  where a1.artist is not null and a2.artist is not null
),
cc(node, comp) as (
  select distinct s, s from edges
  union
  select e.t, cc.comp from cc join edges e on e.s = cc.node
),
lab as (select node, min(comp) as component from cc group by node)
select node as artist_id, component, count(*) over (partition by component) as size from lab
