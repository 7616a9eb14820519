-- The three most viewed videos of each uploads playlist on the latest day.
with d as (select max(date_save) as d from payloads),
u as (
  select distinct p.endpoint, p.request_key, p.page, p.body from payloads p, d
  where p.status = 200 and json_valid(p.body) and p.date_save = d.d
),
items as (
  select u.request_key as playlist_id, u.page, x.pos, e->'snippet'->'resourceId'->>'videoId' as video_id, e->'snippet'->>'title' as title
  from u, unnest(json_extract(u.body, '$.items[*]')) with ordinality as x(e, pos)
  where u.endpoint = 'playlist_items' and json_type(e) = 'OBJECT'
),
listed as (
  select playlist_id, video_id, arg_min(title, {'p': page, 'q': pos}) as title from items where video_id is not null group by all
),
st as (
  select e->>'id' as video_id, regexp_replace(e->'statistics'->>'viewCount', '[\t\p{Zs}\x{180E}]', '', 'g') as v
  from u, unnest(json_extract(u.body, '$.items[*]')) as x(e) where u.endpoint = 'video_statistics' and json_type(e) = 'OBJECT'
),
views as (
  select video_id, max(case when regexp_full_match(v, '[0-9]+') then try_cast(v as bigint) end) as views
  from st where video_id is not null group by video_id
),
r as (
  select l.playlist_id, l.video_id, l.title, v.views,
         row_number() over (partition by l.playlist_id order by v.views desc, l.video_id) as rank
  from listed l join views v using (video_id) where v.views is not null
)
select playlist_id, rank::int as rank, video_id, title, views from r where rank <= 3
