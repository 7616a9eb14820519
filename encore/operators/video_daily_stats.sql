-- Per video and day, the largest readable value of each counter.
with u as (
  select distinct request_key, page, date_save, body
  from payloads where status = 200 and json_valid(body) and endpoint = 'video_statistics'
),
i as (
  select u.date_save, e->>'id' as video_id, e->'statistics' as s
  from u, unnest(json_extract(u.body, '$.items[*]')) as x(e) where json_type(e) = 'OBJECT' and (e->>'id') is not null
),
c as (
  select video_id, date_save,
    regexp_replace(s->>'viewCount', '[\t\p{Zs}\x{180E}]', '', 'g') as v,
    regexp_replace(s->>'likeCount', '[\t\p{Zs}\x{180E}]', '', 'g') as l,
    regexp_replace(s->>'dislikeCount', '[\t\p{Zs}\x{180E}]', '', 'g') as d,
    regexp_replace(s->>'commentCount', '[\t\p{Zs}\x{180E}]', '', 'g') as cm
  from i
)
select video_id, date_save,
  max(case when regexp_full_match(v, '[0-9]+') then try_cast(v as bigint) end) as views,
  max(case when regexp_full_match(l, '[0-9]+') then try_cast(l as bigint) end) as likes,
  max(case when regexp_full_match(d, '[0-9]+') then try_cast(d as bigint) end) as dislikes,
  max(case when regexp_full_match(cm, '[0-9]+') then try_cast(cm as bigint) end) as comments
from c group by video_id, date_save
