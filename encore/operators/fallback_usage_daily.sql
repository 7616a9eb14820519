-- Per day: channel-map artists served by the playlist, by the browser fallback, or not at all, with their video rows.
with u as (
  select distinct endpoint, request_key, page, date_save, fetched_at, body
  from payloads where status = 200 and json_valid(body)
),
k as (
  select distinct artist,
         coalesce('user/' || case when username <> 'Null' then username end,
                  'channel/' || case when channel <> 'Null' then channel end) as request_key
  from channel_map
),
st as (
  select date_save, request_key,
         bool_or(coalesce(json_array_length(json_extract(body, '$.items')), 0) > 0) as has_item,
         max(case when regexp_full_match(regexp_replace(json_extract(body, '$.items')->0->'statistics'->>'subscriberCount', '[\t\p{Zs}\x{180E}]', '', 'g'), '[0-9]+')
                  then try_cast(regexp_replace(json_extract(body, '$.items')->0->'statistics'->>'subscriberCount', '[\t\p{Zs}\x{180E}]', '', 'g') as bigint) end) as subscribers
  from u where endpoint = 'channel_statistics' group by all
),
sn as (select date_save, request_key, max(json_extract(body, '$.items')->0->'snippet'->>'title') as title from u where endpoint = 'channel_snippet' group by all),
co as (select date_save, request_key, max(json_extract(body, '$.items')->0->'contentDetails'->'relatedPlaylists'->>'uploads') as uploads from u where endpoint = 'channel_content' group by all),
cov as (
  select k.artist, k.request_key, st.date_save, st.subscribers, sn.title, co.uploads
  from k join st on st.request_key = k.request_key and st.has_item
  left join sn on sn.request_key = k.request_key and sn.date_save = st.date_save
  left join co on co.request_key = k.request_key and co.date_save = st.date_save
),
preq as (
  select date_save, request_key, page, bool_or(status = 200 and json_valid(body)) as usable,
         max(case when status = 200 and json_valid(body) then coalesce(json_array_length(json_extract(body, '$.items')), 0) end) as n
  from payloads where endpoint = 'playlist_items' group by all
),
pst as (select date_save, request_key as uploads, bool_or(not usable) as failed, coalesce(sum(n), 0) as items from preq group by all),
cov2 as (
  select cov.*, (cov.uploads is null
                 or coalesce(pst.failed, false)
                 or coalesce(pst.items, 0) < 10) as fallback
  from cov left join pst on pst.date_save = cov.date_save and pst.uploads = cov.uploads
),
pitems as (
  select u.date_save, u.request_key as playlist_id, u.page, x.pos,
         e->'snippet'->'resourceId'->>'videoId' as video_id, e->'snippet'->>'title' as vtitle, e->'snippet'->>'publishedAt' as pub
  from u, unnest(json_extract(u.body, '$.items[*]')) with ordinality as x(e, pos)
  where u.endpoint = 'playlist_items' and json_type(e) = 'OBJECT'
),
ptop as (
  select * from pitems qualify row_number() over (partition by date_save, playlist_id order by page, pos) <= 10
),
prim as (
  select c.artist, c.date_save, c.title as channel, c.subscribers, p.video_id, p.vtitle, p.pub,
         'https://tube.example.net/watch?v=' || p.video_id as url
  from cov2 c join ptop p on p.date_save = c.date_save and p.playlist_id = c.uploads where not c.fallback
),
snip as (
  select u.date_save, e->>'id' as video_id,
         arg_max({'t': e->'snippet'->>'title', 'p': e->'snippet'->>'publishedAt'}, {'f': u.fetched_at, 'k': u.request_key, 'q': x.pos}) as s
  from u, unnest(json_extract(u.body, '$.items[*]')) with ordinality as x(e, pos)
  where u.endpoint = 'video_snippet' and json_type(e) = 'OBJECT' and (e->>'id') is not null group by all
),
vis as (select distinct date_save, artist, pos, url from visits where kind = 'video'),
fv as (
  select v.date_save, v.artist, v.pos, v.url, substr(v.url, position('/watch?v=' in v.url) + 9) as video_id
  from vis v where position('/watch?v=' in v.url) > 0
),
fs as (select fv.*, snip.s.t as vtitle, snip.s.p as pub from fv join snip using (date_save, video_id)),
ftop as (select * from fs qualify row_number() over (partition by date_save, artist order by pos) <= 10),
fb as (
  select c.artist, c.date_save, c.title as channel, c.subscribers, f.video_id, f.vtitle, f.pub, f.url
  from cov2 c join ftop f on f.date_save = c.date_save and f.artist = c.artist where c.fallback
),
sti as (
  select u.date_save, e->>'id' as video_id, e->'statistics' as s
  from u, unnest(json_extract(u.body, '$.items[*]')) as x(e)
  where u.endpoint = 'video_statistics' and json_type(e) = 'OBJECT' and (e->>'id') is not null
),
stc as (
  select video_id, date_save,
    regexp_replace(s->>'viewCount', '[\t\p{Zs}\x{180E}]', '', 'g') as v,
    regexp_replace(s->>'likeCount', '[\t\p{Zs}\x{180E}]', '', 'g') as l,
    regexp_replace(s->>'dislikeCount', '[\t\p{Zs}\x{180E}]', '', 'g') as d,
    regexp_replace(s->>'commentCount', '[\t\p{Zs}\x{180E}]', '', 'g') as cm
  from sti
),
stats as (
  select video_id, date_save,
    max(case when regexp_full_match(v, '[0-9]+') then try_cast(v as bigint) end) as views,
    max(case when regexp_full_match(l, '[0-9]+') then try_cast(l as bigint) end) as likes,
    max(case when regexp_full_match(d, '[0-9]+') then try_cast(d as bigint) end) as dislikes,
    max(case when regexp_full_match(cm, '[0-9]+') then try_cast(cm as bigint) end) as comments
  from stc group by all
),
allv as (select * from prim union all select * from fb),
snap as (select artist, date_save, count(*) as n from allv group by all),
classes as (select distinct date_save, artist, case when fallback then 'fallback' else 'primary' end as source from cov2),
counted as (
  select c.date_save, c.source, count(*) as artists, coalesce(sum(s.n), 0) as videos
  from classes c left join snap s on s.artist = c.artist and s.date_save = c.date_save group by all
),
days as (select distinct date_save from payloads),
covered as (select date_save, count(distinct artist) as covered from cov2 group by all),
total as (select count(distinct artist) as n from channel_map),
none as (
  select d.date_save, 'none' as source, total.n - coalesce(c.covered, 0) as artists, 0::bigint as videos
  from days d cross join total left join covered c using (date_save)
)
select date_save, source, artists, videos from counted
union all
select date_save, source, artists, videos from none where artists > 0
