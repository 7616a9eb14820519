-- The kept channel map upserted with the latest search day's resolved channels.
with r as (select distinct regexp_replace(artists, '^\x{FEFF}', '') as a from roster where artists is not null),
d as (select max(date_save) as d from visits where kind = 'channel_search'),
v as (
  select distinct artist, pos, url from visits, d
  where kind = 'channel_search' and date_save = d.d and artist in (select a from r)
),
f as (select artist, arg_min(url, pos) as url from v group by artist),
new as (
  select distinct artist, null::varchar as channel, substr(url, position('/user/' in url) + 6) as username
  from f where position('/user/' in url) > 0
  union
  select distinct artist, substr(url, position('/channel/' in url) + 9), null::varchar
  from f where position('/channel/' in url) > 0
),
old as (
  select distinct artist, case when channel <> 'Null' then channel end as channel,
         case when username <> 'Null' then username end as username
  from channel_map
)
select * from new
union all
select * from old where artist not in (select artist from new)
