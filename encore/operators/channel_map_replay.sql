-- The channel map after every search day: each artist's rows of its last resolved day, else its old rows.
with r as (select distinct regexp_replace(artists, '^\x{FEFF}', '') as a from roster where artists is not null),
f as (
  select date_save, artist, arg_min(url, pos) as url from visits
  where kind = 'channel_search' and artist in (select a from r) group by all
),
c as (
  select date_save, artist, null::varchar as channel, substr(url, position('/user/' in url) + 6) as username
  from f where position('/user/' in url) > 0
  union
  select date_save, artist, substr(url, position('/channel/' in url) + 9), null::varchar
  from f where position('/channel/' in url) > 0
)
select artist, channel, username, date_save as updated from c
where date_save = (select max(date_save) from c x where x.artist = c.artist)
union
select artist, nullif(channel, 'Null'), nullif(username, 'Null'), null::date from channel_map m
where not exists (select 1 from c where c.artist = m.artist)
