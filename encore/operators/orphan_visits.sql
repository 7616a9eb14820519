-- Crawled pages for artists not on the roster as typed.
with v as (select distinct date_save, kind, artist, pos from visits),
r as (select distinct regexp_replace(artists, '^\x{FEFF}', '') as a from roster where artists is not null)
select kind, artist, count(*) as visits, min(date_save) as first_day, max(date_save) as last_day
from v where artist not in (select a from r) group by kind, artist
