-- Per day: late responses, and how the music snapshot differs with and without them.
with late as (
  select date_save, count(*) as late_rows from (
    select distinct date_save, endpoint, request_key, page, status from main.payloads
    where (fetched_at at time zone 'UTC')::date > date_save
  ) group by all
),
before as (
  with payloads as (select * from main.payloads where not ((fetched_at at time zone 'UTC')::date > date_save))
  select * from $music_snapshot$
),
after as (select * from $music_snapshot$),
b as (select date_save, count(*) as n from before group by all),
a as (select date_save, count(*) as n from after group by all),
gone as (select date_save, count(*) as n from (select * from before except select * from after) group by all),
came as (select date_save, count(*) as n from (select * from after except select * from before) group by all)
select d.date_save, coalesce(late_rows, 0) as late_rows, coalesce(b.n, 0) as rows_before, coalesce(a.n, 0) as rows_after,
       coalesce(gone.n, 0) as removed, coalesce(came.n, 0) as added
from (select distinct date_save from main.payloads) d
left join late using (date_save) left join b using (date_save) left join a using (date_save)
left join gone using (date_save) left join came using (date_save)
