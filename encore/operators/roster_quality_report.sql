-- How roster rows collapse under name normalisation.
with n as (
  select case when artists is null then null else replace(lower(regexp_replace(artists, '^\x{FEFF}', '')), ' ', '') end as name_common,
         artists
  from roster
),
known as (select distinct replace(lower(regexp_replace(name, '^\x{FEFF}', '')), ' ', '') as k from registry)
select name_common, count(*) as rows, count(distinct artists) as spellings,
       (name_common is not null and name_common in (select k from known)) as in_registry
from n group by name_common
