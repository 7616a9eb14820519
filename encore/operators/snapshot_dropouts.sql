-- Registry ids without a row in a day's music snapshot, with the reason.
with el as (
  select p.date_save, e->>'id' as id, e->>'name' as name
  from payloads p, unnest(json_extract(p.body, '$.artists[*]')) as t(e)
  where p.endpoint = 'artists' and p.status = 200 and json_valid(p.body) and json_type(e) = 'OBJECT'
),
seen as (
  select date_save, id, min(name) as platform_name,
         coalesce(bool_or(name in (select name from registry where name is not null)), false) as known
  from el group by all
),
kept as (select distinct date_save, artist_id as id from $music_snapshot$),
tracked as (
  select d.date_save, r.id from (select distinct date_save from payloads) d,
  (select distinct id from registry where id is not null) r
)
select t.date_save, t.id,
       case when s.id is null then 'no_response' when not s.known then 'renamed' else 'no_catalog' end as reason,
       s.platform_name
from tracked t left join seen s on s.id = t.id and s.date_save = t.date_save
where not exists (select 1 from kept k where k.id = t.id and k.date_save = t.date_save)
