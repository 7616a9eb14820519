-- Tracks entering or leaving an artist's top tracks since its previous reported day.
with u as (
  select distinct request_key, page, date_save, body
  from payloads where status = 200 and json_valid(body) and endpoint = 'top_tracks'
),
days as (
  select request_key as artist_id, date_save,
         lag(date_save) over (partition by request_key order by date_save) as prev_day
  from (select distinct request_key, date_save from u)
),
sets as (
  select distinct u.request_key as artist_id, u.date_save, e->>'id' as track_id
  from u, unnest(json_extract(u.body, '$.tracks[*]')) as x(e) where json_type(e) = 'OBJECT'
)
select d.artist_id, d.date_save, c.track_id, 'entered' as change
from days d join sets c on c.artist_id = d.artist_id and c.date_save = d.date_save
where d.prev_day is not null and not exists (
  select 1 from sets p where p.artist_id = d.artist_id and p.date_save = d.prev_day and p.track_id is not distinct from c.track_id)
union all
select d.artist_id, d.date_save, p.track_id, 'left'
from days d join sets p on p.artist_id = d.artist_id and p.date_save = d.prev_day
where not exists (
  select 1 from sets c where c.artist_id = d.artist_id and c.date_save = d.date_save and c.track_id is not distinct from p.track_id)
