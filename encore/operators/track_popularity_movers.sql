-- Tracks with the largest popularity change between first and last day seen.
with u as (
  select distinct endpoint, request_key, page, date_save, body
  from payloads where status = 200 and json_valid(body) and endpoint in ('top_tracks', 'tracks')
),
t as (
  select e->>'id' as track_id, u.date_save, max((e->>'popularity')::bigint) as p
  from u, unnest(json_extract(u.body, '$.tracks[*]')) as x(e) where json_type(e) = 'OBJECT' and (e->>'id') is not null
  group by all
),
g as (
  select track_id, min(date_save) as first_day, max(date_save) as last_day,
         arg_min(p, date_save) as popularity_first, arg_max(p, date_save) as popularity_last
  from t group by track_id
)
select row_number() over (order by abs(popularity_last - popularity_first) desc nulls last, track_id)::int as rank,
       track_id, first_day, last_day, popularity_first, popularity_last, popularity_last - popularity_first as change
from g order by rank limit 20
