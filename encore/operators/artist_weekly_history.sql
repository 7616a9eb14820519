-- Followers and popularity of each artist by week, over the old history and the landed responses.
with new as (select id as artist_id, date_save as day, followers, popularity from $artist_daily_values$),
old as (
  select artist_id, date_save as day, max(followers) as followers, max(artist_popularity) as popularity
  from $migrate_snapshots$ group by all
),
daily as (
  select * from new
  union all
  select * from old where not exists (select 1 from new where new.artist_id = old.artist_id and new.day = old.day)
),
weeks as (
  select artist_id, date_trunc('week', day)::date as week, count(*) as days,
         arg_max({'f': followers, 'p': popularity}, day) as v
  from daily where artist_id is not null group by all
)
select artist_id, week, days, v.f as followers, v.p as popularity,
       v.f - lag(v.f) over w as followers_change, ((week - lag(week) over w) // 7)::int as gap_weeks
from weeks window w as (partition by artist_id order by week)
