-- The migrated history with date_save rendered as yyyy-MM-dd text.
with p as (
  select *, coalesce(
    case when regexp_full_match(date, '\d{2}/\d{2}/\d{4}') then try_strptime(date, '%d/%m/%Y')::date end,
    case when regexp_full_match(date, '\d{2}/\d{2}/\d{2}') then (try_strptime(date, '%d/%m/%y'))::date end) as d
  from legacy_snapshots
)
select artist_name, followers, artist_popularity, artist_id, track_id, track_name, track_popularity, track_number,
       album_id, album_name, album_date, album_type, type, strftime(d, '%Y-%m-%d') as date_save
from p where d is not null
