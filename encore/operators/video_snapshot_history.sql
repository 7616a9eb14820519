-- Each kept video's counters per day with the views gained since its last kept day.
with s as (
  select substr(url, position('/watch?v=' in url) + 9) as video_id, * from $video_snapshot$
),
one as (
  select * from s qualify row_number() over (
    partition by video_id, date_save order by artist_name nulls last, channel nulls last, title nulls last, url nulls last) = 1
)
select video_id, date_save, artist_name, channel, title, date_video, liked, disliked, views, comment, followers, url,
       views - lag(views) over (partition by video_id order by date_save) as views_change
from one
