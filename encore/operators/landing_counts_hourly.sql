-- Responses and failures per endpoint and UTC hour of landing.
select endpoint, time_bucket(interval 1 hour, fetched_at) as window_start,
       count(*) as responses, count(*) filter (where status <> 200) as failures
from payloads group by all
