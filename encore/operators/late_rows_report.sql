-- Responses landing after their day.
with d as (
  select distinct date_save, endpoint, request_key, page, status, fetched_at,
         cast(timezone('UTC', fetched_at) as date) as landed
  from payloads
)
select date_save, endpoint, count(*) as late_rows, max(landed - date_save)::int as max_delay_days
from d where landed > date_save group by date_save, endpoint
