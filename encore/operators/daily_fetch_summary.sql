-- Daily landing quality per endpoint.
with o as (
  select date_save, endpoint, request_key, page, count(*) as rows,
         count(distinct (status, body, fetched_at)) as distinct_rows,
         bool_or(status = 200 and json_valid(body)) as usable
  from payloads group by all
)
select date_save, endpoint, count(*) as requests,
       count(*) filter (where usable) as usable,
       count(*) filter (where not usable) as failed,
       count(*) filter (where distinct_rows > 1) as retried,
       sum(rows - distinct_rows) as redelivered
from o group by date_save, endpoint
