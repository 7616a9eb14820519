-- Per landed request: rows, distinct rows, failures and usability.
select date_save, endpoint, request_key, page,
       count(*) as rows,
       count(distinct (status, body, fetched_at)) as distinct_rows,
       count(distinct case when status <> 200 then (status, body, fetched_at) end) as failures,
       bool_or(status = 200 and json_valid(body)) as usable
from payloads group by date_save, endpoint, request_key, page
