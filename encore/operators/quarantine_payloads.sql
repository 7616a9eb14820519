-- Rejected landed responses with their reason.
with d as (
  select distinct endpoint, request_key, page, status, date_save, fetched_at, body from payloads
),
j as (
  select *, case when status <> 200 then 'status' when not json_valid(body) then 'unparsable' end as reason from d
),
rec as (
  select date_save, endpoint, request_key, page, bool_or(reason is null) as recovered from j group by all
)
select j.endpoint, j.request_key, j.page, j.status, j.date_save, j.fetched_at, j.reason, rec.recovered
from j join rec using (date_save, endpoint, request_key, page)
where j.reason is not null
