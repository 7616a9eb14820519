-- First search hit per search response and whether it matches the searched name.
with u as (
  select distinct date_save, request_key, page, body
  from payloads where status = 200 and json_valid(body) and endpoint = 'search'
),
h as (
  select date_save, request_key, json_extract(body, '$.artists.items') as items from u
)
select date_save, request_key,
       coalesce(json_array_length(items), 0)::int as hits,
       items->0->>'id' as first_id, items->0->>'name' as first_name,
       case when coalesce(json_array_length(items), 0) = 0 then null
            else replace(lower(items->0->>'name'), ' ', '') = request_key end as match
from h
