-- The registry after resolving pending roster names with the latest day's search responses.
with d as (select max(date_save) as d from payloads),
pending as (
  select distinct replace(lower(regexp_replace(artists, '^\x{FEFF}', '')), ' ', '') as p from roster where artists is not null
  except
  select replace(lower(regexp_replace(name, '^\x{FEFF}', '')), ' ', '') from registry
),
u as (
  select distinct p.request_key, p.page, p.body from payloads p, d
  where p.status = 200 and json_valid(p.body) and p.date_save = d.d and p.endpoint = 'search'
),
hits as (
  select json_extract(body, '$.artists.items')->0->>'name' as name, request_key as name_common,
         json_extract(body, '$.artists.items')->0->>'id' as id
  from u where coalesce(json_array_length(json_extract(body, '$.artists.items')), 0) > 0
)
select distinct name, name_common, id from registry
union
select name, name_common, id from hits where name_common in (select p from pending)
