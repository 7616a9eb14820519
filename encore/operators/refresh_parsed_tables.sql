-- Every non-null element of the lists in usable responses, by its place, id and name.
with landed as (select * from payloads union all by name select * from related_payloads),
u as (
  select date_save, endpoint, request_key, page, any_value(body) as body
  from landed where status = 200 and json_valid(body) group by all
),
l as (
  select *, case when endpoint = 'search' then json_extract(body, '$.artists.items')
                 when endpoint in ('artists', 'related_artists') then json_extract(body, '$.artists')
                 when endpoint = 'albums' then json_extract(body, '$.albums')
                 when endpoint in ('top_tracks', 'tracks') then json_extract(body, '$.tracks')
                 else json_extract(body, '$.items') end as items
  from u
),
e as (
  select date_save, endpoint, request_key, page, unnest(range(json_array_length(items)::bigint)) as pos, items from l
)
select date_save, endpoint, request_key, page, pos::int as pos,
       case when endpoint = 'playlist_items' then items->pos->'snippet'->'resourceId'->>'videoId' else items->pos->>'id' end as entity_id,
       coalesce(items->pos->>'name', items->pos->'snippet'->>'title') as name
from e where json_type(items->pos) <> 'NULL'
