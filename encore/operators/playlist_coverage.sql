-- Per channel-map artist on the latest day: is the uploads playlist complete enough.
with d as (select max(date_save) as d from payloads),
u as (
  select distinct p.endpoint, p.request_key, p.page, p.date_save, p.body
  from payloads p, d where p.status = 200 and json_valid(p.body) and p.date_save = d.d
),
k as (
  select distinct artist,
         coalesce('user/' || case when username <> 'Null' then username end,
                  'channel/' || case when channel <> 'Null' then channel end) as request_key
  from channel_map
),
st as (
  select request_key from u where endpoint = 'channel_statistics'
  group by request_key having bool_or(coalesce(json_array_length(json_extract(body, '$.items')), 0) > 0)
),
co as (
  select request_key, max(json_extract(body, '$.items')->0->'contentDetails'->'relatedPlaylists'->>'uploads') as uploads
  from u where endpoint = 'channel_content' group by request_key
),
preq as (
  select p.request_key, p.page, bool_or(p.status = 200 and json_valid(p.body)) as usable,
         max(case when p.status = 200 and json_valid(p.body) then coalesce(json_array_length(json_extract(p.body, '$.items')), 0) end) as n
  from payloads p, d where p.endpoint = 'playlist_items' and p.date_save = d.d group by all
),
pst as (select request_key as uploads, bool_or(not usable) as failed, coalesce(sum(n), 0) as items from preq group by all),
c as (
  select k.artist, k.request_key, co.uploads,
         case when co.uploads is null then 0 else coalesce(pst.items, 0) end as items,
         case when co.uploads is null then false else coalesce(pst.failed, false) end as failed
  from k join st on st.request_key = k.request_key
  left join co on co.request_key = k.request_key
  left join pst on pst.uploads = co.uploads
)
select artist, request_key, uploads, items, failed, uploads is null or failed or items < 10 as fallback from c
