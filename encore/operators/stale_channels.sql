-- Channel-map rows whose lookup finds no channel on the latest day.
with d as (select max(date_save) as d from payloads),
u as (
  select distinct p.request_key, p.body from payloads p, d
  where p.status = 200 and json_valid(p.body) and p.date_save = d.d and p.endpoint = 'channel_statistics'
),
k as (
  select distinct artist,
         coalesce('user/' || case when username <> 'Null' then username end,
                  'channel/' || case when channel <> 'Null' then channel end) as request_key
  from channel_map
),
s as (select request_key, bool_or(coalesce(json_array_length(json_extract(body, '$.items')), 0) > 0) as item from u group by all)
select distinct k.artist, k.request_key,
       case when k.request_key is null then 'no_key' when s.item is null then 'missing' when not s.item then 'unknown' end as reason
from k left join s on s.request_key = k.request_key
where k.request_key is null or s.item is null or not s.item
