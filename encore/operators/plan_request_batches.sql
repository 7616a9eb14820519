-- Batches of 50 distinct registry ids in ascending order.
with ids as (select distinct id from registry where id is not null),
k as (select id, row_number() over (order by id) as k from ids)
select ((k - 1) // 50)::bigint as batch, string_agg(id, ',' order by id) as request_key, count(*)::int as n
from k group by all
