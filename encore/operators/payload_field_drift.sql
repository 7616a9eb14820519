-- Fields of usable responses by path and type: in how many responses, and the first and last day.
with landed as (select * from payloads union all by name select * from related_payloads),
u as (
  select date_save, endpoint, request_key, page, any_value(body)::json as body
  from landed where status = 200 and json_valid(body) group by all
),
f as (
  select distinct u.date_save, u.endpoint, u.request_key, u.page,
         regexp_replace(replace(substr(t.fullkey, 3), '"', ''), '\[\d+\]', '[]', 'g') as path,
         case t.type when 'OBJECT' then 'object' when 'ARRAY' then 'array' when 'VARCHAR' then 'string' when 'BOOLEAN' then 'boolean'
                     when 'NULL' then 'null' when 'DOUBLE' then 'decimal' else 'integer' end as type
  from u, json_tree(u.body) t where t.fullkey <> '$'
)
select endpoint, path, type, count(*) as responses, min(date_save) as first_seen, max(date_save) as last_seen from f group by all
