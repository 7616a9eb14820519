-- Ambiguous registry identities.
with r as (select distinct name, name_common, id from registry)
select 'name_common' as kind, name_common as value, count(distinct id) as n from r group by name_common having count(distinct id) > 1
union all
select 'id' as kind, id as value, count(distinct name_common) as n from r group by id having count(distinct name_common) > 1
