-- Distinct dates of the old snapshot history.
select distinct coalesce(
  case when regexp_full_match(date, '\d{2}/\d{2}/\d{4}') then try_strptime(date, '%d/%m/%Y')::date end,
  case when regexp_full_match(date, '\d{2}/\d{2}/\d{2}') then (try_strptime(date, '%d/%m/%y'))::date end) as date_save
from legacy_snapshots
where coalesce(
  case when regexp_full_match(date, '\d{2}/\d{2}/\d{4}') then try_strptime(date, '%d/%m/%Y')::date end,
  case when regexp_full_match(date, '\d{2}/\d{2}/\d{2}') then (try_strptime(date, '%d/%m/%y'))::date end) is not null
