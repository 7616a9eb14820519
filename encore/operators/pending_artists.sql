-- Normalised roster names the registry does not hold.
select distinct replace(lower(regexp_replace(artists, '^\x{FEFF}', '')), ' ', '') as artists
from roster where artists is not null
except
select replace(lower(regexp_replace(name, '^\x{FEFF}', '')), ' ', '') from registry
