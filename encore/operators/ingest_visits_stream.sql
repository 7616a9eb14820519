-- The crawled pages, one row per distinct row.
select distinct kind, artist, pos, url, html, date_save, visited_at from visits
