-- Once every response has landed, the live table is the snapshot of all days.
select * from $music_snapshot$
