-- The landed responses, one row per distinct row.
select distinct endpoint, request_key, page, status, body, date_save, fetched_at from payloads
