-- One change-log row per change number.
SELECT DISTINCT ON (change_id) issue_key, field, from_status, to_status, changed_at, change_id, author_id, ingested_at FROM changelog
