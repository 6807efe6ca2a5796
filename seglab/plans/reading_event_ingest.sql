-- Events with a valid day, one per event number, the day typed.
SELECT DISTINCT ON (event_id) event_id, member_code, book_code, try_strptime(event_day, '%Y-%m-%d')::DATE AS event_day,
       action, media_format, age, age_range, gender, privilege_code, loaded_at
FROM reading_events
WHERE regexp_full_match(event_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(event_day, '%Y-%m-%d') IS NOT NULL
