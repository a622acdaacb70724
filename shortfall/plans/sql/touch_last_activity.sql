-- Latest request time per staff member, else the stored value.
SELECT s.id, coalesce((SELECT max(ts) FROM page_requests r WHERE r.user_id = s.id), s.last_input_main) AS last_input_main FROM staff s
