-- Contact, away flag and whole minutes since last activity as of 2026-01-01 00:00 UTC.
SELECT id,
  CASE WHEN coalesce(phone_number, '') <> '' THEN phone_number WHEN coalesce(telegram, '') <> '' THEN '@' || telegram END AS contact,
  coalesce(status_work, '') <> '' AND status_work <> 'Работа' AS away, status_work,
  floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(last_input_main)) / 60000000.0)::BIGINT AS minutes_since_activity
FROM staff
