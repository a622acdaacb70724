-- Staff where both terms 'анна' and '+7000' occur (any case) in a name, login, e-mail, phone or handle.
SELECT id, username FROM staff
WHERE (coalesce(contains(lower(username), 'анна'), false) OR coalesce(contains(lower(email), 'анна'), false) OR coalesce(contains(lower(first_name), 'анна'), false)
       OR coalesce(contains(lower(last_name), 'анна'), false) OR coalesce(contains(lower(phone_number), 'анна'), false) OR coalesce(contains(lower(telegram), 'анна'), false))
  AND (coalesce(contains(lower(username), '+7000'), false) OR coalesce(contains(lower(email), '+7000'), false) OR coalesce(contains(lower(first_name), '+7000'), false)
       OR coalesce(contains(lower(last_name), '+7000'), false) OR coalesce(contains(lower(phone_number), '+7000'), false) OR coalesce(contains(lower(telegram), '+7000'), false))
