-- Staff by last name, first name, id.
SELECT row_number() OVER (ORDER BY last_name, first_name, id) AS rank, id, username, last_name, first_name FROM staff
