-- Working, active staff who joined in local calendar year 2025.
SELECT id, username, date_joined FROM staff
WHERE status_work = 'Работа' AND is_active AND year(timezone('Asia/Novosibirsk', date_joined)) = 2025
