-- All staff accounts without passwords.
SELECT id, username, email, full_name, role, is_active, last_login, created_at FROM users
