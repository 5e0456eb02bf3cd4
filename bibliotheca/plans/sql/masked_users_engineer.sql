SELECT name, email, phone FROM users ORDER BY name
