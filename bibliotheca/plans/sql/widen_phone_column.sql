SELECT id, phone, CAST(length(phone) AS INTEGER) AS length FROM users WHERE length(phone) > 18
