SELECT name, '*** email protegido ***' AS email,
       CASE WHEN phone IS NULL THEN NULL ELSE substr(phone, 1, 6) || '-****' END AS phone
FROM users ORDER BY name
