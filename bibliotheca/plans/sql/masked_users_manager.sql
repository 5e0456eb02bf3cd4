SELECT name, '*** email protegido ***' AS email, '***-***-****' AS phone FROM users ORDER BY name
