SELECT * FROM clients
