SELECT * FROM /*panel*/ p WHERE date_id NOT IN (1, 3)
