SELECT * FROM upsert_users
