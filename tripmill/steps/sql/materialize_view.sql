SELECT * FROM ${declared_green_trips} WHERE vendorid IS NULL
