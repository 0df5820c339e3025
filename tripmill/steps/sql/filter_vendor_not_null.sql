SELECT * FROM ${project_rename} WHERE vendorid IS NOT NULL
