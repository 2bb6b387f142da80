SELECT table_name AS entity, column_name AS field FROM information_schema.columns
