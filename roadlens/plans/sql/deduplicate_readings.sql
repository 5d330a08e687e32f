-- readings from _deduplicated.sql
SELECT * FROM readings
