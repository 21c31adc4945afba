SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scheme_master)) AS duplicate_rows
FROM scheme_master
