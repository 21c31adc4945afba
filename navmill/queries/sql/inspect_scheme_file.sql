WITH cells AS (
    UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM scheme_master)
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
SELECT column_name,
    count(*) AS total_rows,
    count(*) FILTER (cell IN (FROM missing_markers)) AS missing_count,
    row_number() OVER (
        ORDER BY count(*) FILTER (cell IN (FROM missing_markers)) DESC, column_name) AS position
FROM cells
GROUP BY column_name
