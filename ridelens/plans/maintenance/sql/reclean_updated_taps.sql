WITH earlier AS ${clean_fare_taps}, later AS ${updated_clean_taps}
SELECT 'removed' AS change, * FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
UNION ALL
SELECT 'added', * FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
