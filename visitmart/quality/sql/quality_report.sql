-- uses: staging_verdicts, mart_verdicts
SELECT phase, if(bool_or(status = 'fail' AND severity = 'error'), 'fail', 'pass') AS status, count(*) AS check_count,
       count(*) FILTER (status = 'fail' AND severity = 'error') AS failed_error_checks,
       count(*) FILTER (status = 'fail' AND severity = 'warning') AS failed_warning_checks
FROM (SELECT 'staging' AS phase, * FROM staging_verdicts UNION ALL SELECT 'marts', * FROM mart_verdicts)
GROUP BY phase
