WITH results AS (
    SELECT dataset, report_id, suite, check_name, min(checked_at) AS checked_at,
           min(if(priority IN (1, 2), priority, 3)) AS priority
    FROM check_log WHERE dataset IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (priority), ['fail', 'warn', 'pass'][priority] AS status,
       lag(report_id) OVER history AS previous_report_id,
       ['fail', 'warn', 'pass'][lag(priority) OVER history] AS previous_status
FROM results
WINDOW history AS (PARTITION BY dataset, suite, check_name ORDER BY checked_at, report_id)
QUALIFY priority < lag(priority) OVER history
