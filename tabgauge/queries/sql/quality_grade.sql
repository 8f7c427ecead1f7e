SELECT report_id, count(DISTINCT suite) AS n_suites, count(*) FILTER (priority = 1) AS n_failed,
       coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (priority = 1), '')
           AS failed_checks,
       CASE WHEN n_failed = 0 THEN 'excellent' WHEN n_failed < 3 THEN 'good'
            ELSE 'needs_improvement' END AS grade
FROM logged_checks GROUP BY report_id
