SELECT report_id, suite, count(*) FILTER (priority = 3) AS n_passed,
       count(*) FILTER (priority = 2) AS n_warnings, count(*) FILTER (priority = 1) AS n_failed
FROM logged_checks GROUP BY ALL
