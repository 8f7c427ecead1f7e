SELECT run_id, metric, step, logged_time, value FROM final_points
