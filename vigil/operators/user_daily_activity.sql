-- Daily activity rollup of the access log, for DuckDB over a view named access_logs.
-- One row per (user_id, employee_name, department, date, week_number) of unique events.
SELECT
    user_id, employee_name, department, date, week_number,
    count(*)::BIGINT AS daily_events,
    sum(is_off_hours)::BIGINT AS off_hours_events,
    CASE WHEN count(hour_of_day) > 0 THEN
        (((200 * sum(hour_of_day)::BIGINT + count(hour_of_day)) // (2 * count(hour_of_day)))::DECIMAL(18, 0)
            * 0.01::DECIMAL(3, 2))::DECIMAL(4, 2)
    END AS avg_login_hour,
    count(*) FILTER (WHERE action_type = 'DOWNLOAD')::BIGINT AS downloads,
    count(*) FILTER (WHERE action_type = 'EXPORT')::BIGINT AS exports,
    count(*) FILTER (WHERE action_type = 'DELETE')::BIGINT AS deletes,
    count(*) FILTER (WHERE action_type = 'FAILED_LOGIN')::BIGINT AS failed_logins,
    max(session_duration_min) AS max_session_min,
    count(DISTINCT resource_accessed)::BIGINT AS unique_resources,
    count(DISTINCT location)::BIGINT AS unique_locations,
    max(is_insider_threat) AS is_insider_threat
FROM (SELECT DISTINCT * FROM access_logs) AS events
GROUP BY user_id, employee_name, department, date, week_number
