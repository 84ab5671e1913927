-- Trailing baselines for DuckDB over a relation named user_daily_activity: every daily row
-- with means and sample deviations of up to 14 earlier rows of the same user, from exact
-- integer sums (mean S / n, sample variance (n Q - S^2) / (n (n - 1))).
WITH framed AS (
    SELECT *,
        count(daily_events) OVER w AS n,
        sum(daily_events) OVER w AS se,
        sum(daily_events::HUGEINT * daily_events) OVER w AS qe,
        count(off_hours_events) OVER w AS no_,
        sum(off_hours_events) OVER w AS so,
        sum(downloads + exports) OVER w AS sx,
        count(avg_login_hour) OVER w AS nh,
        sum((avg_login_hour * 100)::BIGINT) OVER w AS sh,
        sum((avg_login_hour * 100)::BIGINT * (avg_login_hour * 100)::BIGINT) OVER w AS qh
    FROM user_daily_activity
    WINDOW w AS (PARTITION BY user_id
                 ORDER BY date ASC NULLS LAST, employee_name ASC NULLS LAST,
                          department ASC NULLS LAST, week_number ASC NULLS LAST
                 ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT
    user_id, employee_name, department, date, week_number, daily_events, off_hours_events,
    avg_login_hour, downloads, exports, deletes, failed_logins, max_session_min,
    unique_resources, unique_locations, is_insider_threat,
    CASE WHEN n > 0 THEN se::DOUBLE / n END AS baseline_avg_events,
    CASE WHEN no_ > 0 THEN so::DOUBLE / no_ END AS baseline_off_hours,
    CASE WHEN n > 0 THEN sx::DOUBLE / n END AS baseline_exfil,
    CASE WHEN n >= 2 THEN sqrt((n * qe - se::HUGEINT * se)::DOUBLE / (n * (n - 1))) END AS stddev_events,
    CASE WHEN nh > 0 THEN sh::DOUBLE / (100 * nh) END AS baseline_avg_hour,
    CASE WHEN nh >= 2 THEN sqrt((nh * qh - sh::HUGEINT * sh)::DOUBLE / (nh * (nh - 1))) / 100 END AS stddev_hour
FROM framed
