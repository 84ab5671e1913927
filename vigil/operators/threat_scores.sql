-- Threat scores for DuckDB, over a relation named user_daily_activity.
-- Exact integer arithmetic: signals in hundredths, the composite in tenths.
-- z-scores use the integer square root found by correcting a double estimate.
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
        sum((avg_login_hour * 100)::BIGINT * (avg_login_hour * 100)::BIGINT) OVER w AS qh,
        (avg_login_hour * 100)::BIGINT AS h
    FROM user_daily_activity
    WINDOW w AS (PARTITION BY user_id
                 ORDER BY date ASC NULLS LAST, employee_name ASC NULLS LAST,
                          department ASC NULLS LAST, week_number ASC NULLS LAST
                 ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
),
moments AS (
    SELECT *,
        (n * qe - se::HUGEINT * se)::HUGEINT AS de,
        (n * daily_events - se)::HUGEINT AS dx,
        (nh * qh - sh::HUGEINT * sh)::HUGEINT AS dh,
        (nh * h - sh)::HUGEINT AS dhx
    FROM framed
),
zparts AS (
    SELECT *,
        40000 * dx * dx * (n - 1) AS znum_e, n * de AS zden_e,
        40000 * dhx * dhx * (nh - 1) AS znum_h, nh * dh AS zden_h
    FROM moments
),
zroots AS (
    SELECT *,
        CASE WHEN n >= 2 AND de > 0 AND dx > 0 THEN
            CASE WHEN znum_e >= 1000000 * zden_e THEN 1000::HUGEINT
                 ELSE floor(sqrt(znum_e::DOUBLE / zden_e::DOUBLE))::HUGEINT END
        END AS k_e,
        CASE WHEN nh >= 2 AND dh > 0 AND h IS NOT NULL THEN
            CASE WHEN znum_h >= 1000000 * zden_h THEN 1000::HUGEINT
                 ELSE floor(sqrt(znum_h::DOUBLE / zden_h::DOUBLE))::HUGEINT END
        END AS k_h
    FROM zparts
),
zfixed AS (
    SELECT *,
        k_e + CASE WHEN k_e < 1000 AND (k_e + 1) * (k_e + 1) * zden_e <= znum_e THEN 1 ELSE 0 END
            - CASE WHEN k_e < 1000 AND k_e * k_e * zden_e > znum_e THEN 1 ELSE 0 END AS r_e,
        k_h + CASE WHEN k_h < 1000 AND (k_h + 1) * (k_h + 1) * zden_h <= znum_h THEN 1 ELSE 0 END
            - CASE WHEN k_h < 1000 AND k_h * k_h * zden_h > znum_h THEN 1 ELSE 0 END AS r_h
    FROM zroots
),
signals AS (
    SELECT *,
        CASE WHEN r_e IS NULL THEN 0 ELSE (r_e + 1) // 2 END AS s1,
        CASE WHEN off_hours_events IS NULL THEN 500
             WHEN no_ > 0 AND 5 * so > no_ THEN least((200 * off_hours_events * no_ + so) // (2 * so), 500)
             ELSE least(80 * off_hours_events, 500) END AS s2,
        CASE WHEN n > 0 AND 10 * sx > 3 * n THEN least((200 * (downloads + exports) * n + sx) // (2 * sx), 500)
             ELSE least(60 * (downloads + exports), 500) END AS s3,
        CASE WHEN nh >= 2 AND dh > 0 AND h IS NULL THEN 500
             WHEN r_h IS NULL THEN 0 ELSE (r_h + 1) // 2 END AS s4,
        CASE WHEN unique_locations > 1 THEN 150 ELSE 0 END AS s5,
        CASE WHEN failed_logins >= 5 THEN 200 WHEN failed_logins >= 3 THEN 150
             WHEN failed_logins >= 1 THEN 80 ELSE 0 END AS s6
    FROM zfixed
),
total AS (
    SELECT *,
        least((2 * (24 * s1 + 30 * s2 + 36 * s3 + 18 * s4 + 20 * s5 + 15 * s6) + 60) // 120, 1000) AS t
    FROM signals
)
SELECT
    user_id, employee_name, department, date, week_number, daily_events, off_hours_events,
    avg_login_hour, downloads, exports, deletes, failed_logins, max_session_min,
    unique_resources, unique_locations, is_insider_threat,
    CASE WHEN n > 0 THEN se::DOUBLE / n END AS baseline_avg_events,
    CASE WHEN no_ > 0 THEN so::DOUBLE / no_ END AS baseline_off_hours,
    CASE WHEN n > 0 THEN sx::DOUBLE / n END AS baseline_exfil,
    CASE WHEN n >= 2 THEN sqrt(de::DOUBLE / (n * (n - 1))) END AS stddev_events,
    CASE WHEN nh > 0 THEN sh::DOUBLE / (100 * nh) END AS baseline_avg_hour,
    CASE WHEN nh >= 2 THEN sqrt(dh::DOUBLE / (nh * (nh - 1))) / 100 END AS stddev_hour,
    (s1::DECIMAL(18, 0) * 0.01::DECIMAL(3, 2))::DECIMAL(3, 2) AS access_spike_score,
    (s2::DECIMAL(18, 0) * 0.01::DECIMAL(3, 2))::DECIMAL(3, 2) AS off_hours_score,
    (s3::DECIMAL(18, 0) * 0.01::DECIMAL(3, 2))::DECIMAL(3, 2) AS exfil_score,
    (s4::DECIMAL(18, 0) * 0.01::DECIMAL(3, 2))::DECIMAL(3, 2) AS time_shift_score,
    (s5::DECIMAL(18, 0) * 0.01::DECIMAL(3, 2))::DECIMAL(3, 2) AS multi_location_score,
    (s6::DECIMAL(18, 0) * 0.01::DECIMAL(3, 2))::DECIMAL(3, 2) AS failed_login_score,
    (t::DECIMAL(18, 0) * 0.1::DECIMAL(2, 1))::DECIMAL(4, 1) AS threat_score,
    CASE WHEN t >= 700 THEN 'CRITICAL' WHEN t >= 400 THEN 'HIGH' WHEN t >= 200 THEN 'MEDIUM' ELSE 'LOW' END
        AS threat_tier
FROM total
WHERE n > 0
