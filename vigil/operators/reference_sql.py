"""Reference SQL (DuckDB dialect) for the reports, used to test the Spark jobs.

Each constant states what one job returns as a plain SQL query over the
relations ``access_logs``, ``sites``, ``resource_catalog``, ``dept_calendar``
and the two derived relations ``user_daily_activity`` and ``threat_scores``
(see :func:`with_base`). Scores are compared as integer tenths, as the jobs do.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

USER_DAILY_ACTIVITY_SQL = (_HERE / "user_daily_activity.sql").read_text()
THREAT_SCORES_SQL = (_HERE / "threat_scores.sql").read_text()
ROLLING_BASELINE_SQL = (_HERE / "rolling_baseline.sql").read_text()


def with_base(query: str, lookback: int = 14) -> str:
    """Prefix ``query`` with the daily rollup and the scores as named subqueries."""
    scores = THREAT_SCORES_SQL.replace("ROWS BETWEEN 14 PRECEDING", f"ROWS BETWEEN {lookback} PRECEDING")
    return (f"WITH user_daily_activity AS ({USER_DAILY_ACTIVITY_SQL}\n),\n"
            f"threat_scores AS ({scores}\n)\nSELECT * FROM (\n{query}\n) AS result")


_ORDER = ("date ASC NULLS LAST, employee_name ASC NULLS LAST, department ASC NULLS LAST, "
          "week_number ASC NULLS LAST")

EVENTS = "(SELECT DISTINCT * FROM access_logs)"

TOP_USERS_SQL = """
SELECT user_id, employee_name, department, max(threat_score) AS peak_threat_score,
       max(threat_tier) AS peak_tier,
       CASE WHEN max(threat_score) >= 70 THEN 'CRITICAL' WHEN max(threat_score) >= 40 THEN 'HIGH'
            WHEN max(threat_score) >= 20 THEN 'MEDIUM' ELSE 'LOW' END AS peak_severity,
       max(is_insider_threat) AS is_insider_threat
FROM threat_scores GROUP BY user_id, employee_name, department
ORDER BY peak_threat_score DESC, user_id ASC NULLS LAST, employee_name ASC NULLS LAST, department ASC NULLS LAST
LIMIT 10
"""

PEAK_SCORES_SQL = """
SELECT user_id, employee_name, max(threat_score) AS peak_score, max(threat_tier) AS peak_tier
FROM threat_scores GROUP BY user_id, employee_name
ORDER BY peak_score DESC, user_id ASC NULLS LAST, employee_name ASC NULLS LAST LIMIT 10
"""

TOP_FLAGGED_USERS_SQL = """
SELECT user_id, employee_name, max(threat_score) AS max_threat_score, max(is_insider_threat) AS is_insider_threat
FROM threat_scores GROUP BY user_id, employee_name
ORDER BY max_threat_score DESC, user_id ASC NULLS LAST, employee_name ASC NULLS LAST LIMIT 10
"""

_MEAN = "(((2 * sum({t}) + count({t})) // (2 * count({t})))::DECIMAL(18,0) * 0.1)::DECIMAL(4,1)"
_T = "(threat_score * 10)::BIGINT"

POPULATION_SEPARATION_SQL = f"""
SELECT CASE WHEN is_insider_threat = 1 THEN 'Insider Threat' ELSE 'Normal User' END AS user_group,
       count(DISTINCT user_id) AS user_count,
       {_MEAN.format(t=_T)} AS avg_daily_score,
       max(threat_score) AS max_daily_score, min(threat_score) AS min_daily_score
FROM threat_scores GROUP BY 1
"""

_LABEL_MEANS = (
    "CASE WHEN count(*) FILTER (WHERE is_insider_threat = 1) > 0 THEN "
    "(((2 * sum({t}) FILTER (WHERE is_insider_threat = 1) + count(*) FILTER (WHERE is_insider_threat = 1)) "
    "// (2 * count(*) FILTER (WHERE is_insider_threat = 1)))::DECIMAL(18,0) * 0.1)::DECIMAL(4,1) END "
    "AS avg_threat_score_insiders, "
    "CASE WHEN count(*) FILTER (WHERE is_insider_threat = 0) > 0 THEN "
    "(((2 * sum({t}) FILTER (WHERE is_insider_threat = 0) + count(*) FILTER (WHERE is_insider_threat = 0)) "
    "// (2 * count(*) FILTER (WHERE is_insider_threat = 0)))::DECIMAL(18,0) * 0.1)::DECIMAL(4,1) END "
    "AS avg_threat_score_normal"
).format(t=_T)

WEEKLY_ESCALATION_SQL = f"""
SELECT week_number, {_LABEL_MEANS}
FROM threat_scores GROUP BY week_number ORDER BY week_number ASC NULLS LAST
"""

WEEKLY_ESCALATION_BY_YEAR_SQL = f"""
SELECT isoyear(date)::INTEGER AS iso_year, week(date)::INTEGER AS iso_week, {_LABEL_MEANS}
FROM threat_scores WHERE date IS NOT NULL GROUP BY 1, 2
"""

TIER_DISTRIBUTION_SQL = """
WITH peaks AS (
    SELECT user_id, employee_name, max(threat_score) AS peak_threat_score FROM threat_scores
    GROUP BY user_id, employee_name),
tiers AS (
    SELECT *, CASE WHEN peak_threat_score >= 70 THEN 'CRITICAL' WHEN peak_threat_score >= 40 THEN 'HIGH'
                   WHEN peak_threat_score >= 20 THEN 'MEDIUM' ELSE 'LOW' END AS peak_severity FROM peaks)
SELECT user_id, employee_name, peak_threat_score, peak_severity,
       count(*) OVER (PARTITION BY peak_severity) AS users_in_tier
FROM tiers
"""

SCORE_TIMELINE_SQL = f"""
SELECT user_id, employee_name, date, sum({_T})::DOUBLE / (10 * count(*)) AS avg_threat_score
FROM threat_scores WHERE is_insider_threat = 1 GROUP BY user_id, employee_name, date
"""

ACCESS_HEATMAP_SQL = f"""
SELECT day_of_week, hour_of_day, count(*) AS events FROM {EVENTS} e
WHERE is_insider_threat = 1 GROUP BY day_of_week, hour_of_day
"""

OFF_HOURS_TOTALS_SQL = """
SELECT user_id, employee_name, sum(off_hours_events)::BIGINT AS off_hours_events
FROM threat_scores WHERE is_insider_threat = 1 GROUP BY user_id, employee_name
"""

EXFIL_TOTALS_SQL = """
SELECT user_id, employee_name, sum(downloads + exports)::BIGINT AS total_exfil_actions
FROM threat_scores WHERE is_insider_threat = 1 GROUP BY user_id, employee_name
"""

FLAGGED_DAYS_SQL = """
SELECT user_id, employee_name, department, date, week_number, threat_score, threat_tier,
       access_spike_score, off_hours_score, exfil_score, time_shift_score, multi_location_score,
       failed_login_score, is_insider_threat
FROM threat_scores WHERE threat_score >= 40
"""

SCORE_CONTRIBUTIONS_SQL = """
SELECT user_id, employee_name, department, date, week_number, signal, signal_score,
       signal_score::DOUBLE * factor AS points
FROM (
    SELECT user_id, employee_name, department, date, week_number, 'access_spike' AS signal, access_spike_score AS signal_score, 4.0 AS factor FROM threat_scores
    UNION ALL SELECT user_id, employee_name, department, date, week_number, 'off_hours', off_hours_score, 5.0 FROM threat_scores
    UNION ALL SELECT user_id, employee_name, department, date, week_number, 'exfil', exfil_score, 6.0 FROM threat_scores
    UNION ALL SELECT user_id, employee_name, department, date, week_number, 'time_shift', time_shift_score, 3.0 FROM threat_scores
    UNION ALL SELECT user_id, employee_name, department, date, week_number, 'multi_location', multi_location_score, 10.0 / 3 FROM threat_scores
    UNION ALL SELECT user_id, employee_name, department, date, week_number, 'failed_login', failed_login_score, 2.5 FROM threat_scores
) u
"""

ESCALATION_LEAD_TIME_SQL = """
WITH f AS (
    SELECT user_id,
           min(date) FILTER (WHERE threat_score >= 20) AS first_medium_date,
           min(date) FILTER (WHERE threat_score >= 40) AS first_high_date,
           min(date) FILTER (WHERE threat_score >= 70) AS first_critical_date,
           max(is_insider_threat) AS is_insider_threat
    FROM threat_scores WHERE date IS NOT NULL GROUP BY user_id)
SELECT user_id, first_medium_date, first_high_date, first_critical_date,
       (first_high_date - first_medium_date)::INTEGER AS days_medium_to_high,
       (first_critical_date - first_high_date)::INTEGER AS days_high_to_critical,
       is_insider_threat
FROM f
"""

PERIOD_UPLIFT_SQL = """
WITH d AS (SELECT * FROM user_daily_activity WHERE date IS NOT NULL),
s AS (SELECT max(date) - 29 AS split FROM d),
g AS (
    SELECT user_id,
           count(*) FILTER (WHERE date < split) AS rows_before,
           count(*) FILTER (WHERE date >= split) AS rows_after,
           sum(off_hours_events) FILTER (WHERE date >= split) AS oa,
           count(off_hours_events) FILTER (WHERE date >= split) AS noa,
           sum(off_hours_events) FILTER (WHERE date < split) AS ob,
           count(off_hours_events) FILTER (WHERE date < split) AS nob,
           sum(downloads + exports) FILTER (WHERE date >= split) AS xa,
           count(*) FILTER (WHERE date >= split) AS nxa,
           sum(downloads + exports) FILTER (WHERE date < split) AS xb,
           count(*) FILTER (WHERE date < split) AS nxb,
           max(is_insider_threat) AS is_insider_threat
    FROM d, s GROUP BY user_id)
SELECT user_id, rows_before, rows_after,
       CASE WHEN noa > 0 AND nob > 0 AND ob <> 0 THEN (oa * nob)::DOUBLE / (noa * ob) END AS off_hours_uplift,
       CASE WHEN nxa > 0 AND nxb > 0 AND xb <> 0 THEN (xa * nxb)::DOUBLE / (nxa * xb) END AS exfil_uplift,
       is_insider_threat
FROM g WHERE rows_before > 0 AND rows_after > 0
"""

SIGNAL_DISCRIMINATION_SQL = """
WITH u AS (
    SELECT 'access_spike' AS signal, (access_spike_score * 100)::BIGINT AS v, is_insider_threat AS l FROM threat_scores
    UNION ALL SELECT 'off_hours', (off_hours_score * 100)::BIGINT, is_insider_threat FROM threat_scores
    UNION ALL SELECT 'exfil', (exfil_score * 100)::BIGINT, is_insider_threat FROM threat_scores
    UNION ALL SELECT 'time_shift', (time_shift_score * 100)::BIGINT, is_insider_threat FROM threat_scores
    UNION ALL SELECT 'multi_location', (multi_location_score * 100)::BIGINT, is_insider_threat FROM threat_scores
    UNION ALL SELECT 'failed_login', (failed_login_score * 100)::BIGINT, is_insider_threat FROM threat_scores),
g AS (SELECT signal, sum(v) FILTER (WHERE l = 1) AS s1, count(*) FILTER (WHERE l = 1) AS n1,
             sum(v) FILTER (WHERE l = 0) AS s0, count(*) FILTER (WHERE l = 0) AS n0 FROM u GROUP BY signal)
SELECT signal,
       CASE WHEN n1 > 0 THEN s1::DOUBLE / (100 * n1) END AS insider_mean,
       CASE WHEN n0 > 0 THEN s0::DOUBLE / (100 * n0) END AS normal_mean,
       CASE WHEN n1 > 0 AND n0 > 0 THEN (s1 * n0 - s0 * n1)::DOUBLE / (n1 * n0 * 100) END AS difference
FROM g
"""

_PEAKS = f"""
peaks AS (SELECT user_id, max({_T}) AS p, coalesce(max(is_insider_threat) = 1, false) AS ins
          FROM threat_scores GROUP BY user_id)"""

SEPARATION_GAP_SQL = f"""
WITH {_PEAKS},
a AS (
    SELECT count(*) FILTER (WHERE ins) AS insiders, count(*) FILTER (WHERE NOT ins) AS normals,
           min(p) FILTER (WHERE ins) AS lo, max(p) FILTER (WHERE NOT ins) AS hi,
           CASE WHEN count(*) FILTER (WHERE NOT ins) >= 2 THEN
                sqrt((count(*) FILTER (WHERE NOT ins) * sum(p::HUGEINT * p) FILTER (WHERE NOT ins)
                      - sum(p) FILTER (WHERE NOT ins) * sum(p) FILTER (WHERE NOT ins))::DOUBLE
                     / (count(*) FILTER (WHERE NOT ins) * (count(*) FILTER (WHERE NOT ins) - 1))) / 10 END AS sd,
           count(*) FILTER (WHERE NOT ins AND p >= 700) AS false_positives,
           count(*) FILTER (WHERE ins AND p < 700) AS misses
    FROM peaks)
SELECT insiders, normals, (lo * 0.1)::DECIMAL(4,1) AS lowest_insider_peak,
       (hi * 0.1)::DECIMAL(4,1) AS highest_normal_peak, ((lo - hi) * 0.1)::DECIMAL(4,1) AS gap_points,
       sd AS normal_peak_stddev, CASE WHEN sd > 0 THEN ((lo - hi) / 10.0) / sd END AS gap_in_stddevs,
       false_positives, misses
FROM a
"""

SIGNAL_COOCCURRENCE_SQL = """
WITH f AS (
    SELECT threat_score >= 40 AS flagged,
           threat_score >= 40 AND exfil_score >= 2 AND coalesce(off_hours_events >= 1, false) AS co,
           is_insider_threat = 1 AS ins
    FROM threat_scores)
SELECT 'all' AS population, count(*) FILTER (WHERE flagged) AS flagged_days,
       count(*) FILTER (WHERE co) AS cooccurring_days,
       CASE WHEN count(*) FILTER (WHERE flagged) > 0 THEN
            (count(*) FILTER (WHERE co))::DOUBLE / count(*) FILTER (WHERE flagged) END AS share
FROM f
UNION ALL
SELECT 'insider', count(*) FILTER (WHERE flagged AND ins), count(*) FILTER (WHERE co AND ins),
       CASE WHEN count(*) FILTER (WHERE flagged AND ins) > 0 THEN
            (count(*) FILTER (WHERE co AND ins))::DOUBLE / count(*) FILTER (WHERE flagged AND ins) END
FROM f
"""

LATE_MULTI_LOCATION_SQL = """
WITH m AS (SELECT max(date) AS last FROM user_daily_activity),
g AS (
    SELECT user_id,
           count(*) FILTER (WHERE date BETWEEN last - 13 AND last AND unique_locations > 1) AS multi_location_days,
           count(*) FILTER (WHERE date BETWEEN last - 13 AND last) AS active_rows,
           max(is_insider_threat) AS is_insider_threat
    FROM user_daily_activity, m GROUP BY user_id)
SELECT * FROM g WHERE active_rows > 0
"""

ROLLING_ALERTS_SQL = """
WITH d AS (
    SELECT user_id, date, sum((threat_score * 10)::BIGINT) AS s, count(*) AS n
    FROM {source} WHERE date IS NOT NULL GROUP BY user_id, date),
w AS (
    SELECT user_id, date,
           sum(s) OVER (PARTITION BY user_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS ws,
           sum(n) OVER (PARTITION BY user_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS wn
    FROM d)
SELECT user_id, date, ws::DOUBLE / (10 * wn) AS rolling_avg_score, wn::BIGINT AS scored_rows
FROM w WHERE ws > 400 * wn
"""

CALENDAR_SUPPRESSION_SQL = """
SELECT * FROM threat_scores t
WHERE NOT EXISTS (
    SELECT 1 FROM dept_calendar c
    WHERE c.department = t.department AND c.start_date IS NOT NULL AND c.end_date IS NOT NULL
      AND c.start_date <= c.end_date AND t.date BETWEEN c.start_date AND c.end_date)
"""

ALERT_LEAD_TIME_SQL = """
WITH alerts AS ({alerts}),
a AS (SELECT user_id, min(date) AS first_alert_date FROM alerts GROUP BY user_id),
s AS (SELECT user_id, min(date) FILTER (WHERE threat_score >= 70 AND date IS NOT NULL) AS first_critical_date,
             max(is_insider_threat) AS is_insider_threat FROM threat_scores GROUP BY user_id)
SELECT a.user_id, first_alert_date, first_critical_date,
       (first_critical_date - first_alert_date)::INTEGER AS lead_days, is_insider_threat
FROM a LEFT JOIN s USING (user_id)
"""

KEY_VIOLATIONS_SQL = """
SELECT 'duplicate_log_id' AS rule, coalesce(sum(c), 0)::BIGINT AS n_rows, count(*) AS n_keys
FROM (SELECT log_id, count(*) AS c FROM access_logs WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1)
UNION ALL SELECT 'null_log_id', count(*) FILTER (WHERE log_id IS NULL), 0 FROM access_logs
UNION ALL SELECT 'null_user_id', count(*) FILTER (WHERE user_id IS NULL), 0 FROM access_logs
"""

LOAD_CHECK_SQL = f"""
SELECT count(*) AS total_logs, count(DISTINCT user_id) AS unique_users, min(date) AS start_date,
       max(date) AS end_date FROM {EVENTS} e
"""

DATASET_PROFILE_SQL = f"""
SELECT count(*) AS total_logs, count(DISTINCT user_id) AS unique_users,
       sum(is_insider_threat)::BIGINT AS insider_threat_logs,
       count(DISTINCT user_id) FILTER (WHERE is_insider_threat = 1) AS insider_threat_users,
       min(date) AS start_date, max(date) AS end_date FROM {EVENTS} e
"""

TIME_FEATURES_SQL = f"""
SELECT log_id, CAST(timestamp AS DATE) AS date, hour(timestamp)::INTEGER AS hour_of_day,
       dayname(timestamp) AS day_of_week, weekofyear(timestamp)::INTEGER AS week_number,
       CASE WHEN timestamp IS NULL THEN NULL WHEN hour(timestamp) < 7 OR hour(timestamp) > 19 THEN 1 ELSE 0 END
           AS is_off_hours,
       CASE WHEN timestamp IS NULL THEN NULL WHEN isodow(timestamp) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM {EVENTS} e
"""

TIME_FEATURE_MISMATCHES_SQL = f"""
WITH f AS ({TIME_FEATURES_SQL}),
p AS (SELECT e.log_id, e.date AS s_date, f.date AS d_date, e.hour_of_day AS s_hour, f.hour_of_day AS d_hour,
             e.day_of_week AS s_dow, f.day_of_week AS d_dow, e.week_number AS s_week, f.week_number AS d_week,
             e.is_off_hours AS s_off, f.is_off_hours AS d_off, e.is_weekend AS s_we, f.is_weekend AS d_we
      FROM {EVENTS} e JOIN f USING (log_id))
SELECT * FROM (
    SELECT log_id, 'date' AS column_name, strftime(s_date, '%Y-%m-%d') AS stored_value,
           strftime(d_date, '%Y-%m-%d') AS derived_value FROM p
    UNION ALL SELECT log_id, 'hour_of_day', s_hour::VARCHAR, d_hour::VARCHAR FROM p
    UNION ALL SELECT log_id, 'day_of_week', s_dow, d_dow FROM p
    UNION ALL SELECT log_id, 'week_number', s_week::VARCHAR, d_week::VARCHAR FROM p
    UNION ALL SELECT log_id, 'is_off_hours', s_off::VARCHAR, d_off::VARCHAR FROM p
    UNION ALL SELECT log_id, 'is_weekend', s_we::VARCHAR, d_we::VARCHAR FROM p)
WHERE stored_value IS NOT NULL AND derived_value IS NOT NULL AND stored_value <> derived_value
"""

_COLUMNS = ("log_id", "user_id", "employee_name", "department", "role", "timestamp", "date", "hour_of_day",
            "day_of_week", "week_number", "resource_accessed", "action_type", "location", "session_duration_min",
            "is_off_hours", "is_weekend", "is_insider_threat")

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows, count(*) AS total_rows "
    f"FROM {EVENTS} e" for c in _COLUMNS)

# Unicode white space, in RE2 syntax.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

ACTION_TYPE_AUDIT_SQL = f"""
WITH c AS (SELECT action_type, count(*) AS events FROM {EVENTS} e GROUP BY action_type),
n AS (SELECT *, coalesce(action_type IN ('DOWNLOAD', 'EXPORT', 'DELETE', 'FAILED_LOGIN'), false) AS counted,
             upper(regexp_replace(action_type, '^{_WS}+|{_WS}+$', '', 'g')) AS folded
      FROM c)
SELECT action_type, events, counted,
       CASE WHEN NOT counted AND folded IN ('DOWNLOAD', 'EXPORT', 'DELETE', 'FAILED_LOGIN') THEN folded END
           AS near_match
FROM n
"""

UNMATCHED_LOCATIONS_SQL = f"""
SELECT location, count(*) AS events, count(DISTINCT user_id) AS users FROM {EVENTS} e
WHERE location IS NOT NULL AND location NOT IN (SELECT location FROM sites WHERE location IS NOT NULL)
GROUP BY location
"""

IDENTITY_CONFLICTS_SQL = f"""
WITH p AS (SELECT user_id, date, employee_name, department, count(*) AS c FROM {EVENTS} e
           WHERE date IS NOT NULL GROUP BY ALL)
SELECT user_id, date, count(*) AS identities, sum(c)::BIGINT AS events FROM p GROUP BY user_id, date
HAVING count(*) > 1
"""

RESOURCE_BREADTH_SQL = """
WITH u AS (SELECT user_id, count(DISTINCT resource_accessed) AS r, max(is_insider_threat) AS l
           FROM access_logs GROUP BY user_id)
SELECT CASE WHEN l = 1 THEN 'Insider Threat' ELSE 'Normal User' END AS user_group, count(*) AS users,
       avg(r) AS avg_distinct_resources
FROM u GROUP BY 1
"""

SENSITIVE_CATEGORY_BREADTH_SQL = f"""
WITH e AS {EVENTS},
s AS (SELECT DISTINCT resource_path, category FROM resource_catalog
      WHERE sensitivity IN ('confidential', 'restricted') AND category IS NOT NULL),
u AS (SELECT user_id, max(is_insider_threat) AS is_insider_threat FROM e GROUP BY user_id),
c AS (SELECT e.user_id, count(DISTINCT s.category) AS sensitive_categories FROM e JOIN s
      ON e.resource_accessed = s.resource_path GROUP BY e.user_id),
n AS (SELECT user_id, count(*) AS sensitive_events FROM e
      WHERE resource_accessed IN (SELECT resource_path FROM s) GROUP BY user_id)
SELECT u.user_id, coalesce(sensitive_categories, 0)::BIGINT AS sensitive_categories,
       coalesce(sensitive_events, 0)::BIGINT AS sensitive_events, is_insider_threat
FROM u LEFT JOIN c USING (user_id) LEFT JOIN n USING (user_id)
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {_PEAKS},
t AS (SELECT range AS th FROM range(0, 1001))
SELECT (th * 0.1)::DECIMAL(4,1) AS threshold,
       (SELECT count(*) FROM peaks WHERE ins AND p >= th) AS flagged_insiders,
       (SELECT count(*) FROM peaks WHERE ins AND p < th) AS missed_insiders,
       (SELECT count(*) FROM peaks WHERE NOT ins AND p >= th) AS flagged_normals,
       (SELECT count(*) FROM peaks WHERE NOT ins AND p < th) AS clear_normals
FROM t ORDER BY th
"""

DETECTION_AUC_SQL = f"""
WITH {_PEAKS},
pairs AS (SELECT sum(CASE WHEN i.p > n.p THEN 1.0 WHEN i.p = n.p THEN 0.5 ELSE 0 END) AS wins
          FROM peaks i, peaks n WHERE i.ins AND NOT n.ins)
SELECT (SELECT count(*) FROM peaks WHERE ins) AS insiders, (SELECT count(*) FROM peaks WHERE NOT ins) AS normals,
       CASE WHEN (SELECT count(*) FROM peaks WHERE ins) > 0 AND (SELECT count(*) FROM peaks WHERE NOT ins) > 0
            THEN (SELECT wins FROM pairs)::DOUBLE / ((SELECT count(*) FROM peaks WHERE ins)
                 * (SELECT count(*) FROM peaks WHERE NOT ins)) END AS auc
"""

RAPID_LOCATION_CHANGE_SQL = f"""
WITH e AS (SELECT * FROM {EVENTS} x WHERE timestamp IS NOT NULL AND location IS NOT NULL),
p AS (SELECT user_id, log_id, location, timestamp,
             lag(log_id) OVER w AS prev_log_id, lag(location) OVER w AS prev_location,
             lag(timestamp) OVER w AS prev_ts
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, log_id))
SELECT user_id, prev_log_id, log_id, prev_location, location,
       (epoch_us(timestamp) - epoch_us(prev_ts)) // 1000000 AS seconds_apart
FROM p WHERE prev_log_id IS NOT NULL AND location <> prev_location
  AND epoch_us(timestamp) - epoch_us(prev_ts) <= 3600000000
"""

IMPOSSIBLE_TRAVEL_SQL = f"""
WITH e AS (SELECT x.user_id, x.log_id, x.location, x.timestamp, s.latitude AS lat, s.longitude AS lon
           FROM {EVENTS} x JOIN sites s ON x.location = s.location
           WHERE x.timestamp IS NOT NULL AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL),
p AS (SELECT *, lag(log_id) OVER w AS prev_log_id, lag(location) OVER w AS prev_location,
             lag(timestamp) OVER w AS prev_ts, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, log_id)),
d AS (SELECT *, 2 * 6371.0 * asin(sqrt(least(1.0,
                   pow(sin((radians(lat) - radians(plat)) / 2), 2)
                   + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2))))
                   AS distance_km,
             (epoch_us(timestamp) - epoch_us(prev_ts)) / 3.6e9 AS h
      FROM p WHERE prev_log_id IS NOT NULL)
SELECT user_id, prev_log_id, log_id, prev_location, location, distance_km,
       CASE WHEN h > 0 THEN distance_km / h END AS speed_kmh
FROM d WHERE distance_km > 500 AND (h = 0 OR distance_km / h > 1000)
"""

BASELINE_TAIL_SQL = f"""
SELECT * EXCLUDE (rn), rn::INTEGER AS position FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date DESC NULLS FIRST,
        employee_name DESC NULLS FIRST, department DESC NULLS FIRST, week_number DESC NULLS FIRST) AS rn
    FROM user_daily_activity) WHERE rn <= 14
"""

MIN_HISTORY_SCORES_SQL = f"""
SELECT t.* FROM threat_scores t JOIN (
    SELECT user_id, employee_name, department, date, week_number,
           row_number() OVER (PARTITION BY user_id ORDER BY {_ORDER}) - 1 AS prior
    FROM user_daily_activity) r
  ON t.user_id = r.user_id AND t.employee_name IS NOT DISTINCT FROM r.employee_name
 AND t.department IS NOT DISTINCT FROM r.department AND t.date IS NOT DISTINCT FROM r.date
 AND t.week_number IS NOT DISTINCT FROM r.week_number
WHERE r.prior >= 14
"""

EXPORT_COLUMNS = ("user_id, employee_name, department, date, week_number, daily_events, off_hours_events, "
                  "avg_login_hour, downloads, exports, deletes, failed_logins, unique_resources, unique_locations, "
                  "max_session_min, baseline_avg_events, baseline_off_hours, baseline_exfil, access_spike_score, "
                  "off_hours_score, exfil_score, time_shift_score, multi_location_score, failed_login_score, "
                  "threat_score, threat_tier, is_insider_threat")

SCORE_EXPORT_SQL = f"""
SELECT {EXPORT_COLUMNS} FROM threat_scores ORDER BY threat_score DESC, user_id, date ASC NULLS LAST
"""


DEPARTMENT_WEEKLY_RISK_SQL = f"""
SELECT department, isoyear(date)::INTEGER AS iso_year, week(date)::INTEGER AS iso_week,
       count(DISTINCT user_id) AS users, count(*) AS scored_days,
       count(*) FILTER (WHERE threat_score >= 40) AS flagged_days,
       {_MEAN.format(t=_T)} AS avg_threat_score
FROM threat_scores WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""

USER_RISK_SUMMARY_SQL = f"""
WITH g AS (
    SELECT user_id, count(*) AS scored_days,
           count(*) FILTER (WHERE threat_tier = 'LOW') AS low_days,
           count(*) FILTER (WHERE threat_tier = 'MEDIUM') AS medium_days,
           count(*) FILTER (WHERE threat_tier = 'HIGH') AS high_days,
           count(*) FILTER (WHERE threat_tier = 'CRITICAL') AS critical_days,
           {_MEAN.format(t=_T)} AS avg_threat_score, max(threat_score) AS peak_threat_score,
           max(is_insider_threat) AS is_insider_threat,
           sum(access_spike_score)::DOUBLE * 4.0 AS p0, sum(off_hours_score)::DOUBLE * 5.0 AS p1,
           sum(exfil_score)::DOUBLE * 6.0 AS p2, sum(time_shift_score)::DOUBLE * 3.0 AS p3,
           sum(multi_location_score)::DOUBLE * (20.0 / 6.0) AS p4, sum(failed_login_score)::DOUBLE * 2.5 AS p5
    FROM threat_scores GROUP BY user_id),
b AS (SELECT *, greatest(p0, p1, p2, p3, p4, p5) AS best FROM g)
SELECT user_id, scored_days, low_days, medium_days, high_days, critical_days, avg_threat_score,
       peak_threat_score,
       CASE WHEN best > 0 THEN CASE WHEN p0 = best THEN 'access_spike' WHEN p1 = best THEN 'off_hours'
            WHEN p2 = best THEN 'exfil' WHEN p3 = best THEN 'time_shift' WHEN p4 = best THEN 'multi_location'
            ELSE 'failed_login' END END AS leading_signal,
       is_insider_threat
FROM b
"""


ROLLING_RESOURCE_BREADTH_SQL = """
WITH d AS (SELECT DISTINCT user_id, date, resource_accessed AS r FROM access_logs
           WHERE date IS NOT NULL AND resource_accessed IS NOT NULL),
f AS (SELECT user_id, r, min(date) AS first FROM d GROUP BY ALL),
t AS (SELECT user_id, date, count(*) AS resources_today, count(*) FILTER (WHERE first = date) AS first_time_resources
      FROM d JOIN f USING (user_id, r) GROUP BY ALL)
SELECT t.user_id, t.date, resources_today, count(DISTINCT r) AS resources_14d, first_time_resources
FROM t JOIN d ON d.user_id = t.user_id AND d.date BETWEEN t.date - 13 AND t.date
GROUP BY ALL
"""

# Conflict between neighbouring moments at which a session of the user starts or ends, joined where they touch.
SIMULTANEOUS_LOCATIONS_SQL = """
WITH s AS (SELECT DISTINCT log_id, user_id, location, timestamp AS a,
                  timestamp + to_minutes(session_duration_min) AS b
           FROM access_logs WHERE timestamp IS NOT NULL AND location IS NOT NULL AND session_duration_min > 0),
m AS (SELECT user_id, a AS t FROM s UNION SELECT user_id, b FROM s),
c AS (SELECT m.user_id, t, count(DISTINCT location) > 1 AS conflict
      FROM m LEFT JOIN s ON s.user_id = m.user_id AND a <= t AND t < b GROUP BY ALL),
n AS (SELECT *, lead(t) OVER w AS until, coalesce(lag(conflict) OVER w, false) AS before
      FROM c WINDOW w AS (PARTITION BY user_id ORDER BY t)),
g AS (SELECT *, count(*) FILTER (WHERE NOT before) OVER (PARTITION BY user_id ORDER BY t) AS stretch FROM n WHERE conflict),
r AS (SELECT user_id, stretch, min(t) AS started_at, max(until) AS ended_at FROM g GROUP BY ALL)
SELECT r.user_id, started_at, ended_at, count(*) AS sessions, count(DISTINCT location) AS locations
FROM r JOIN s ON s.user_id = r.user_id AND a < ended_at AND b > started_at
GROUP BY ALL
"""

ESCALATION_SURVIVAL_SQL = f"""
WITH u AS (SELECT CASE WHEN is_insider_threat = 1 THEN 'Insider Threat' ELSE 'Normal User' END AS user_group, *
           FROM ({ESCALATION_LEAD_TIME_SQL}) JOIN (SELECT user_id, max(date) AS last FROM threat_scores GROUP BY 1) USING (user_id)
           WHERE first_medium_date IS NOT NULL),
t AS (SELECT user_group, 'HIGH' AS level, first_high_date AS reached, first_medium_date AS start, last FROM u
      UNION ALL SELECT user_group, 'CRITICAL', first_critical_date, first_medium_date, last FROM u),
d AS (SELECT user_group, level, (coalesce(reached, last) - start)::INTEGER AS days, reached IS NOT NULL AS event FROM t),
r AS (SELECT e.user_group, e.level, e.days,
             (SELECT count(*) FROM d WHERE d.user_group = e.user_group AND d.level = e.level AND d.days >= e.days) AS at_risk,
             count(*) AS reached
      FROM d e WHERE event GROUP BY ALL)
SELECT *, product(1 - reached / at_risk) OVER (PARTITION BY user_group, level ORDER BY days) AS share_below FROM r
"""


def population_baseline_check_sql() -> str:
    """False alarms with users' own baselines, and with one window over the previous 14 days of all users."""
    population = calendar_window_scores_sql().replace("PARTITION BY user_id\n", "\n")
    keys = ("user_id", "employee_name", "department", "date", "week_number")
    same = " AND ".join(f"o.{k} IS NOT DISTINCT FROM p.{k}" for k in keys)
    return with_base(f"""
SELECT o.department, count(*) AS scored_rows, avg(o.daily_events) AS avg_daily_events,
       count(*) FILTER (WHERE o.threat_score >= 40) / count(*) AS own_flagged_share,
       count(*) FILTER (WHERE p.threat_score >= 40) / count(*) AS population_flagged_share
FROM threat_scores o JOIN ({population}) p ON {same}
WHERE o.is_insider_threat = 0 GROUP BY o.department""")


def calendar_window_scores_sql() -> str:
    """Scores against the previous 14 calendar days (a RANGE frame), dated rows with a non-empty frame."""
    window_rows = ("ORDER BY date ASC NULLS LAST, employee_name ASC NULLS LAST,\n"
                   "                          department ASC NULLS LAST, week_number ASC NULLS LAST\n"
                   "                 ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING")
    window_range = "ORDER BY date RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING"
    scores = THREAT_SCORES_SQL.replace(window_rows, window_range).replace(
        "    FROM user_daily_activity\n", "    FROM (SELECT * FROM user_daily_activity WHERE date IS NOT NULL) AS d\n")
    if window_range not in scores:
        raise ValueError("threat score SQL changed shape")
    return f"WITH user_daily_activity AS ({USER_DAILY_ACTIVITY_SQL}\n)\nSELECT * FROM (\n{scores}\n) AS result"


def reference_queries() -> dict[str, str]:
    """Query name -> complete DuckDB SQL over the stored tables."""
    b = with_base
    alerts = ROLLING_ALERTS_SQL.format(source="threat_scores")
    suppressed = ROLLING_ALERTS_SQL.format(source=f"({CALENDAR_SUPPRESSION_SQL})")
    return {
        "user_daily_activity": USER_DAILY_ACTIVITY_SQL,
        "rolling_baseline": f"WITH user_daily_activity AS ({USER_DAILY_ACTIVITY_SQL}\n)\nSELECT * FROM (\n{ROLLING_BASELINE_SQL}\n) AS result",
        "threat_scores": b("SELECT * FROM threat_scores"),
        "sql_views": b("SELECT * FROM threat_scores"),
        "min_history_scores": b(MIN_HISTORY_SCORES_SQL),
        "calendar_window_scores": calendar_window_scores_sql(),
        "baseline_tail": b(BASELINE_TAIL_SQL),
        "score_contributions": b(SCORE_CONTRIBUTIONS_SQL),
        "flagged_days": b(FLAGGED_DAYS_SQL),
        "score_export": b(SCORE_EXPORT_SQL),
        "top_users": b(TOP_USERS_SQL),
        "peak_scores": b(PEAK_SCORES_SQL),
        "top_flagged_users": b(TOP_FLAGGED_USERS_SQL),
        "population_separation": b(POPULATION_SEPARATION_SQL),
        "weekly_escalation": b(WEEKLY_ESCALATION_SQL),
        "weekly_escalation_by_year": b(WEEKLY_ESCALATION_BY_YEAR_SQL),
        "tier_distribution": b(TIER_DISTRIBUTION_SQL),
        "score_timeline": b(SCORE_TIMELINE_SQL),
        "access_heatmap": ACCESS_HEATMAP_SQL,
        "off_hours_totals": b(OFF_HOURS_TOTALS_SQL),
        "exfil_totals": b(EXFIL_TOTALS_SQL),
        "escalation_lead_time": b(ESCALATION_LEAD_TIME_SQL),
        "period_uplift": b(PERIOD_UPLIFT_SQL),
        "signal_discrimination": b(SIGNAL_DISCRIMINATION_SQL),
        "separation_gap": b(SEPARATION_GAP_SQL),
        "signal_cooccurrence": b(SIGNAL_COOCCURRENCE_SQL),
        "late_multi_location": b(LATE_MULTI_LOCATION_SQL),
        "rolling_alerts": b(alerts),
        "alert_lead_time": b(ALERT_LEAD_TIME_SQL.format(alerts=alerts)),
        "calendar_suppression": b(CALENDAR_SUPPRESSION_SQL),
        "suppressed_alerts": b(suppressed),
        "key_violations": KEY_VIOLATIONS_SQL,
        "load_check": LOAD_CHECK_SQL,
        "dataset_profile": DATASET_PROFILE_SQL,
        "time_features": TIME_FEATURES_SQL,
        "time_feature_mismatches": TIME_FEATURE_MISMATCHES_SQL,
        "null_profile": NULL_PROFILE_SQL,
        "action_type_audit": ACTION_TYPE_AUDIT_SQL,
        "unmatched_locations": UNMATCHED_LOCATIONS_SQL,
        "identity_conflicts": IDENTITY_CONFLICTS_SQL,
        "resource_breadth": RESOURCE_BREADTH_SQL,
        "sensitive_category_breadth": SENSITIVE_CATEGORY_BREADTH_SQL,
        "threshold_sweep": b(THRESHOLD_SWEEP_SQL),
        "detection_auc": b(DETECTION_AUC_SQL),
        "rapid_location_change": RAPID_LOCATION_CHANGE_SQL,
        "impossible_travel": IMPOSSIBLE_TRAVEL_SQL,
        "access_log_load": f"SELECT * FROM {EVENTS} e",
        "department_weekly_risk": b(DEPARTMENT_WEEKLY_RISK_SQL),
        "user_risk_summary": b(USER_RISK_SUMMARY_SQL),
        "rolling_resource_breadth": ROLLING_RESOURCE_BREADTH_SQL,
        "simultaneous_locations": SIMULTANEOUS_LOCATIONS_SQL,
        "escalation_survival": b(ESCALATION_SURVIVAL_SQL),
        "population_baseline_check": population_baseline_check_sql(),
    }
