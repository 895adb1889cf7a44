"""DuckDB reference SQL for the output of :mod:`epiweave.streaming.jobs` once all rows have arrived."""

from epiweave.sql_fragments import (
    ADMISSIONS,
    NETWORK_COLUMNS,
    READINGS,
    REPAIRED_READINGS,
    SITE_DAYS,
    STATE_OF_READING,
    STRATUM,
    VALID_READINGS,
    code,
    date_field,
    number,
    number_field,
    page_records,
    week_ending_saturday,
    text_field,
)

STREAM_WASTEWATER_STATE_MEANS = f"""
WITH counted AS (SELECT * FROM {VALID_READINGS} WHERE received_at::DATE - date_end <= 30)
SELECT date_end AS date, {STATE_OF_READING} AS state_name, false AS is_national, count(*) AS readings,
       avg(ptc_15d) AS ww_pct_change, avg(percentile) AS ww_percentile
FROM counted GROUP BY 1, 2
UNION ALL
SELECT date_end, 'United States', true, count(*), avg(ptc_15d), avg(percentile) FROM counted GROUP BY 1
"""

STREAM_COUNTY_SLIDING_MEANS = f"""
SELECT window_end, fips, count(*) AS readings, avg(percentile) AS ww_percentile
FROM (SELECT *, {week_ending_saturday("date_end")} + unnest([0, 7, 14, 21]) AS window_end FROM {REPAIRED_READINGS})
WHERE date_end IS NOT NULL AND fips IS NOT NULL GROUP BY ALL
"""

STREAM_DEDUP_READINGS = f"""
SELECT DISTINCT key_plot_id, date_end, ptc_15d, percentile
FROM {READINGS} WHERE key_plot_id IS NOT NULL AND date_end IS NOT NULL
"""

STREAM_SITE_STATUS = f"""
SELECT key_plot_id, min(date) AS first_date, max(date) AS last_date, arg_max(percentile, date) AS last_percentile,
       list(date ORDER BY date DESC)[2] AS previous_date, list(percentile ORDER BY date DESC)[2] AS previous_percentile
FROM {SITE_DAYS} GROUP BY key_plot_id
"""

STREAM_SITE_SESSIONS = f"""
WITH gaps AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY key_plot_id ORDER BY received_at) + INTERVAL 192 HOURS
              AS starts_session
    FROM {READINGS} WHERE key_plot_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (starts_session) OVER (PARTITION BY key_plot_id ORDER BY received_at) AS n FROM gaps)
SELECT key_plot_id, min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS readings,
       count(*) FILTER (percentile <= 100) AS valid_readings
FROM numbered GROUP BY key_plot_id, n
"""

_STRATUM_FIELDS = ", ".join(
    f"{text_field(name)} AS {name}"
    for name in ("age_group", "sex", "race_ethnicity", "site", "surveillance_network")
)

STREAM_RESPIRATORY_FILES = f"""
SELECT {STRATUM}, {NETWORK_COLUMNS}
FROM (SELECT {date_field("week_ending_date")} AS week_ending_date, {_STRATUM_FIELDS},
             coalesce({number_field("weekly_rate")}, 0) AS weekly_rate
      FROM {page_records("respiratory", "week_ending_date")})
GROUP BY {STRATUM}
"""

STREAM_ADMISSION_ALERTS = f"""
WITH days AS (SELECT DISTINCT state, date, {ADMISSIONS} AS admissions FROM hospital_state),
offsets AS (SELECT state, date, unnest(range(14))::INTEGER AS back FROM days)
SELECT o.state AS state_code, o.date, (sum(admissions) FILTER (back < 7))::BIGINT AS this_week,
       (sum(admissions) FILTER (back >= 7))::BIGINT AS last_week
FROM offsets o JOIN days d ON d.state = o.state AND d.date = o.date - back
GROUP BY o.state, o.date HAVING count(admissions) = 14 AND last_week >= 20 AND this_week >= 1.5 * last_week
"""

STREAM_COUNTY_SIGNAL_JOIN = f"""
SELECT {code("fips_code")} AS fips, week_end_date,
       {number("total_adm_all_covid_confirmed_per_100k")} AS admissions_per_100k, key_plot_id, date_end, percentile
FROM hospital_county JOIN {VALID_READINGS}
  ON {code("fips_code")} = {code("county_fips")} AND date_end BETWEEN week_end_date - 6 AND week_end_date
"""
