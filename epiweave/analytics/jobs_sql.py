"""DuckDB SQL equivalents of the exact (non-approximate) jobs in :mod:`epiweave.analytics.jobs`, with default parameters."""

from epiweave.plans.jobs_sql import COUNTY_DIRECTORY
from epiweave.sql_fragments import (
    CASE_DAYS,
    RATES,
    SITE_DAYS,
    STATE_OF_READING,
    STRATUM,
    VALID_READINGS,
    change,
    code,
    codes,
    number,
    week_ending_saturday,
    strict_sum,
)

ROLLING_MEAN_CHANGE = f"""
WITH averaged AS (
    SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(percentile) OVER w END AS mean7
    FROM {SITE_DAYS} WINDOW w AS (PARTITION BY key_plot_id ORDER BY date ROWS 6 PRECEDING)),
lagged AS (SELECT *, lag(mean7, 7) OVER (PARTITION BY key_plot_id ORDER BY date) AS p FROM averaged)
SELECT * EXCLUDE (p), {change("mean7", "p")} AS pct_change FROM lagged
"""

COMPLETE_CALENDAR_FILL = f"""
WITH daily AS {SITE_DAYS},
calendar AS (
    SELECT key_plot_id, unnest(generate_series(min(date), DATE '2023-08-19', INTERVAL 1 DAY))::DATE AS date
    FROM daily GROUP BY key_plot_id
    UNION SELECT key_plot_id, date FROM daily)
SELECT c.key_plot_id, c.date, CASE WHEN earlier.date = c.date THEN earlier.percentile END AS percentile,
       earlier.percentile AS filled_forward, later.percentile AS filled_backward
FROM calendar c
ASOF LEFT JOIN daily earlier ON c.key_plot_id = earlier.key_plot_id AND c.date >= earlier.date
ASOF LEFT JOIN daily later ON c.key_plot_id = later.key_plot_id AND c.date <= later.date
"""

SITE_OUTLIERS = f"""
SELECT *, median(percentile) OVER w AS window_median, (count(*) OVER w)::INTEGER AS window_days
FROM {SITE_DAYS}
WINDOW w AS (PARTITION BY key_plot_id ORDER BY date
             RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS FOLLOWING)
QUALIFY window_days >= 5 AND abs(percentile - window_median) > 25
"""

SMOOTH_SITE_SERIES = f"""
WITH shares AS (
    SELECT *, percentile * coalesce(1 - 0.75 ** (date - lag(date) OVER (PARTITION BY key_plot_id ORDER BY date)), 1)
              AS share
    FROM {SITE_DAYS})
SELECT a.key_plot_id, a.date, a.percentile, sum(b.share * 0.75 ** (a.date - b.date)) AS smoothed
FROM shares a JOIN shares b ON a.key_plot_id = b.key_plot_id AND b.date <= a.date GROUP BY ALL
"""

WASTEWATER_WEIGHTED_MEANS = f"""
SELECT date_end AS date, CASE WHEN is_national THEN 'United States' ELSE {STATE_OF_READING} END AS state_name,
       is_national, sum(population_served)::BIGINT AS population,
       sum(percentile * population_served) / sum(population_served) AS weighted_percentile,
       avg(percentile) AS plain_percentile
FROM (SELECT *, unnest([false, true]) AS is_national FROM {VALID_READINGS})
WHERE date_end IS NOT NULL AND population_served > 0 GROUP BY 1, 2, 3
"""

WASTEWATER_SHARED_COUNTIES = f"""
SELECT {week_ending_saturday("date_end")} AS week, fips, count(*) AS readings, count(*) FILTER (len(listed) > 1) AS shared_readings,
       count(DISTINCT key_plot_id) AS sites, avg(percentile) AS ww_percentile
FROM (SELECT *, unnest(listed) AS fips FROM (SELECT *, {codes("county_fips")} AS listed FROM {VALID_READINGS}))
WHERE date_end IS NOT NULL GROUP BY 1, 2
"""

WASTEWATER_BAND_TRANSITIONS = f"""
WITH bands AS (
    SELECT key_plot_id, {week_ending_saturday("date")} AS week,
           max(CASE WHEN percentile < 20 THEN 1 WHEN percentile < 40 THEN 2 WHEN percentile < 60 THEN 3
                    WHEN percentile < 80 THEN 4 ELSE 5 END) AS band
    FROM {SITE_DAYS} GROUP BY 1, 2)
SELECT a.week, coalesce(b.band, 0) AS from_band, a.band AS to_band, count(*) AS sites,
       count(*) / sum(count(*)) OVER (PARTITION BY a.week) AS share
FROM bands a LEFT JOIN bands b ON a.key_plot_id = b.key_plot_id AND a.week - 7 = b.week GROUP BY 1, 2, 3
"""

WASTEWATER_COUNTY_RANK = f"""
SELECT *, rank() OVER (PARTITION BY fips ORDER BY percentile DESC) AS county_rank,
       cume_dist() OVER (PARTITION BY fips ORDER BY percentile) AS share_at_or_below
FROM (SELECT {code("county_fips")} AS fips, key_plot_id, date_end AS date, max(percentile) AS percentile
      FROM {VALID_READINGS} WHERE key_plot_id IS NOT NULL AND date_end IS NOT NULL AND county_fips IS NOT NULL
      GROUP BY 1, 2, 3)
"""

_LINKS = f"""
listed AS (SELECT DISTINCT county_fips, unnest({codes("county_fips")}) AS fips
           FROM (SELECT DISTINCT county_fips FROM wastewater)),
links AS (SELECT DISTINCT a.fips, b.fips AS neighbour FROM listed a JOIN listed b USING (county_fips))
"""

SEWERSHED_CLUSTERS = f"""
WITH RECURSIVE {_LINKS},
reached AS (
    SELECT fips, fips AS origin FROM listed UNION SELECT neighbour, origin FROM reached JOIN links USING (fips))
SELECT fips, min(origin) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY fips
"""

SEWERSHED_ALERT_REACH = f"""
WITH RECURSIVE {_LINKS},
reached(fips, hops, source_fips) USING KEY (fips) AS (
    SELECT DISTINCT fips, 0, fips FROM listed JOIN wastewater USING (county_fips)
    WHERE percentile BETWEEN 90 AND 100 AND date_end BETWEEN DATE '2023-07-30' AND DATE '2023-08-05'
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(source_fips) FROM reached JOIN links USING (fips)
    WHERE neighbour NOT IN (SELECT fips FROM recurring.reached) GROUP BY neighbour)
SELECT * FROM (SELECT DISTINCT fips FROM listed) LEFT JOIN reached USING (fips)
"""

NEAREST_MONITORED_COUNTY = f"""
WITH served AS (SELECT unnest({codes("county_fips")}) FROM (SELECT DISTINCT county_fips FROM wastewater)),
counties AS (
    SELECT uid, {code("fips")} AS fips, province_state, lat, long_, {code("fips")} IN (FROM served) AS is_served
    FROM cases_county_wide
    WHERE fips IS NOT NULL AND province_state IS NOT NULL AND lat BETWEEN -90 AND 90 AND long_ BETWEEN -180 AND 180
      AND NOT (lat = 0 AND long_ = 0)),
pairs AS (
    SELECT a.uid, a.fips, b.uid AS nearest_uid, b.fips AS nearest_fips,
           sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.long_ - a.long_) / 2) ** 2 AS h
    FROM counties a LEFT JOIN counties b ON a.province_state = b.province_state AND b.is_served WHERE NOT a.is_served)
SELECT * EXCLUDE (h), 2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END)) AS distance_km
FROM pairs QUALIFY row_number() OVER (PARTITION BY uid ORDER BY distance_km, nearest_uid) = 1
"""

WASTEWATER_ADMISSIONS_LEAD_LAG = f"""
WITH levels AS (
    SELECT {STATE_OF_READING} AS state_name, date_end, avg(percentile) AS x, unnest([0, 7, 14, 21, 28]) AS lead_days
    FROM {VALID_READINGS} GROUP BY 1, 2),
admissions AS (
    SELECT state_name, date, previous_day_admission_adult_covid_confirmed AS y
    FROM (SELECT DISTINCT * FROM hospital_state) JOIN state_names ON state = code)
SELECT l.state_name, lead_days, count(*) AS pairs,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM levels l JOIN admissions a ON l.state_name = a.state_name AND date_end + lead_days = date AND y IS NOT NULL
GROUP BY 1, 2 HAVING pairs >= 30
"""

COUNTY_WASTEWATER_ASOF = f"""
WITH reports AS (
    SELECT DISTINCT week_end_date AS date, {code("fips_code")} AS fips
    FROM hospital_county WHERE week_end_date IS NOT NULL AND fips_code IS NOT NULL),
newest AS (
    SELECT date, fips, date_end AS sample_date, percentile
    FROM reports LEFT JOIN {VALID_READINGS}
      ON fips = {code("county_fips")} AND date_end <= date AND received_at::DATE <= date
    QUALIFY rank() OVER (PARTITION BY date, fips ORDER BY date_end DESC) = 1)
SELECT date, fips, sample_date, avg(percentile) AS ww_percentile, (date - sample_date)::INTEGER AS age_days
FROM newest GROUP BY 1, 2, 3
"""

FIT_ADMISSIONS_ON_WASTEWATER = f"""
WITH reports AS (
    SELECT row_number() OVER () AS n, {code("county_fips")} AS fips, date_updated,
           {number("covid_hospital_admissions_per_100k")} AS y
    FROM (SELECT DISTINCT * FROM hospital_county_legacy)),
points AS (
    SELECT fips, y, avg(percentile) AS x
    FROM reports JOIN {VALID_READINGS}
      ON fips = {code("county_fips")} AND date_end BETWEEN date_updated - 13 AND date_updated - 7
    WHERE y IS NOT NULL GROUP BY n, fips, y)
SELECT fips, count(*) AS pairs, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY fips HAVING pairs >= 10 AND count(DISTINCT x) > 1
"""

ICU_STRAIN_EPISODES = """
WITH strained AS (
    SELECT DISTINCT state, date, total_staffed_adult_icu_beds AS total, staffed_adult_icu_bed_occupancy AS used
    FROM hospital_state WHERE date IS NOT NULL AND state IS NOT NULL AND total > 0 AND 10 * used >= 9 * total),
starts AS (SELECT state, date FROM strained EXCEPT SELECT state, date + 1 FROM strained)
SELECT d.state AS state_code, s.date AS start_date, max(d.date) AS end_date, count(*)::INTEGER AS days,
       max(used / total) AS peak_share, min(total - used) AS min_available
FROM strained d ASOF JOIN starts s ON d.state = s.state AND d.date >= s.date GROUP BY 1, 2
"""

TOP_COUNTIES_BY_ADMISSIONS = f"""
WITH rates AS (
    SELECT week_end_date AS date, {code("fips_code")} AS fips,
           max({number("total_adm_all_covid_confirmed_per_100k")}) AS rate
    FROM hospital_county WHERE week_end_date IS NOT NULL AND fips_code IS NOT NULL GROUP BY 1, 2),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY rate DESC, fips) AS n FROM rates WHERE rate IS NOT NULL)
SELECT a.date, a.n::INTEGER AS position, a.fips, a.rate AS admissions_per_100k, b.n AS previous_position
FROM ranked a LEFT JOIN ranked b ON a.fips = b.fips AND a.date - 7 = b.date WHERE a.n <= 20
"""

AGG_WITH_TOTAL = f"""
SELECT week_end_date AS date, CASE WHEN is_national THEN 'United States' ELSE state END AS state, is_national,
       count(*) AS reports, count(*) - count(v) AS missing, {strict_sum("v", "DOUBLE")} AS sum_strict,
       coalesce(sum(v), 0) AS sum_skip_null
FROM (SELECT *, {number("total_adm_all_covid_confirmed")} AS v, unnest([false, true]) AS is_national
      FROM hospital_county)
GROUP BY 1, 2, 3
"""

CASE_WAVE_PEAKS = f"""
WITH days AS {CASE_DAYS},
weekly AS (
    SELECT a.uid, a.date, a.cases - b.cases AS weekly_cases, a.date - DATE '2000-01-01' AS day
    FROM days a JOIN days b ON a.uid = b.uid AND a.date - 7 = b.date),
peaks AS (
    SELECT * FROM weekly WINDOW w AS (PARTITION BY uid ORDER BY day)
    QUALIFY weekly_cases > 0
        AND weekly_cases > coalesce(max(weekly_cases) OVER (w RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING), 0)
        AND weekly_cases >= coalesce(max(weekly_cases) OVER (w RANGE BETWEEN 1 FOLLOWING AND 28 FOLLOWING), 0))
SELECT uid, (row_number() OVER w)::INTEGER AS wave, date AS peak_date, weekly_cases,
       (date - lag(date) OVER w)::INTEGER AS days_since_previous
FROM peaks WINDOW w AS (PARTITION BY uid ORDER BY date)
"""

_WEEKLY_RATES = f"""
SELECT * FROM (SELECT {STRATUM}, surveillance_network, max(weekly_rate) AS weekly_rate FROM {RATES} GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
"""

RESPIRATORY_SEASON_BURDEN = f"""
SELECT year(week_ending_date - INTERVAL 9 MONTHS)::INTEGER AS season, age_group, sex, race_ethnicity, site,
       surveillance_network, count(*)::INTEGER AS weeks, sum(weekly_rate) AS cumulative_rate,
       max(weekly_rate) AS peak_rate, first(week_ending_date ORDER BY weekly_rate DESC, week_ending_date) AS peak_week
FROM ({_WEEKLY_RATES}) GROUP BY ALL
"""

RESPIRATORY_RATE_RATIOS = f"""
WITH rates AS ({_WEEKLY_RATES}),
overall AS (SELECT * FROM rates WHERE age_group = 'Overall' AND sex = 'Overall' AND race_ethnicity = 'Overall')
SELECT g.*, o.weekly_rate AS overall_rate, g.weekly_rate / nullif(o.weekly_rate, 0) AS rate_ratio
FROM (FROM rates EXCEPT FROM overall) g LEFT JOIN overall o USING (week_ending_date, site, surveillance_network)
"""

WASTEWATER_POPULATION_COVERAGE = f"""
WITH readings AS (SELECT {week_ending_saturday("date_end")} AS week, * FROM {VALID_READINGS} WHERE date_end IS NOT NULL),
covered AS (
    SELECT week, unnest({codes("county_fips")}) AS fips, true AS is_covered FROM readings
    UNION
    SELECT week, {code("sup_fips")}, true FROM readings JOIN site_crosswalk USING (key_plot_id)
    WHERE county_fips IS NULL)
SELECT week, CASE WHEN is_national THEN 'United States' ELSE state_name END AS state_name, is_national,
       count(*) AS counties, count(is_covered) AS covered_counties, coalesce(sum(population), 0)::BIGINT AS population,
       coalesce(sum(population) FILTER (is_covered), 0)::BIGINT AS covered_population,
       covered_population / sum(population) AS covered_share
FROM ({COUNTY_DIRECTORY}) CROSS JOIN (SELECT DISTINCT week FROM readings) LEFT JOIN covered USING (week, fips)
CROSS JOIN (VALUES (false), (true)) levels(is_national)
GROUP BY 1, 2, 3
"""
