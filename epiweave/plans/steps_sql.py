"""DuckDB SQL equivalents of the jobs in :mod:`epiweave.plans.steps`, using default parameters."""

from epiweave.ingest.jobs_sql import INGEST_WASTEWATER_FILES, INGEST_WIDE_CASE_FILES
from epiweave.plans import jobs_sql
from epiweave.sql_fragments import (
    ADMISSIONS,
    COUNTY_LABEL,
    PAGES,
    RATES,
    READINGS,
    REPAIRED_READINGS,
    STATE_OF_READING,
    STRATUM,
    VALID_READINGS,
    change,
    code,
    landed,
    number,
    strict_sum,
)

SCAN_CSV_FEED = f"SELECT {landed('key_plot_id', 'reporting_jurisdiction', 'county_fips', 'note')} FROM {READINGS}"

SCAN_WIDE_SERIES = f"""
WITH cases_county_wide AS (SELECT {landed("fips")} FROM main.cases_county_wide) {jobs_sql.UNPIVOT_SERIES}
"""

SINK_CSV_EXTRACT = jobs_sql.COUNTY_ADMISSIONS_CURRENT

PROJECT_COLUMNS = f"SELECT {STRATUM}, surveillance_network, {number('weekly_rate')} AS weekly_rate FROM respiratory"

DROP_COLUMNS = (
    f"SELECT * EXCLUDE (population_served, note, received_at) FROM {READINGS}"
)

RENAME_COLUMNS = """
SELECT * RENAME (inpatient_beds AS beds_total, inpatient_beds_used AS beds_used,
                 inpatient_beds_used_covid AS beds_covid, total_staffed_adult_icu_beds AS icu_total,
                 staffed_adult_icu_bed_occupancy AS icu_used, staffed_icu_adult_patients_confirmed_covid AS icu_covid)
FROM hospital_state
"""

DISPLAY_LABELS = f"""
SELECT date, fips AS fips_code, county_label AS "County", admissions AS "New Weekly COVID-19 Hospital Admissions",
       admissions_per_100k AS "New Weekly COVID-19 Hospital Admissions per 100,000",
       admissions_pct_change AS "Weekly Change in COVID-19 Hospital Admissions"
FROM ({jobs_sql.COUNTY_ADMISSIONS_CURRENT})
"""

TAG_CONSTANT = f"""
SELECT date, {strict_sum("beds_total")} AS beds_total, {strict_sum("beds_used")} AS beds_used,
       coalesce(sum(beds_covid), 0)::BIGINT AS beds_covid, {strict_sum("icu_total")} AS icu_total,
       {strict_sum("icu_used")} AS icu_used, {strict_sum("icu_covid")} AS icu_covid,
       {strict_sum("admissions")} AS admissions, 'US' AS state_code, 'United States' AS state_name
FROM ({jobs_sql.STATE_HOSPITAL_DAILY}) GROUP BY date
"""

ADD_COMPONENTS = f"SELECT date, state, {ADMISSIONS} AS admissions FROM hospital_state"

AVAILABLE_CAPACITY = f"""
SELECT *, beds_total - beds_used AS beds_available, icu_total - icu_used AS icu_available
FROM ({jobs_sql.STATE_HOSPITAL_DAILY})
"""

RECODE_VALUES = f"""
SELECT date_end AS date, key_plot_id, reporting_jurisdiction, {STATE_OF_READING} AS state_name FROM wastewater
"""

COALESCE_COLUMNS = f"""
SELECT DISTINCT key_plot_id, county_fips, sup_fips, coalesce({code("county_fips")}, sup_fips) AS fips
FROM wastewater LEFT JOIN site_crosswalk USING (key_plot_id)
"""

IMPUTE_ZERO = f"SELECT * FROM {RATES}"

PANEL_KEY = f"""
SELECT *, coalesce(date::VARCHAR, 'NA') || ' ' || coalesce(state_name, 'NA') AS panel_key
FROM ({jobs_sql.WEEKLY_DEATHS})
"""

CONCAT_LABEL = f"SELECT DISTINCT {code('fips_code')} AS fips, {COUNTY_LABEL} AS county_label FROM hospital_county"

PAD_CODE = f"SELECT county_fips, count(*) AS copies, {code('county_fips')} AS fips FROM wastewater GROUP BY 1"

CAST_DATE = f"SELECT file_id, date_end, count(*) AS records FROM ({INGEST_WASTEWATER_FILES}) GROUP BY ALL"

PARSE_DATE = rf"""
SELECT *, CASE WHEN regexp_full_match(heading, '\d\d?/\d\d?/\d\d(\d\d)?')
               THEN try_strptime(regexp_replace(heading, '/(\d\d)$', '/20\1'), '%m/%d/%Y')::DATE END AS date
FROM (SELECT file_id, unnest(header) AS heading FROM {PAGES} WHERE feed = 'cases_county_wide')
"""

SHIFT_DATE = """
SELECT end_date + 3 AS date, CASE WHEN state = 'NYC' THEN 'NY' ELSE state END AS state_code, new_cases FROM cases_state
"""

DAY_OF_WEEK = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, (dayofweek(date) + 1)::INTEGER AS weekday, count(*) AS row_count
        FROM (SELECT #1 AS date FROM {feed}) GROUP BY 2"""
    for feed in (
        "hospital_state",
        "deaths",
        "wastewater",
        "lab_tests",
        "cases_state",
        "hospital_county",
        "hospital_county_legacy",
        "respiratory",
    )
)

RATE_TO_COUNT = f"""
SELECT date_updated + 2 AS date, county_fips AS fips, {COUNTY_LABEL} AS county_label,
       ({number("covid_hospital_admissions_per_100k")} / 100000) * county_population AS admissions,
       {number("covid_hospital_admissions_per_100k")} AS admissions_per_100k
FROM hospital_county_legacy
"""

FILTER_DATE_RANGE = "SELECT * FROM hospital_state WHERE date BETWEEN DATE '2020-07-31' AND DATE '2023-08-19'"

_DEATHS = f"SELECT * REPLACE ({number('covid_pct_of_total')} AS covid_pct_of_total) FROM deaths"

FILTER_EQUALS = f"{_DEATHS} WHERE period_group = 'weekly'"

FILTER_VINTAGE = f"""
SELECT * REPLACE ({number("percent_pos")} AS percent_pos) FROM lab_tests WHERE posted = DATE '2023-08-09'
"""

FILTER_NOT_IN = f"{_DEATHS} WHERE coalesce(jurisdiction_residence, '') NOT IN ('New York', 'New York City')"

FILTER_VALID_RANGE = f"SELECT * FROM {VALID_READINGS}"

FILTER_NOT_MATCHING = f"SELECT * FROM ({jobs_sql.WEEKLY_DEATHS}) WHERE coalesce(state_name, '') NOT LIKE '%Region%'"

FILTER_NOT_NULL = f"SELECT * FROM ({jobs_sql.COUNTY_ADMISSIONS_CURRENT}) WHERE date IS NOT NULL AND fips IS NOT NULL"

SAMPLE_WEEKLY = (
    f"SELECT * FROM ({jobs_sql.CUMULATIVE_TO_INCIDENT}) WHERE dayofweek(date) = 6"
)

SAMPLE_WEEKLY_OR_LATEST = """
SELECT * FROM hospital_state WHERE dayofweek(date) = 6 OR date = (SELECT max(date_end) FROM wastewater)
"""

DISTINCT_ROWS = f"SELECT *, count(*) AS copies FROM ({PROJECT_COLUMNS}) GROUP BY ALL"

KEEP_GROUP_MAX = f"""
SELECT * FROM {RATES} QUALIFY weekly_rate = max(weekly_rate) OVER (PARTITION BY {STRATUM}, surveillance_network)
"""

SORT_ROWS = f"""
SELECT row_number() OVER (ORDER BY date_end, reporting_jurisdiction, received_at, key_plot_id, percentile) AS position,
       coalesce(date_end::VARCHAR, 'NA') || ' ' || coalesce(reporting_jurisdiction, 'NA') AS panel_key,
       date_end, reporting_jurisdiction, received_at, key_plot_id, percentile
FROM {READINGS}
"""

LIMIT_ROWS = f"""
SELECT row_number() OVER (ORDER BY date_end DESC, received_at DESC, key_plot_id, percentile) AS position,
       date_end, received_at, key_plot_id, percentile, greatest(count(*) OVER () - 60000, 0) AS rows_cut
FROM {READINGS} QUALIFY position <= 60000
"""

LOOKUP_STATE_NAME = f"""
SELECT state_code, date, new_cases, state_name FROM ({SHIFT_DATE}) LEFT JOIN state_names ON state_code = code
"""

LOOKUP_KNOWN_STATES = f"{LOOKUP_STATE_NAME} WHERE is_state"

JOIN_LEFT_ENRICH = f"""
SELECT * EXCLUDE (is_national)
FROM ({jobs_sql.WEEKLY_DEATHS}) LEFT JOIN ({jobs_sql.CASES_WITH_NATIONAL}) USING (date, state_name)
"""

JOIN_ANCHORED_PANEL = f"""
SELECT date, fips, county_label, admissions, admissions_per_100k, admissions_pct_change,
       ww_pct_change, ww_percentile, new_cases
FROM ({jobs_sql.COUNTY_WEEKLY_CASES}) FULL JOIN ({jobs_sql.WASTEWATER_COUNTY}) USING (date, fips)
LEFT JOIN ({jobs_sql.COUNTY_ADMISSIONS_SPLICED}) USING (date, fips)
WHERE date IS NOT NULL AND fips IS NOT NULL
"""

UNION_BY_NAME = (
    f"({jobs_sql.COUNTY_ADMISSIONS_CURRENT}) UNION ALL BY NAME ({RATE_TO_COUNT})"
)

AGG_SUM_STRICT = f"SELECT date, {strict_sum(ADMISSIONS)} AS admissions FROM hospital_state GROUP BY date"

AGG_SUM_SKIP_NULL = """
SELECT date, coalesce(sum(inpatient_beds_used_covid), 0)::BIGINT AS beds_covid FROM hospital_state GROUP BY date
"""

AGG_MEAN_SKIP_NULL = f"""
SELECT date_end AS date, fips, count(ptc_15d) AS changes, avg(ptc_15d) AS ww_pct_change,
       count(*) AS readings, avg(percentile) AS ww_percentile
FROM {REPAIRED_READINGS} GROUP BY 1, 2
"""

AGG_TWO_LEVEL = f"""
WITH codes AS (
    SELECT date, state_code, false AS is_national, {strict_sum("new_cases")} AS new_cases
    FROM ({SHIFT_DATE}) GROUP BY 1, 2)
SELECT * FROM codes UNION ALL SELECT date, 'United States', true, {strict_sum("new_cases")} FROM codes GROUP BY 1
"""

AGG_LATEST_DATE = f"""
SELECT max(date_end) AS state_extract_day, max(date_end) FILTER (percentile <= 100) AS county_extract_day
FROM {READINGS}
"""

PIVOT_CATEGORIES = f"""
WITH cells AS (
    SELECT {STRATUM}, surveillance_network, max(weekly_rate) AS cell
    FROM {RATES} WHERE age_group IS NOT NULL GROUP BY ALL)
SELECT age_group AS category, (row_number() OVER (ORDER BY age_group))::INTEGER AS position, count(*) AS filled_cells,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (age_group, cell) FROM cells)) - count(*) AS empty_cells,
       sum(cell) AS rate_sum
FROM cells GROUP BY age_group
"""

_STATE_DAYS = f"(SELECT DISTINCT * FROM ({ADD_COMPONENTS}) WHERE date IS NOT NULL AND state IS NOT NULL)"

_COUNTY_WEEKS = f"""(SELECT fips, date, max(admissions_per_100k) AS rate FROM ({RATE_TO_COUNT})
                     WHERE fips IS NOT NULL AND date IS NOT NULL GROUP BY ALL)"""

ROLLING_MEAN = f"""
SELECT *, CASE WHEN count(admissions) OVER w = 7 THEN avg(admissions) OVER w END AS mean7
FROM {_STATE_DAYS} WINDOW w AS (PARTITION BY state ORDER BY date ROWS 6 PRECEDING)
"""

ROLLING_SUM = f"""
WITH counts AS (
    SELECT fips, date, max(cases) AS cases FROM ({INGEST_WIDE_CASE_FILES}) WHERE fips IS NOT NULL GROUP BY ALL),
daily AS (SELECT *, cases - lag(cases) OVER (PARTITION BY fips ORDER BY date) AS new_cases FROM counts)
SELECT *, (CASE WHEN count(new_cases) OVER w = 7 THEN sum(new_cases) OVER w END)::BIGINT AS sum7
FROM daily WINDOW w AS (PARTITION BY fips ORDER BY date ROWS 6 PRECEDING)
"""

PERCENT_CHANGE = f"""
SELECT fips, date, rate, {change("rate", "p")} AS pct_change
FROM (SELECT *, lag(rate) OVER (PARTITION BY fips ORDER BY date) AS p FROM {_COUNTY_WEEKS})
"""

FILL_FORWARD = f"""
SELECT *, last_value(rate IGNORE NULLS) OVER (PARTITION BY fips ORDER BY date) AS filled FROM {_COUNTY_WEEKS}
"""

FILL_BACKWARD = f"""
SELECT *, first_value(rate IGNORE NULLS)
          OVER (PARTITION BY fips ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS filled
FROM {_COUNTY_WEEKS}
"""

COMPLETE_CALENDAR = f"""
SELECT date, state, admissions FROM {_STATE_DAYS}
FULL JOIN (SELECT state, unnest(generate_series(min(date), DATE '2023-08-19', INTERVAL 1 DAY))::DATE AS date
           FROM {_STATE_DAYS} GROUP BY state) USING (date, state)
"""
