"""DuckDB SQL equivalents of the jobs in :mod:`epiweave.plans.jobs`, using default parameters."""

from epiweave.plans import county, state
from epiweave.sql_fragments import (
    ADMISSIONS,
    CASE_DAYS,
    COUNTY_LABEL,
    NETWORK_COLUMNS,
    RATES,
    READINGS,
    REPAIRED_READINGS,
    STATE_OF_READING,
    STRATUM,
    VALID_READINGS,
    change,
    code,
    codes,
    landed,
    number,
    strict_sum,
)

STATE_HOSPITAL_DAILY = f"""
SELECT date, state AS state_code, inpatient_beds AS beds_total, inpatient_beds_used AS beds_used,
       inpatient_beds_used_covid AS beds_covid, total_staffed_adult_icu_beds AS icu_total,
       staffed_adult_icu_bed_occupancy AS icu_used, staffed_icu_adult_patients_confirmed_covid AS icu_covid,
       {ADMISSIONS} AS admissions
FROM hospital_state WHERE date >= DATE '2020-07-31'
"""

HOSPITAL_WITH_NATIONAL = f"""
WITH daily AS ({STATE_HOSPITAL_DAILY})
SELECT date, state_code, state_name, beds_total, beds_used, beds_covid, icu_total, icu_used, icu_covid, admissions
FROM daily LEFT JOIN state_names ON state_code = code
UNION ALL
SELECT date, 'US', 'United States', {strict_sum("beds_total")}, {strict_sum("beds_used")},
       coalesce(sum(beds_covid), 0)::BIGINT, {strict_sum("icu_total")}, {strict_sum("icu_used")},
       {strict_sum("icu_covid")}, {strict_sum("admissions")}
FROM daily GROUP BY date
"""

STATE_ADMISSIONS_TREND = f"""
WITH daily AS ({STATE_HOSPITAL_DAILY}),
series AS (
    SELECT date, state_name, code, admissions FROM daily JOIN state_names ON state_code = code
    UNION ALL
    SELECT date, 'United States', NULL, {strict_sum("admissions")} FROM daily GROUP BY date),
numbered AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY date) AS n FROM series),
averaged AS (
    SELECT *, CASE WHEN count(admissions) OVER w = 7 THEN avg(admissions) OVER w END AS admissions_avg7
    FROM numbered WINDOW w AS (PARTITION BY code ORDER BY n ROWS 6 PRECEDING)),
lagged AS (SELECT *, lag(admissions_avg7, 7) OVER (PARTITION BY code ORDER BY n) AS p FROM averaged)
SELECT date, state_name, admissions_avg7, {change("admissions_avg7", "p")} AS admissions_pct_change
FROM lagged WHERE dayofweek(date) = 6
"""

WEEKLY_DEATHS = f"""
SELECT data_period_end AS date,
       CASE WHEN jurisdiction_residence = 'New York and New York City' THEN 'New York'
            ELSE jurisdiction_residence END AS state_name,
       covid_deaths AS deaths, {number("covid_pct_of_total")} AS deaths_pct
FROM deaths
WHERE period_group = 'weekly' AND coalesce(jurisdiction_residence, '') NOT IN ('New York', 'New York City')
"""

WASTEWATER_STATE_NATIONAL = f"""
SELECT date_end AS date, {STATE_OF_READING} AS state_name, false AS is_national,
       avg(ptc_15d) AS ww_pct_change, avg(percentile) AS ww_percentile
FROM {VALID_READINGS} GROUP BY 1, 2
UNION ALL
SELECT date_end, 'United States', true, avg(ptc_15d), avg(percentile) FROM {VALID_READINGS} GROUP BY 1
"""

NATIONAL_TEST_POSITIVITY = f"""
SELECT mmwrweek_end AS date, 'United States' AS state_name, {number("percent_pos")} AS test_positivity,
       number_tested AS tests
FROM lab_tests WHERE level = 'National' AND posted = DATE '2023-08-09'
"""

STATE_WEEKLY_CASES = f"""
SELECT end_date + 3 AS date, state_name, {strict_sum("new_cases")} AS new_cases
FROM cases_state JOIN state_names ON code = CASE WHEN state = 'NYC' THEN 'NY' ELSE state END AND is_state
GROUP BY end_date, code, state_name
"""

CASES_WITH_NATIONAL = f"""
SELECT date, state_name, false AS is_national, new_cases FROM ({STATE_WEEKLY_CASES})
UNION ALL
SELECT end_date + 3, 'United States', true, {strict_sum("new_cases")} FROM cases_state GROUP BY end_date
"""

STATE_PANEL = f"""
WITH with_deaths AS (
    SELECT coalesce(h.date, d.date) AS date, coalesce(h.state_name, d.state_name) AS state_name,
           h.* EXCLUDE (date, state_name), d.deaths, d.deaths_pct
    FROM ({HOSPITAL_WITH_NATIONAL}) h FULL JOIN ({WEEKLY_DEATHS}) d
      ON h.date = d.date AND h.state_name IS NOT DISTINCT FROM d.state_name),
with_wastewater AS (
    SELECT coalesce(m.date, w.date) AS date, coalesce(m.state_name, w.state_name) AS state_name,
           m.* EXCLUDE (date, state_name), w.ww_pct_change, w.ww_percentile
    FROM (SELECT * FROM with_deaths WHERE NOT contains(coalesce(state_name, ''), 'Region')) m
    FULL JOIN ({WASTEWATER_STATE_NATIONAL}) w ON m.date = w.date AND m.state_name IS NOT DISTINCT FROM w.state_name),
merged AS (
    SELECT m.*, t.test_positivity, t.tests, c.new_cases,
           row_number() OVER (PARTITION BY m.state_name
                              ORDER BY m.date, state_code, admissions, beds_total, beds_used, beds_covid,
                                       icu_total, icu_used, icu_covid, ww_percentile, ww_pct_change, new_cases) AS n
    FROM with_wastewater m
    LEFT JOIN ({NATIONAL_TEST_POSITIVITY}) t ON m.date = t.date AND m.state_name = t.state_name
    LEFT JOIN ({CASES_WITH_NATIONAL}) c ON m.date = c.date AND m.state_name = c.state_name
    WHERE m.date IS NOT NULL),
averaged AS (
    SELECT *, CASE WHEN count(admissions) OVER w = 7 THEN avg(admissions) OVER w END AS admissions_avg7
    FROM merged WINDOW w AS (PARTITION BY state_name ORDER BY n ROWS 6 PRECEDING)),
lagged AS (SELECT *, lag(admissions_avg7, 7) OVER (PARTITION BY state_name ORDER BY n) AS p FROM averaged)
SELECT date, state_name, beds_total, beds_used, beds_total - beds_used AS beds_available, beds_covid,
       icu_total, icu_used, icu_total - icu_used AS icu_available, icu_covid, deaths, deaths_pct,
       ww_pct_change, ww_percentile, test_positivity, tests, new_cases,
       admissions_avg7, {change("admissions_avg7", "p")} AS admissions_pct_change
FROM lagged
"""

STATE_EXTRACT = f"""
SELECT * FROM ({STATE_PANEL}) WHERE dayofweek(date) = 6 OR date = (SELECT max(date_end) FROM wastewater)
"""

COUNTY_ADMISSIONS_CURRENT = f"""
SELECT week_end_date AS date, {code("fips_code")} AS fips, {COUNTY_LABEL} AS county_label,
       {number("total_adm_all_covid_confirmed")} AS admissions,
       {number("total_adm_all_covid_confirmed_per_100k")} AS admissions_per_100k,
       {number("admissions_covid_confirmed")} AS admissions_pct_change
FROM hospital_county
"""

COUNTY_ADMISSIONS_LEGACY = f"""
WITH reports AS (
    SELECT date_updated + 2 AS date, county_fips AS fips, {COUNTY_LABEL} AS county_label,
           ({number("covid_hospital_admissions_per_100k")} / 100000) * county_population AS admissions,
           {number("covid_hospital_admissions_per_100k")} AS admissions_per_100k
    FROM hospital_county_legacy),
lagged AS (
    SELECT *, lag(admissions) OVER (PARTITION BY fips ORDER BY date, admissions, admissions_per_100k, county_label) AS p
    FROM reports)
SELECT * EXCLUDE (p), {change("admissions", "p")} AS admissions_pct_change
FROM lagged WHERE date <= DATE '2023-05-05'
"""

COUNTY_ADMISSIONS_SPLICED = (
    f"({COUNTY_ADMISSIONS_CURRENT}) UNION ALL ({COUNTY_ADMISSIONS_LEGACY})"
)

JOIN_CROSSWALK_REPAIR = f"""
SELECT date_end, w.key_plot_id, percentile, coalesce({code("county_fips")}, sup_fips) AS fips,
       CASE WHEN county_fips IS NOT NULL THEN 'reported' WHEN sup_fips IS NOT NULL THEN 'crosswalk'
            ELSE 'none' END AS fips_source
FROM {READINGS} w LEFT JOIN site_crosswalk x ON w.key_plot_id = x.key_plot_id
"""

WASTEWATER_COUNTY = f"""
SELECT date_end AS date, fips, avg(ptc_15d) AS ww_pct_change, avg(percentile) AS ww_percentile
FROM {REPAIRED_READINGS} GROUP BY ALL
"""

UNPIVOT_SERIES = f"SELECT uid, {code('fips')} AS fips, date, cases FROM {CASE_DAYS}"

CUMULATIVE_TO_INCIDENT = f"""
WITH daily AS (SELECT uid, date, cases - lag(cases) OVER (PARTITION BY uid ORDER BY date) AS new_cases FROM {CASE_DAYS})
SELECT *, (CASE WHEN count(new_cases) OVER w = 7 THEN sum(new_cases) OVER w END)::BIGINT AS new_cases_sum7
FROM daily WINDOW w AS (PARTITION BY uid ORDER BY date ROWS 6 PRECEDING)
"""

COUNTY_WEEKLY_CASES = f"""
WITH sums AS ({CUMULATIVE_TO_INCIDENT}),
calendar AS (
    SELECT {code("fips")} AS fips, min(uid) AS uid,
           unnest(generate_series((SELECT min(date) FROM sums), DATE '2023-08-19', INTERVAL 1 DAY))::DATE AS date
    FROM cases_county_wide WHERE fips IS NOT NULL GROUP BY 1)
SELECT date, fips, new_cases_sum7 AS new_cases FROM calendar LEFT JOIN sums USING (uid, date) WHERE dayofweek(date) = 6
"""

COUNTY_PANEL = f"""
WITH admissions AS (
    SELECT *, 0 AS era FROM ({COUNTY_ADMISSIONS_CURRENT}) UNION ALL SELECT *, 1 FROM ({COUNTY_ADMISSIONS_LEGACY})),
merged AS (
    SELECT * FROM (SELECT *, true AS on_spine FROM ({COUNTY_WEEKLY_CASES}))
    FULL JOIN (SELECT * FROM ({WASTEWATER_COUNTY}) WHERE date IS NOT NULL AND fips IS NOT NULL) USING (date, fips)
    LEFT JOIN admissions USING (date, fips)),
spine_labels AS (
    SELECT fips, date, first(county_label ORDER BY era, county_label) AS given
    FROM merged WHERE on_spine AND county_label IS NOT NULL GROUP BY ALL),
first_pass AS (
    SELECT m.* REPLACE (coalesce(county_label, CASE WHEN on_spine THEN given END) AS county_label)
    FROM merged m ASOF LEFT JOIN spine_labels l ON m.fips = l.fips AND m.date < l.date),
all_labels AS (
    SELECT fips, date, last(county_label ORDER BY era, county_label) AS given
    FROM first_pass WHERE county_label IS NOT NULL GROUP BY ALL)
SELECT m.date, m.fips, coalesce(county_label, given) AS county_label, admissions, admissions_per_100k,
       admissions_pct_change, ww_pct_change, ww_percentile, new_cases
FROM first_pass m ASOF LEFT JOIN all_labels l ON m.fips = l.fips AND m.date > l.date
"""

COUNTY_EXTRACT = f"""
SELECT * FROM ({COUNTY_PANEL})
WHERE county_label IS NOT NULL AND (dayofweek(date) = 6 OR date = (SELECT max(date_end) FROM {VALID_READINGS}))
"""

COUNTY_DIRECTORY = f"""
WITH mentions(place, feed, trust, turn, fips, county_name, state_name, population, spot) AS (
    SELECT 1, 'cases_county_wide', 3, uid, {code("fips")}, admin2, province_state, NULL,
           CASE WHEN abs(lat) <= 90 AND abs(long_) <= 180 AND (lat <> 0 OR long_ <> 0) THEN [lat, long_] END
    FROM cases_county_wide
    UNION ALL
    SELECT 2, 'hospital_county', 1, DATE '2000-01-01' - week_end_date, {code("fips_code")}, county, state, NULL, NULL
    FROM hospital_county
    UNION ALL
    SELECT 3, 'hospital_county_legacy', 2, DATE '2000-01-01' - date_updated, {code("county_fips")}, county, state,
           county_population, NULL
    FROM hospital_county_legacy
    UNION ALL
    SELECT 4, 'site_crosswalk', NULL, NULL, {code("sup_fips")}, NULL, NULL, NULL, NULL FROM site_crosswalk
    UNION ALL
    SELECT 5, 'wastewater', NULL, NULL, unnest({codes("county_fips")}), NULL, NULL, NULL, NULL FROM wastewater)
SELECT fips,
       first(county_name ORDER BY trust, turn NULLS LAST, county_name) FILTER (county_name NOT NULL) AS county_name,
       first(state_name ORDER BY trust, turn NULLS LAST, state_name) FILTER (state_name NOT NULL) AS state_name,
       first(population ORDER BY trust, turn NULLS LAST, population) FILTER (population > 0) AS population,
       first(spot[1] ORDER BY turn) FILTER (spot NOT NULL) AS lat,
       first(spot[2] ORDER BY turn) FILTER (spot NOT NULL) AS long_,
       count(DISTINCT county_name) AS name_count,
       array_to_string([held.feed FOR held IN list_sort(list(DISTINCT {{'place': place, 'feed': feed}}))], ',') AS feeds
FROM mentions WHERE fips IS NOT NULL GROUP BY fips
"""

RESPIRATORY_EXTRACT = (
    f"SELECT {STRATUM}, {NETWORK_COLUMNS} FROM {RATES} GROUP BY {STRATUM}"
)

_TEXT_COLUMNS = {
    "hospital_state": ["state"],
    "deaths": ["period_group", "jurisdiction_residence"],
    "wastewater": ["key_plot_id", "reporting_jurisdiction", "county_fips"],
    "cases_state": ["state"],
    "hospital_county": ["fips_code", "county", "state"],
    "hospital_county_legacy": ["county_fips", "county", "state"],
    "respiratory": ["age_group", "sex", "race_ethnicity", "site"],
    "site_crosswalk": ["key_plot_id", "sup_fips"],
    "cases_county_wide": ["fips"],
}
_LANDED = ", ".join(
    f"{feed} AS (SELECT {landed(*cols)} FROM main.{feed})"
    for feed, cols in _TEXT_COLUMNS.items()
)

REFRESH_ALL_EXTRACTS = f"WITH {_LANDED} " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS extract_name, count(*) AS row_count, {num_cols} AS column_count, min({date_expr}) AS first_date,
           max({date_expr}) AS last_date, count(DISTINCT {geography_col}) AS geographies,
           coalesce(sum({num_cols} - list_count([*COLUMNS(*)])), 0)::BIGINT AS empty_fields
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ({extract_sql}))
    """
    for name, num_cols, date_expr, geography_col, extract_sql in (
        ("state", 19, "date::DATE", "state_name", STATE_EXTRACT),
        ("county", 9, "date::DATE", "fips", COUNTY_EXTRACT),
        ("respiratory", 9, "week_ending_date::DATE", "site", RESPIRATORY_EXTRACT),
    )
)

STATE_MEASURES = [name for name in state.LAYOUT.labels if name not in state.KEYS]
COUNTY_MEASURES = [
    name for name in county.LAYOUT.labels if name not in (*county.KEYS, "county_label")
]

# Union of the state and county extracts, with each row's measures packed into a list of structs.
MEASURED_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS extract_name, date, {geography_col} AS geography,
           [{", ".join(f"struct_pack(measure := '{m}', value := {m}::DOUBLE)" for m in measures)}] AS cells
    FROM ({extract_sql})
    """
    for name, geography_col, measures, extract_sql in (
        ("state", "state_name", STATE_MEASURES, STATE_EXTRACT),
        ("county", "fips", COUNTY_MEASURES, COUNTY_EXTRACT),
    )
)

EXTRACT_LATEST_VALUES = f"""
WITH daily AS MATERIALIZED (
    SELECT extract_name, geography, measure, date, max(value) AS value
    FROM (SELECT *, unnest(cells, recursive := true) FROM ({MEASURED_ROWS}))
    WHERE geography IS NOT NULL AND date <= DATE '2023-08-19' AND isfinite(value) GROUP BY ALL),
latest AS (SELECT * FROM daily QUALIFY date = max(date) OVER (PARTITION BY extract_name, geography, measure))
SELECT l.extract_name, l.geography, l.measure, l.date AS latest_date, l.value AS latest_value,
       (DATE '2023-08-19' - l.date)::INTEGER AS age_days, p.date AS previous_date, p.value AS previous_value
FROM latest l ASOF LEFT JOIN daily p
  ON l.extract_name = p.extract_name AND l.geography = p.geography AND l.measure = p.measure AND l.date - 7 >= p.date
"""

_PREVIOUS_LOAD = "WITH " + ", ".join(
    f"{feed} AS (SELECT * FROM main.{feed} WHERE received_at < DATE '2023-08-01')"
    for feed in ("wastewater", "respiratory")
)

PUBLISH_CURRENT_EXTRACTS = " UNION ALL ".join(
    f"""
    ({ctes} SELECT {refresh} AS refresh, '{name}' AS extract_name, '{name}/current' AS location, count(*) AS row_count,
            max({date_col}) AS last_date, coalesce(sum({level_col}) FILTER (isfinite({level_col})), 0) AS level_sum
     FROM ({extract_sql}))
    """
    for refresh, ctes in ((1, _PREVIOUS_LOAD), (2, ""))
    for name, date_col, level_col, extract_sql in (
        ("state", "date", "ww_percentile", STATE_EXTRACT),
        ("county", "date", "ww_percentile", COUNTY_EXTRACT),
        ("respiratory", "week_ending_date", "net_combined", RESPIRATORY_EXTRACT),
    )
)
