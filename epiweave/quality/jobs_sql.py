"""DuckDB SQL reference queries for the jobs in :mod:`epiweave.quality.jobs`, using default parameters."""

import string

from epiweave.plans.jobs_sql import (
    COUNTY_ADMISSIONS_SPLICED,
    COUNTY_EXTRACT,
    COUNTY_PANEL,
    COUNTY_WEEKLY_CASES,
    MEASURED_ROWS,
    STATE_EXTRACT,
    STATE_PANEL,
    WASTEWATER_COUNTY,
)
from epiweave.sources.feeds import PUBLISHED_FEEDS
from epiweave.sql_fragments import (
    ADMISSIONS,
    CASE_DAYS,
    PAGES,
    READINGS,
    STATE_OF_READING,
    VALID_READINGS,
    code,
    number,
    strict_sum,
)

FEED_FILE_AUDIT = f"""
SELECT file_id, feed,
       CASE WHEN header IS NULL THEN 'empty'
            WHEN list_contains(header, CASE feed WHEN 'wastewater' THEN 'date_end' WHEN 'cases_county_wide' THEN 'FIPS'
                                                 WHEN 'respiratory' THEN 'week_ending_date' END) THEN 'ok'
            ELSE 'bad_header' END AS status,
       CASE WHEN status = 'ok' THEN len([r FOR r IN records IF len(r) = len(header)]) ELSE 0 END AS good_records,
       CASE WHEN status = 'ok' THEN len([r FOR r IN records IF len(r) <> len(header)]) ELSE 0 END AS bad_records,
       (SELECT min(file_id) FROM feed_files e WHERE e.feed = p.feed AND e.body = p.body AND e.file_id < p.file_id)
           AS duplicate_of
FROM {PAGES} p
"""

USABLE_PAGES = f"(FROM {PAGES} WHERE file_id IN (SELECT file_id FROM ({FEED_FILE_AUDIT}) WHERE status = 'ok'))"

FEED_SCHEMA_DRIFT = rf"""
WITH downloads AS MATERIALIZED (
    SELECT file_id, feed, fetched_at, header, lag(file_id) OVER w AS previous_file_id, lag(header) OVER w AS previous,
           flatten(list(header) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS earlier
    FROM {USABLE_PAGES} WINDOW w AS (PARTITION BY feed ORDER BY fetched_at, file_id)),
headings AS (SELECT *, unnest(list_distinct(header || previous)) AS column_name FROM downloads WHERE previous NOT NULL)
SELECT file_id, feed, fetched_at, previous_file_id, column_name,
       CASE WHEN NOT list_contains(header, column_name) THEN 'removed'
            WHEN list_contains(earlier, column_name) THEN 'restored' ELSE 'added' END AS change,
       CASE feed WHEN 'wastewater' THEN column_name IN ('date_end', 'key_plot_id', 'reporting_jurisdiction',
                                                        'county_fips', 'ptc_15d', 'percentile')
                 WHEN 'respiratory' THEN column_name IN ('week_ending_date', 'age_group', 'sex', 'race_ethnicity',
                                                         'site', 'surveillance_network', 'weekly_rate')
                 ELSE column_name = 'FIPS' OR (column_name SIMILAR TO '\d\d?/\d\d?/\d\d'
                                               AND try_strptime(column_name, '%m/%d/%y') IS NOT NULL) END AS needed
FROM headings WHERE column_name <> '' AND list_contains(header, column_name) <> list_contains(previous, column_name)
"""

REFRESH_ROW_ACCOUNTING = f"""
WITH readings AS MATERIALIZED (SELECT row_number() OVER () AS n, * FROM {READINGS}),
keyed(extract_name, feed, n, dated, is_kept, date, place) AS (
    SELECT 'state', 'hospital_state', row_number() OVER (), date,
           date >= DATE '2020-07-31' AND NOT contains(coalesce(state_name, ''), 'Region'), date, state_name
    FROM hospital_state LEFT JOIN state_names ON state = code
    UNION ALL
    SELECT 'state', 'deaths', row_number() OVER (), data_period_end,
           period_group = 'weekly' AND coalesce(jurisdiction_residence, '') NOT IN ('New York', 'New York City')
               AND NOT contains(coalesce(jurisdiction_residence, ''), 'Region'),
           data_period_end, CASE jurisdiction_residence WHEN 'New York and New York City' THEN 'New York'
                                 ELSE jurisdiction_residence END
    FROM deaths
    UNION ALL
    SELECT 'state', 'wastewater', n, date_end, percentile <= 100, date_end, {STATE_OF_READING} FROM readings
    UNION ALL
    SELECT 'state', 'lab_tests', row_number() OVER (), mmwrweek_end, level = 'National' AND posted = DATE '2023-08-09',
           mmwrweek_end, 'United States'
    FROM lab_tests
    UNION ALL
    SELECT 'state', 'cases_state', row_number() OVER (), end_date, is_state, end_date + 3, state_name
    FROM cases_state LEFT JOIN state_names ON code = CASE WHEN state = 'NYC' THEN 'NY' ELSE state END
    UNION ALL
    SELECT 'county', 'hospital_county', row_number() OVER (), week_end_date, true, week_end_date, {code("fips_code")}
    FROM hospital_county
    UNION ALL
    SELECT 'county', 'hospital_county_legacy', row_number() OVER (), date_updated,
           date_updated + 2 <= DATE '2023-05-05', date_updated + 2, county_fips
    FROM hospital_county_legacy
    UNION ALL
    SELECT 'county', 'wastewater', n, date_end, percentile <= 100, date_end, coalesce({code("county_fips")}, sup_fips)
    FROM readings LEFT JOIN site_crosswalk USING (key_plot_id)),
reached(extract_name, date, place, step) AS (
    SELECT 'state', date, state_name, 3 FROM ({STATE_PANEL})
    UNION SELECT 'state', date, state_name, 4 FROM ({STATE_EXTRACT})
    UNION SELECT 'county', date, fips, 3 FROM ({COUNTY_PANEL})
    UNION SELECT 'county', date, fips, 4 FROM ({COUNTY_EXTRACT})),
traced AS (
    SELECT k.extract_name, feed, n, dated, max(CASE WHEN is_kept THEN coalesce(step, 2) ELSE 1 END) AS furthest
    FROM keyed k LEFT JOIN reached r
      ON k.extract_name = r.extract_name AND k.date = r.date AND k.place IS NOT DISTINCT FROM r.place
    GROUP BY ALL)
SELECT extract_name, feed, date_trunc('month', dated)::DATE AS month_start,
       ['filtered', 'unmatched', 'unpublished', 'published'][furthest] AS outcome, count(*) AS row_count
FROM traced GROUP BY ALL
"""

FEED_PARSE_PROBLEMS = rf"""
WITH numbered AS MATERIALIZED (
    SELECT file_id, header, generate_subscripts(records, 1) AS record_number, unnest(records) AS fields
    FROM {USABLE_PAGES}),
cells AS (
    SELECT file_id, record_number, generate_subscripts(fields, 1)::INTEGER AS field_number,
           unnest(header) AS column_name, trim(unnest(fields), ' ') AS found
    FROM numbered WHERE len(fields) = len(header))
SELECT file_id, record_number, field_number, column_name,
       CASE WHEN column_name IN ('date_end', 'week_ending_date')
             AND try_cast(regexp_extract(found, '^\d\d\d\d-\d\d-\d\d') AS DATE) IS NULL THEN 'bad_date'
            WHEN column_name IN ('ptc_15d', 'percentile', 'weekly_rate')
             AND NOT (found SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
                      AND coalesce(isfinite(try_cast(found AS DOUBLE)), false)) THEN 'bad_number'
            WHEN try_strptime(column_name, ['%m/%d/%y', '%m/%d/%Y']) IS NOT NULL
             AND try_cast(regexp_extract(found, '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT) IS NULL THEN 'bad_count'
       END AS problem, found
FROM cells WHERE found NOT IN ('', 'NA', 'NaN') AND problem IS NOT NULL
UNION ALL
SELECT file_id, record_number, 0, NULL,
       CASE WHEN len(fields) < len(header) THEN 'too_few_fields' ELSE 'too_many_fields' END, len(fields)::VARCHAR
FROM numbered WHERE len(fields) <> len(header)
"""

EXTRACT_RELEASE_CHECK = f"""
WITH published AS MATERIALIZED ({MEASURED_ROWS}),
judged AS (
    SELECT extract_name, date, geography, measure,
           CASE WHEN isinf(value) THEN 'infinite'
                WHEN value < 0 AND measure NOT IN ('ww_pct_change', 'admissions_pct_change') THEN 'negative'
                WHEN value > 100 AND measure IN ('deaths_pct', 'test_positivity') THEN 'over_100' END AS rule
    FROM (SELECT *, unnest(cells, recursive := true) FROM published)
    UNION ALL
    SELECT extract_name, date, geography, 'row', 'no_geography' FROM published WHERE geography IS NULL
    UNION ALL
    SELECT extract_name, date, geography, 'row', 'repeated_key' FROM published
    QUALIFY count(*) OVER (PARTITION BY extract_name, date, geography) > 1)
SELECT extract_name, date, geography, rule, measure, count(*) AS row_count
FROM judged WHERE rule IS NOT NULL GROUP BY ALL
"""

_DISTINCT_ROWS = {
    feed: "(SELECT DISTINCT "
    + ", ".join(
        f"{number(name)} AS {name}" if dtype == "double" else name
        for name, dtype in feed.columns.items()
    )
    + (", COLUMNS('^d_[0-9_]+$')" if feed.wide else "")
    + f" FROM {feed.name})"
    for feed in PUBLISHED_FEEDS
}

FEED_KEY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed, count(*) AS row_count, count(*) - (SELECT count(*) FROM {distinct_sql}) AS repeated_rows,
           count(*) FILTER ({" OR ".join(f"{column} IS NULL" for column in feed.key)}) AS null_key_rows,
           (SELECT count(*) FROM (SELECT 1 FROM {distinct_sql}
                                  WHERE {" AND ".join(f"{column} IS NOT NULL" for column in feed.key)}
                                  GROUP BY {", ".join(feed.key)} HAVING count(*) > 1)) AS conflicting_keys,
           max({feed.date or "NULL::DATE"}) AS latest_date
    FROM {feed.name}
    """ for feed, distinct_sql in _DISTINCT_ROWS.items())

FEED_MEASURE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{feed.name}' AS feed, '{measure}' AS measure, month_start, count(*) AS row_count,
           count(*) - count(v) AS null_count, count(*) FILTER (v < 0) AS negative_count,
           min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
    FROM (SELECT date_trunc('month', {feed.date})::DATE AS month_start, {number(f"{measure}::DOUBLE")} AS v
          FROM {feed.name})
    GROUP BY month_start
    """
    for feed in PUBLISHED_FEEDS
    for measure, dtype in feed.columns.items()
    if feed.date and dtype in ("bigint", "double")
)

_LOWERCASE_TRANSLATE_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

UNMATCHED_GEOGRAPHIES = " UNION ALL ".join(
    f"""
    SELECT *, (SELECT min(state_name) FROM state_names
               WHERE translate(trim({lookup_col}, ' '), {_LOWERCASE_TRANSLATE_ARGS}) = translate(trim(geography, ' '), {_LOWERCASE_TRANSLATE_ARGS})) AS suggestion
    FROM (SELECT '{feed}' AS feed, {geography_col} AS geography, count(*) AS row_count,
                 min({date_col}) AS first_date, max({date_col}) AS last_date
          FROM {feed} ANTI JOIN state_names ON {geography_col} = {lookup_col} GROUP BY {geography_col})
    """
    for feed, date_col, geography_col, lookup_col in (
        ("hospital_state", "date", "state", "code"),
        ("cases_state", "end_date", "state", "code"),
        ("deaths", "data_period_end", "jurisdiction_residence", "state_name"),
        ("wastewater", "date_end", "reporting_jurisdiction", "state_name"),
    )
)

LOST_COUNTY_ADMISSIONS = f"""
WITH spine AS ({COUNTY_WEEKLY_CASES})
SELECT date, fips, county_label, admissions,
       CASE WHEN date IS NULL OR fips IS NULL THEN 'no_key'
            WHEN fips NOT IN (SELECT fips FROM spine) THEN 'no_case_series' ELSE 'off_calendar' END AS reason
FROM ({COUNTY_ADMISSIONS_SPLICED})
ANTI JOIN spine USING (date, fips) ANTI JOIN ({WASTEWATER_COUNTY}) USING (date, fips)
"""

NATIONAL_SUM_BLOCKERS = f"""
SELECT DISTINCT date, measure, state AS state_code, count(v) OVER w AS reporting_rows,
       coalesce(sum(v) OVER w, 0)::BIGINT AS partial_sum
FROM (SELECT *, {ADMISSIONS} AS admissions FROM hospital_state WHERE date >= DATE '2020-07-31')
UNPIVOT INCLUDE NULLS (v FOR measure IN (inpatient_beds, inpatient_beds_used, total_staffed_adult_icu_beds,
    staffed_adult_icu_bed_occupancy, staffed_icu_adult_patients_confirmed_covid, admissions))
WINDOW w AS (PARTITION BY date, measure) QUALIFY v IS NULL
"""

REPEAT_INFLATION = " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure, date, every.n - once.n AS repeated_rows,
           every.total AS published, once.total AS without_repeats
    FROM (SELECT {date_expr} AS date, count(*) AS n, {strict_sum(value_expr)} AS total FROM {feed} GROUP BY 1) every
    JOIN (SELECT {date_expr} AS date, count(*) AS n, {strict_sum(value_expr)} AS total
          FROM (SELECT DISTINCT * FROM {feed}) GROUP BY 1) once USING (date)
    WHERE repeated_rows > 0
    """
    for measure, feed, date_expr, value_expr in (
        (
            "admissions",
            "(FROM hospital_state WHERE date >= DATE '2020-07-31')",
            "date",
            ADMISSIONS,
        ),
        ("new_cases", "cases_state", "end_date + 3", "new_cases"),
    )
)

COUNTY_STATE_CASE_RECONCILIATION = f"""
WITH days AS {CASE_DAYS},
reported AS (
    SELECT state_name, end_date, {strict_sum("new_cases")} AS state_cases
    FROM (SELECT DISTINCT * FROM cases_state)
    JOIN state_names ON code = CASE WHEN state = 'NYC' THEN 'NY' ELSE state END AND is_state
    WHERE end_date IN (SELECT date FROM days) AND end_date - 7 IN (SELECT date FROM days)
    GROUP BY code, state_name, end_date),
counted AS (
    SELECT a.province_state AS state_name, a.date AS end_date, sum(a.cases - b.cases)::BIGINT AS county_cases,
           count(a.cases - b.cases) AS counties
    FROM days a JOIN days b ON a.uid = b.uid AND a.date - 7 = b.date GROUP BY ALL)
SELECT state_name, end_date, state_cases, county_cases, coalesce(counties, 0) AS counties,
       state_cases - county_cases AS difference
FROM reported LEFT JOIN counted USING (state_name, end_date)
"""

JOIN_FULL_PANEL = f"""
WITH c AS (SELECT week_end_date AS date, {code("fips_code")} AS fips, 1 AS found,
                  max({number("total_adm_all_covid_confirmed_per_100k")}) AS current_rate
           FROM hospital_county GROUP BY 1, 2),
l AS (SELECT date_updated + 2 AS date, {code("county_fips")} AS fips, 1 AS found,
             max({number("covid_hospital_admissions_per_100k")}) AS legacy_rate
      FROM hospital_county_legacy GROUP BY 1, 2),
w AS (SELECT date_end AS date, {code("county_fips")} AS fips, 1 AS found, avg(percentile) AS ww_percentile
      FROM {VALID_READINGS} GROUP BY 1, 2)
SELECT coalesce(c.date, l.date, w.date) AS date, coalesce(c.fips, l.fips, w.fips) AS fips,
       current_rate, legacy_rate, ww_percentile, list_count([c.found, l.found, w.found])::INTEGER AS feeds
FROM c FULL JOIN l ON c.date IS NOT DISTINCT FROM l.date AND c.fips IS NOT DISTINCT FROM l.fips
FULL JOIN w ON coalesce(c.date, l.date) IS NOT DISTINCT FROM w.date
           AND coalesce(c.fips, l.fips) IS NOT DISTINCT FROM w.fips
"""

SITE_REPORTING_GAPS = """
WITH horizon AS (SELECT max(date_end) FROM wastewater),
calendar AS (
    SELECT key_plot_id, unnest(generate_series(min(date_end), (FROM horizon), INTERVAL 1 DAY))::DATE AS date_end
    FROM wastewater WHERE key_plot_id IS NOT NULL GROUP BY key_plot_id),
silent AS (
    SELECT *, date_end - (row_number() OVER (PARTITION BY key_plot_id ORDER BY date_end))::INTEGER AS run
    FROM calendar ANTI JOIN wastewater USING (key_plot_id, date_end))
SELECT key_plot_id, min(date_end) AS gap_start, max(date_end) AS gap_end, count(*)::INTEGER AS days,
       max(date_end) = (FROM horizon) AS ongoing
FROM silent GROUP BY key_plot_id, run
"""

WASTEWATER_REPORTING_DELAY = f"""
WITH delays AS (
    SELECT reporting_jurisdiction, date_end, (min(received_at)::DATE - date_end)::INTEGER AS delay,
           count(DISTINCT (ptc_15d, percentile)) > 1 AS is_revised
    FROM {READINGS} WHERE reporting_jurisdiction IS NOT NULL AND key_plot_id IS NOT NULL AND date_end IS NOT NULL
    GROUP BY reporting_jurisdiction, key_plot_id, date_end)
SELECT reporting_jurisdiction, date_trunc('month', date_end)::DATE AS month_start, count(*) AS readings,
       count(*) FILTER (is_revised) AS revised, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_days, max(delay) AS max_days
FROM delays GROUP BY 1, 2
"""

APPROX_DOMINANT_COUNTIES = f"""
SELECT {code("county_fips")} AS fips, count(*) AS readings, (sum(count(*)) OVER ())::BIGINT AS total_readings
FROM {VALID_READINGS} WHERE county_fips IS NOT NULL GROUP BY 1 QUALIFY readings >= 0.004 * total_readings
"""

CROSSWALK_GAPS = f"""
WITH favourites AS (
    SELECT key_plot_id, {code("county_fips")} AS suggested_fips FROM {VALID_READINGS} WHERE county_fips IS NOT NULL
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY key_plot_id ORDER BY count(*) DESC, suggested_fips) = 1)
SELECT key_plot_id, count(*) AS readings, count(*) FILTER (county_fips IS NULL) AS lost_readings,
       max(date_end) FILTER (county_fips IS NULL) AS last_lost_date, suggested_fips
FROM {VALID_READINGS} LEFT JOIN favourites USING (key_plot_id)
ANTI JOIN (FROM site_crosswalk WHERE sup_fips IS NOT NULL) USING (key_plot_id)
WHERE key_plot_id IS NOT NULL GROUP BY key_plot_id, suggested_fips HAVING lost_readings > 0
"""
