"""DuckDB SQL equivalents of the jobs in :mod:`epiweave.ingest.jobs`, using their default parameters."""

from epiweave.plans.jobs_sql import COUNTY_EXTRACT, STATE_EXTRACT, STATE_MEASURES
from epiweave.quality.jobs_sql import USABLE_PAGES
from epiweave.sql_fragments import (
    READINGS,
    REPAIRED_READINGS,
    code,
    date_field,
    number,
    number_field,
    page_records,
    text_field,
)

INGEST_WASTEWATER_FILES = f"""
SELECT file_id, {date_field("date_end")} AS date_end, {text_field("key_plot_id")} AS key_plot_id,
       {text_field("reporting_jurisdiction")} AS reporting_jurisdiction,
       {code(text_field("county_fips"))} AS county_fips,
       {number_field("ptc_15d")} AS ptc_15d, {number_field("percentile")} AS percentile
FROM {page_records("wastewater", "date_end")}
"""

INGEST_WIDE_CASE_FILES = rf"""
WITH cells AS (
    SELECT file_id, {code(text_field("FIPS"))} AS fips, unnest(header) AS heading, trim(unnest(fields), ' ') AS cell
    FROM {page_records("cases_county_wide", "FIPS")})
SELECT file_id, fips, try_strptime(regexp_replace(heading, '/(\d\d)$', '/20\1'), '%m/%d/%Y')::DATE AS date,
       try_cast(regexp_extract(cell, '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT) AS cases
FROM cells WHERE regexp_full_match(heading, '\d\d?/\d\d?/\d\d(\d\d)?') AND date IS NOT NULL
"""

LOAD_CROSSWALK = """
SELECT key_plot_id, CASE WHEN count(DISTINCT sup_fips) = 1 THEN min(sup_fips) END AS sup_fips,
       CASE count(DISTINCT x.sup_fips) WHEN 0 THEN 'no_code' WHEN 1 THEN 'ok' ELSE 'conflict' END AS status,
       count(*) AS entries,
       (SELECT count(*) FROM wastewater w WHERE w.key_plot_id = x.key_plot_id) AS readings,
       (SELECT count(*) FROM wastewater w WHERE w.key_plot_id = x.key_plot_id AND county_fips IS NULL)
           AS uncoded_readings
FROM site_crosswalk x WHERE key_plot_id IS NOT NULL GROUP BY key_plot_id
"""

UPSERT_WASTEWATER_READINGS = f"""
SELECT key_plot_id, date_end, ptc_15d, percentile, received_at
FROM {READINGS} WHERE key_plot_id IS NOT NULL AND date_end IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key_plot_id, date_end
                           ORDER BY received_at DESC, percentile DESC NULLS LAST, ptc_15d DESC NULLS LAST) = 1
"""

WASTEWATER_COUNTY_INCREMENTAL = f"""
SELECT date_end AS date, fips, count(*) AS readings, avg(ptc_15d) AS ww_pct_change, avg(percentile) AS ww_percentile,
       CASE WHEN min(received_at) >= DATE '2023-08-01' THEN 'inserted'
            WHEN max(received_at) >= DATE '2023-08-01' THEN 'updated' ELSE 'kept' END AS last_action
FROM {REPAIRED_READINGS} WHERE date_end IS NOT NULL AND fips IS NOT NULL GROUP BY 1, 2
"""

_PUBLISHED_MEANS = f"""
SELECT date, fips, true AS found, min(ww_pct_change) AS ww_pct_change, min(ww_percentile) AS ww_percentile
FROM ({COUNTY_EXTRACT}) GROUP BY date, fips
"""

COUNTY_EXTRACT_CHANGES = f"""
SELECT date, fips,
       CASE WHEN o.found IS NULL THEN 'insert' WHEN n.found IS NULL THEN 'delete'
            WHEN abs(o.ww_pct_change - n.ww_pct_change) > 0.000001 OR abs(o.ww_percentile - n.ww_percentile) > 0.000001
              OR (o.ww_pct_change IS NULL) <> (n.ww_pct_change IS NULL)
              OR (o.ww_percentile IS NULL) <> (n.ww_percentile IS NULL) THEN 'update' END AS change,
       o.ww_pct_change AS old_ww_pct_change, n.ww_pct_change AS new_ww_pct_change,
       o.ww_percentile AS old_ww_percentile, n.ww_percentile AS new_ww_percentile
FROM (WITH wastewater AS (SELECT * FROM main.wastewater WHERE received_at < DATE '2023-08-01') {_PUBLISHED_MEANS}) o
FULL JOIN ({_PUBLISHED_MEANS}) n USING (date, fips)
WHERE change IS NOT NULL
"""

_OCCURRENCES = f"""
SELECT *, (row_number() OVER (PARTITION BY date, state_name ORDER BY {", ".join(STATE_MEASURES)}))::INTEGER
           AS occurrence
FROM ({STATE_EXTRACT})
"""
_CHANGED = ", ".join(
    f"CASE WHEN o.{m} IS DISTINCT FROM n.{m} AND coalesce(abs(o.{m} - n.{m}) > 0.000001, true) THEN '{m}' END"
    for m in STATE_MEASURES
)

STATE_EXTRACT_CHANGES = f"""
SELECT coalesce(n.date, o.date) AS date, coalesce(n.state_name, o.state_name) AS state_name,
       coalesce(n.occurrence, o.occurrence) AS occurrence,
       CASE WHEN o.date IS NULL THEN 'insert' WHEN n.date IS NULL THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN change = 'update' THEN concat_ws(',', {_CHANGED}) END AS changed_measures,
       {", ".join(f"CASE WHEN change = 'delete' THEN o.{m} ELSE n.{m} END AS {m}" for m in STATE_MEASURES)}
FROM (WITH wastewater AS (SELECT * FROM main.wastewater WHERE received_at < DATE '2023-05-17'),
           hospital_state AS (SELECT * FROM main.hospital_state WHERE date < DATE '2023-05-10'),
           deaths AS (SELECT * FROM main.deaths WHERE data_period_end < DATE '2023-05-10'),
           cases_state AS (SELECT * FROM main.cases_state WHERE end_date < DATE '2023-05-10')
      {_OCCURRENCES.replace("posted = DATE '2023-08-09'", "posted = DATE '2023-05-17'")}) o
FULL JOIN ({_OCCURRENCES}) n
  ON o.date = n.date AND o.state_name IS NOT DISTINCT FROM n.state_name AND o.occurrence = n.occurrence
WHERE changed_measures IS DISTINCT FROM ''
"""

MERGE_TEST_POSTINGS = f"""
WITH postings AS (
    SELECT DISTINCT level, mmwrweek_end, posted, {number("percent_pos")} AS percent_pos, number_tested
    FROM lab_tests WHERE level IS NOT NULL AND mmwrweek_end IS NOT NULL AND posted IS NOT NULL),
starts AS (
    SELECT * FROM postings WINDOW w AS (PARTITION BY level, mmwrweek_end ORDER BY posted)
    QUALIFY row_number() OVER w = 1 OR percent_pos IS DISTINCT FROM lag(percent_pos) OVER w
         OR number_tested IS DISTINCT FROM lag(number_tested) OVER w)
SELECT level, mmwrweek_end, (row_number() OVER w)::INTEGER AS version, posted AS valid_from,
       lead(posted) OVER w AS valid_to, percent_pos, number_tested
FROM starts WINDOW w AS (PARTITION BY level, mmwrweek_end ORDER BY posted)
"""

RECOVER_SHORT_RECORDS = f"""
WITH numbered AS (
    SELECT file_id, feed, header, generate_subscripts(records, 1) AS record_number, unnest(records) AS fields
    FROM {USABLE_PAGES}),
headed AS (
    SELECT *, generate_subscripts(header, 1)::INTEGER AS field_number, unnest(header) AS column_name
    FROM numbered WHERE len(fields) < len(header))
SELECT file_id, feed, record_number, field_number, column_name,
       nullif(nullif(trim(fields[field_number], ' '), ''), 'NA') AS field_text, field_number > len(fields) AS padded
FROM headed
"""
