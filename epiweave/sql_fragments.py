"""SQL fragments shared by the ``*_sql`` modules, which define each job's expected output in DuckDB SQL.

The reference SQL favors readability over speed and queries views named after the feeds. It documents the
business rules, and the tests compare every job against it.
"""

from __future__ import annotations


def number(value: str) -> str:
    """Convert NaN to null in a double expression."""
    return f"(CASE WHEN NOT isnan({value}) THEN {value} END)"


def code(raw_code: str) -> str:
    """Normalize a county FIPS code: strip a trailing ``.0`` and zero-pad to five characters."""
    stripped = rf"regexp_replace({raw_code}, '\.0$', '')"
    return f"(CASE WHEN length({stripped}) < 5 THEN lpad({stripped}, 5, '0') ELSE {stripped} END)"


def codes(code_list: str) -> str:
    """Split a comma-separated list into distinct, normalized FIPS codes."""
    items = f"[trim(piece, ' ') FOR piece IN string_split({code_list}, ',')]"
    return f"list_distinct([{code('item')} FOR item IN {items} IF item <> ''])"


def change(current: str, previous: str) -> str:
    """Compute percent change. A zero baseline gives signed infinity, or null if both values are zero."""
    return number(
        f"""CASE WHEN {previous} <> 0 THEN 100 * ({current} - {previous}) / {previous}
                 WHEN {previous} = 0 AND {current} > 0 THEN 'inf'::DOUBLE
                 WHEN {previous} = 0 AND {current} < 0 THEN '-inf'::DOUBLE END"""
    )


def strict_sum(value: str, sql_type: str = "BIGINT") -> str:
    """Sum the values, returning null if any of them is null."""
    return (
        f"(CASE WHEN bool_and({value} IS NOT NULL) THEN sum({value}) END)::{sql_type}"
    )


def landed(*text_columns: str) -> str:
    """Build a select list that converts empty strings and ``NA`` to null, matching a feed landed as CSV."""
    return (
        "* REPLACE ("
        + ", ".join(
            f"nullif(nullif({name}, ''), 'NA') AS {name}" for name in text_columns
        )
        + ")"
    )


def week_ending_saturday(date: str) -> str:
    """Compute the Saturday on or after a date."""
    return f"({date} + (6 - dayofweek({date}))::INTEGER)"


STATE_OF_READING = """(CASE reporting_jurisdiction WHEN 'New York City' THEN 'New York'
                       WHEN 'Houston' THEN 'Texas' ELSE reporting_jurisdiction END)"""

ADMISSIONS = "(previous_day_admission_adult_covid_confirmed + previous_day_admission_pediatric_covid_confirmed)"

COUNTY_LABEL = "(coalesce(county, 'NA') || ', ' || coalesce(state, 'NA'))"

READINGS = f"""(SELECT * REPLACE ({number("ptc_15d")} AS ptc_15d, {number("percentile")} AS percentile)
                FROM wastewater)"""

VALID_READINGS = f"(SELECT * FROM {READINGS} WHERE percentile <= 100)"

REPAIRED_READINGS = f"""(SELECT w.*, coalesce({code("county_fips")}, sup_fips) AS fips
                         FROM {VALID_READINGS} w LEFT JOIN site_crosswalk x ON w.key_plot_id = x.key_plot_id)"""

SITE_DAYS = f"""(SELECT key_plot_id, date_end AS date, max(percentile) AS percentile FROM {VALID_READINGS}
                 WHERE key_plot_id IS NOT NULL AND date_end IS NOT NULL GROUP BY ALL)"""

CASE_DAYS = """(SELECT uid, fips, province_state, strptime(header, 'd_%m_%d_%y')::DATE AS date, cases
                FROM cases_county_wide UNPIVOT INCLUDE NULLS (cases FOR header IN (COLUMNS('^d_[0-9_]+$'))))"""

STRATUM = "week_ending_date, age_group, sex, race_ethnicity, site"

RATES = f"(SELECT * REPLACE (coalesce({number('weekly_rate')}, 0) AS weekly_rate) FROM respiratory)"

NETWORK_COLUMNS = ", ".join(
    f"max(weekly_rate) FILTER (surveillance_network = '{network}') AS {network}"
    for network in ("net_combined", "net_covid", "net_flu", "net_rsv")
)

# Splitting a page on quotes puts quoted text at the even (1-based) positions. Commas and newlines
# there are masked with control characters until the page has been split into records and fields.
_MASKED_BODY = """array_to_string(list_transform(string_split(ltrim(body, chr(65279)), '"'), lambda piece, n:
    CASE WHEN n % 2 = 0 THEN replace(replace(piece, ',', chr(1)), chr(10), chr(2))
         ELSE replace(piece, chr(13) || chr(10), chr(10)) END), '"')"""
_FIELD = """replace(replace(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END,
                            chr(1), ','), chr(2), chr(10))"""

PAGES = f"""(SELECT *, lines[1] AS header, lines[2:] AS records FROM (
    SELECT *, [[{_FIELD} FOR f IN string_split(line, ',')]
               FOR line IN string_split({_MASKED_BODY}, chr(10)) IF line <> ''] AS lines
    FROM feed_files))"""


def page_records(feed: str, required_column: str) -> str:
    """Select the ``header`` and ``fields`` of a feed's well-formed records."""
    return f"""(SELECT * FROM (SELECT file_id, header, unnest(records) AS fields FROM {PAGES}
                               WHERE feed = '{feed}' AND list_contains(header, '{required_column}'))
                WHERE len(fields) = len(header))"""


def text_field(name: str) -> str:
    return (
        f"nullif(nullif(trim(fields[list_position(header, '{name}')], ' '), ''), 'NA')"
    )


def date_field(name: str) -> str:
    return (
        rf"try_cast(regexp_extract({text_field(name)}, '^\d{{4}}-\d\d-\d\d') AS DATE)"
    )


def number_field(name: str) -> str:
    value = rf"try_cast(regexp_extract({text_field(name)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)"
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"
