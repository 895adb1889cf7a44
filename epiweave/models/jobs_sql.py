"""DuckDB SQL equivalent of the only closed-form job in :mod:`epiweave.models.jobs`."""

NOWCAST_TEST_VOLUME = """
WITH ages AS (
    SELECT level, mmwrweek_end, ((posted - mmwrweek_end) // 7)::INTEGER AS age,
           arg_max(number_tested, posted) AS reported
    FROM lab_tests WHERE level IS NOT NULL AND number_tested > 0 AND posted >= mmwrweek_end GROUP BY 1, 2, 3),
factors AS (
    SELECT level, early.age, sum(settled.reported) / sum(early.reported) AS factor
    FROM ages early JOIN ages settled USING (level, mmwrweek_end) WHERE settled.age = 5 GROUP BY 1, 2)
SELECT *, reported * factor AS estimate
FROM (SELECT * FROM ages QUALIFY age = max(age) OVER (PARTITION BY level, mmwrweek_end))
LEFT JOIN factors USING (level, age) WHERE age < 5
"""
