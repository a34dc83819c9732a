"""What reports compute, as DuckDB statements over the same tables."""

from sitecover.plans.build_sql import STAGE_OBSERVATIONS_SQL

ITEM_TRENDS_SQL = f"""
WITH points AS (
    SELECT DISTINCT county, month(observation_date) AS month, year(observation_date) AS year, common_name,
           CASE WHEN group_id IS NULL THEN 'S' || sampling_id ELSE 'G' || group_id END AS visit
    FROM ({STAGE_OBSERVATIONS_SQL})
    WHERE observation_date IS NOT NULL AND coalesce(group_id, sampling_id) IS NOT NULL
), visits AS (SELECT DISTINCT county, month, year, visit FROM points),
items AS (SELECT DISTINCT county, month, common_name FROM points),
answers AS (
    SELECT i.county, i.month, i.common_name, v.year, (p.visit IS NOT NULL)::INT AS reported
    FROM items i
    JOIN visits v ON i.county IS NOT DISTINCT FROM v.county AND i.month = v.month
    LEFT JOIN points p ON p.county IS NOT DISTINCT FROM v.county AND p.month = v.month AND p.year = v.year
        AND p.visit = v.visit AND p.common_name IS NOT DISTINCT FROM i.common_name
)
SELECT county, month, common_name, count(*) AS visits, sum(reported)::BIGINT AS reports,
       CASE WHEN min(year) < max(year) THEN regr_slope(reported, year) END AS yearly_change
FROM answers GROUP BY ALL
"""
