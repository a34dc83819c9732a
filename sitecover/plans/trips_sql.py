"""DuckDB SQL stating what the request-side jobs return (views: observations,
trip_requests).  Results that rest on the frequency table are checked against
hand-made rows and a brute-force implementation in the tests."""

from sitecover.plans.build_sql import DEDUP_CTES

TRIP_CTES = DEDUP_CTES + """,
sites AS (
  SELECT locality_id, min(locality) AS locality, avg(CAST(latitude AS DOUBLE)) AS latitude,
         avg(CAST(longitude AS DOUBLE)) AS longitude, min(county) AS county, min(state) AS state
  FROM dedup GROUP BY locality_id
),
req_range AS (
  SELECT request_id, start_date,
         CASE WHEN end_date < start_date THEN CAST(end_date + INTERVAL 1 YEAR AS DATE)
              ELSE end_date END AS e
  FROM trip_requests
),
req_days AS (
  SELECT DISTINCT request_id, CAST(dayofyear(CAST(t.d AS DATE)) AS INTEGER) AS day_of_year
  FROM req_range, unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(e AS TIMESTAMP),
                                         INTERVAL 1 DAY)) AS t(d)
  WHERE e >= start_date
),
req_geo AS (
  SELECT r.request_id, s.locality_id
  FROM trip_requests r JOIN sites s ON s.locality_id IS NOT NULL AND (
    CASE WHEN r.county IS NOT NULL AND r.county <> '' THEN s.county = r.county
         WHEN r.state IS NOT NULL AND r.state <> '' THEN s.state = r.state
         ELSE true END)
)
"""

EXPAND_REQUEST_DAYS_SQL = TRIP_CTES + "SELECT request_id, day_of_year FROM req_days"
REQUEST_GEO_SITES_SQL = TRIP_CTES + "SELECT request_id, locality_id FROM req_geo"
