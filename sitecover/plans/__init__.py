"""Jobs: each reads the tables it needs from a folder of Parquet tables
(``observations``, ``personal_exports``, ``trip_requests``, ``seen_lists``)
and returns a DataFrame, or writes tables."""
