"""DuckDB SQL for the expected output of each streaming query once its feeds are fully processed."""

from filmstrata.queries.sql_fragments import (
    CLEAN_RATING_FEED,
    CLEAN_TITLE_FEED,
    NEWEST_RATINGS,
    TITLE_FIELDS,
)

STREAM_BRONZE_TO_SILVER = f"""
SELECT DISTINCT {TITLE_FIELDS}, string_split(genres, ',') AS genre_list
FROM {CLEAN_TITLE_FEED} WHERE withdrawn IS NOT TRUE
"""

STREAM_LATEST_RATINGS = f"SELECT * FROM {NEWEST_RATINGS}"

STREAM_GOLD_JOIN = f"""
SELECT update_id, tconst, titletype, startyear, genre_1, averagerating, numvotes
FROM {CLEAN_RATING_FEED} JOIN catalog_titles USING (tconst)
"""

STREAM_TITLE_RATING_JOIN = f"""
SELECT change_id, update_id, tconst, titletype, averagerating, numvotes
FROM {CLEAN_TITLE_FEED} title JOIN {CLEAN_RATING_FEED} rating USING (tconst)
WHERE withdrawn IS NOT TRUE
  AND title.received_at <= title.published_at + INTERVAL 72 HOURS
  AND rating.received_at <= rating.published_at + INTERVAL 72 HOURS
  AND rating.published_at >= title.published_at
  AND rating.published_at < title.published_at + INTERVAL 168 HOURS
"""

STREAM_FEED_QUALITY = f"""
SELECT coalesce(published_at, received_at)::DATE AS feed_date, count(*) AS record_count,
       count(*) - count(tconst) AS null_keys,
       count(*) - count(averagerating) AS null_ratings,
       count(*) - count(numvotes) AS null_votes,
       count(*) FILTER (received_at > published_at + INTERVAL 24 HOURS) AS late_records
FROM {CLEAN_RATING_FEED} GROUP BY feed_date
"""

STREAM_RATING_HISTOGRAM = f"""
WITH newest AS (
    SELECT tconst, least(floor(averagerating * 2), 19) AS bin
    FROM {CLEAN_RATING_FEED} WHERE tconst IS NOT NULL AND averagerating BETWEEN 0 AND 10
    QUALIFY row_number() OVER (
        PARTITION BY tconst ORDER BY published_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT i::INTEGER AS bin_no, i / 2 AS bin_start, count(tconst) AS title_count
FROM range(20) bins(i) LEFT JOIN newest ON bin = i GROUP BY i
"""
