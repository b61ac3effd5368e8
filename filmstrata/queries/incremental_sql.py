"""DuckDB reference SQL for the incremental queries, each written as a full rebuild."""

from filmstrata.queries.sql_fragments import (
    CLEAN_RATING_FEED,
    CLEAN_TITLE_FEED,
    DELIVERY_MONTH,
    GOLD,
    NEWEST_RATINGS,
    SPLIT_GENRES,
    TITLE_FIELDS,
    text,
)

UPSERT_SILVER_RATINGS = f"""
SELECT tconst, averagerating, numvotes, update_id FROM {NEWEST_RATINGS}
UNION ALL
SELECT *, NULL FROM catalog_ratings ANTI JOIN {NEWEST_RATINGS} USING (tconst)
"""

MERGE_SILVER_TITLES = f"""
WITH newest AS (
    SELECT * FROM {CLEAN_TITLE_FEED} WHERE tconst IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tconst ORDER BY published_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT {TITLE_FIELDS}, {SPLIT_GENRES}, change_id FROM newest WHERE withdrawn IS NOT TRUE
UNION ALL
SELECT *, NULL FROM catalog_titles ANTI JOIN newest USING (tconst)
"""

REFRESH_GOLD_INCREMENTALLY = f"""
SELECT * EXCLUDE (change_id, update_id)
FROM ({MERGE_SILVER_TITLES}) titles JOIN ({UPSERT_SILVER_RATINGS}) ratings USING (tconst)
"""

REFRESH_GOLD_ONE_TYPE = f"""
SELECT gold.tconst, titletype, primarytitle,
       coalesce(fresh.averagerating, gold.averagerating) AS averagerating,
       coalesce(fresh.numvotes, gold.numvotes) AS numvotes
FROM {GOLD} gold
LEFT JOIN {NEWEST_RATINGS} fresh ON fresh.tconst = if(titletype = 'movie', gold.tconst, NULL)
"""

APPEND_WIDENED_DELIVERIES = f"""
SELECT change_id, delivery_month,
       coalesce(max(len(entries)) OVER (PARTITION BY delivery_month), 0)::INTEGER AS delivery_width,
       entries[1] AS genre_1, entries[2] AS genre_2, entries[3] AS genre_3,
       entries[4] AS genre_4, entries[5] AS genre_5
FROM (SELECT change_id, {DELIVERY_MONTH}, string_split({text("genres")}, ',') AS entries
      FROM title_feed)
"""

RATING_CHANGE_HISTORY = f"""
WITH counted AS (
    SELECT * FROM {CLEAN_RATING_FEED}
    WHERE tconst IS NOT NULL AND published_at IS NOT NULL AND averagerating IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY tconst, published_at)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY published_at)
              - row_number() OVER (PARTITION BY tconst, averagerating ORDER BY published_at) AS run
    FROM counted
)
SELECT tconst, min(published_at) AS valid_from,
       lead(min(published_at)) OVER (PARTITION BY tconst ORDER BY min(published_at)) AS valid_to,
       averagerating, count(*) AS record_count
FROM numbered GROUP BY tconst, averagerating, run
"""

GOLD_AS_OF_MONTH_END = f"""
WITH months AS (
    SELECT DISTINCT last_day(published_at) AS month_end
    FROM (SELECT published_at FROM title_feed UNION SELECT published_at FROM rating_feed)
    WHERE published_at IS NOT NULL
), changes AS (
    SELECT * FROM months, {CLEAN_TITLE_FEED}
    WHERE tconst IS NOT NULL AND (published_at::DATE > month_end) IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY month_end, tconst ORDER BY published_at DESC NULLS LAST, change_id DESC) = 1
), updates AS (
    SELECT * FROM months, {CLEAN_RATING_FEED}
    WHERE tconst IS NOT NULL AND averagerating IS NOT NULL AND numvotes IS NOT NULL
      AND (published_at::DATE > month_end) IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY month_end, tconst ORDER BY published_at DESC NULLS LAST, update_id DESC) = 1
), titles AS (
    SELECT month_end, {TITLE_FIELDS}, {SPLIT_GENRES}, string_split(genres, ',')[4] AS genre_4,
           string_split(genres, ',')[5] AS genre_5
    FROM changes WHERE withdrawn IS NOT TRUE
    UNION ALL BY NAME
    SELECT * FROM (FROM months, catalog_titles) ANTI JOIN changes USING (month_end, tconst)
), ratings AS (
    SELECT month_end, tconst, averagerating, numvotes FROM updates
    UNION ALL
    SELECT * FROM (FROM months, catalog_ratings) ANTI JOIN updates USING (month_end, tconst)
)
SELECT * FROM titles JOIN ratings USING (month_end, tconst)
"""

WEEKLY_VOTE_GAINS = f"""
SELECT tconst, week_start, numvotes, lag(week_start) OVER by_week AS previous_week,
       numvotes::BIGINT - lag(numvotes) OVER by_week AS vote_gain,
       vote_gain / ((week_start - previous_week) / 7) AS gain_per_week
FROM (SELECT *, date_trunc('week', published_at)::DATE AS week_start FROM {CLEAN_RATING_FEED}
      WHERE tconst IS NOT NULL AND published_at IS NOT NULL AND numvotes >= 0
      QUALIFY row_number() OVER (
          PARTITION BY tconst, week_start ORDER BY published_at DESC, update_id DESC) = 1)
WINDOW by_week AS (PARTITION BY tconst ORDER BY week_start)
"""
