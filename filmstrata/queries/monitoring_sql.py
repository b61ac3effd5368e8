"""DuckDB reference SQL for the monitoring queries."""

from filmstrata.queries.ingest_sql import QUARANTINE_BAD_LINES
from filmstrata.queries.sql_fragments import (
    CLEAN_RATING_FEED,
    CLEAN_TITLE_FEED,
    DELIVERY_MONTH,
    IS_RECORD,
    TITLE_INTEGER_COLUMNS,
    TITLE_STRING_COLUMNS,
    double,
    clean_integer,
    normalize_text,
    text,
    union_all,
)

_SCALAR_FIELDS = [*TITLE_STRING_COLUMNS[1:], *TITLE_INTEGER_COLUMNS]
_SCALAR_VALUES = ", ".join(f"{name}::VARCHAR" for name in _SCALAR_FIELDS)

BRONZE_FILE_HEALTH = f"""
SELECT dataset, file_name, count(*) FILTER (NOT ({IS_RECORD})) AS skipped_lines,
       count(*) - skipped_lines - count(reason) AS accepted_lines, count(reason) AS rejected_lines,
       count(reason) / nullif(count(*) - skipped_lines, 0) AS rejected_share
FROM bronze_lines LEFT JOIN (SELECT line_id, reason FROM ({QUARANTINE_BAD_LINES})) USING (line_id)
WHERE dataset IN ('titles', 'ratings')
GROUP BY dataset, file_name
"""

NEAR_MISS_KEYS = f"""
WITH lost AS (
    SELECT tconst, count(*) AS rating_rows
    FROM catalog_ratings ANTI JOIN catalog_titles USING (tconst) GROUP BY tconst
)
SELECT lost.tconst, rating_rows, min(titles.tconst) AS title_key,
       count(DISTINCT titles.tconst) AS candidates
FROM lost JOIN catalog_titles titles ON {normalize_text("lost.tconst")} = {normalize_text("titles.tconst")}
GROUP BY lost.tconst, rating_rows
"""

TRACE_LINES_TO_GOLD = f"""
WITH lines AS (
    SELECT *, {IS_RECORD} AS is_record, string_split(raw_line, chr(9)) AS f, {text("f[1]")} AS key,
           if(dataset = 'titles', [{text("f[i]")} FOR i IN [2, 3, 4, 9]], []) AS texts,
           [{clean_integer("f[i]")} FOR i IN if(dataset = 'titles', [5, 6, 7, 8], [3])] AS integers,
           if(dataset = 'ratings', {double("f[2]")}, NULL) AS score
    FROM bronze_lines WHERE dataset IN ('titles', 'ratings')
), copies AS (
    SELECT *, if(is_record, nullif(min(line_id) OVER (
        PARTITION BY dataset, is_record, key, texts, integers, score), line_id), NULL) AS original
    FROM lines
), counted AS (
    SELECT *, count(*) FILTER (is_record AND original IS NULL) OVER (PARTITION BY key)
        - count(*) FILTER (is_record AND original IS NULL) OVER (PARTITION BY key, dataset) AS n
    FROM copies
)
SELECT line_id, file_name, dataset, line_no,
       CASE WHEN trim(raw_line, ' ' || chr(9)) = '' THEN 'blank' WHEN NOT is_record THEN 'header'
            WHEN original IS NOT NULL THEN 'duplicate' WHEN key IS NULL THEN 'no_key'
            WHEN n = 0 THEN 'no_partner' ELSE 'in_gold' END AS fate,
       original AS duplicate_of, if(fate = 'in_gold', n, 0) AS gold_rows
FROM counted
"""

# Represent each row as a list of values so genre lists of any length are compared in full.
SILVER_TITLE_CHANGES = f"""
WITH newest AS (
    SELECT * FROM {CLEAN_TITLE_FEED} WHERE tconst IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tconst ORDER BY published_at DESC NULLS LAST, change_id DESC) = 1
), catalog AS (
    SELECT tconst, [{_SCALAR_VALUES}, genre_1, genre_2, genre_3] AS fields FROM catalog_titles
), states AS (
    SELECT tconst, list_resize(fields, max(len(fields)) OVER ()) AS fields, is_old FROM (
        SELECT *, true AS is_old FROM catalog
        UNION ALL SELECT *, false FROM catalog ANTI JOIN newest USING (tconst)
        UNION ALL SELECT tconst, list_concat([{_SCALAR_VALUES}], string_split(genres, ',')), false
                  FROM newest WHERE withdrawn IS NOT TRUE)
), versions AS (
    SELECT tconst, fields, count(*) FILTER (is_old) AS earlier, count(*) - earlier AS later
    FROM states GROUP BY tconst, fields
), cells AS (
    SELECT tconst, place, min(earlier = 0) OR min(later = 0) AS came_or_went,
           bool_or(earlier = 0 OR later = 0) AS in_moved_row
    FROM (SELECT *, unnest(fields) AS value, generate_subscripts(fields, 1) AS place FROM versions)
    GROUP BY tconst, place, value
), columns AS (
    SELECT tconst AS key,
           coalesce(string_agg(name, ',' ORDER BY place) FILTER (by_value),
                    string_agg(name, ',' ORDER BY place) FILTER (by_row), '') AS names
    FROM (SELECT tconst, place, coalesce({_SCALAR_FIELDS}[place], 'genre_' || (place - 7)) AS name,
                 bool_or(came_or_went) AS by_value, count(*) FILTER (in_moved_row) > 1 AS by_row
          FROM cells GROUP BY tconst, place)
    GROUP BY tconst
)
SELECT tconst,
       CASE WHEN sum(earlier) = 0 THEN 'added' WHEN sum(later) = 0 THEN 'removed'
            ELSE 'changed' END AS change,
       sum(earlier)::BIGINT AS rows_before, sum(later)::BIGINT AS rows_after,
       CASE WHEN change = 'changed' THEN names END AS changed_columns
FROM versions JOIN columns ON tconst IS NOT DISTINCT FROM key
GROUP BY tconst, names HAVING bool_or(earlier <> later)
"""

FEED_ARRIVAL_DELAYS = union_all(
    f"""SELECT '{feed}' AS feed_name, delivery_month, quantile_cont(delay, 0.5) AS median_seconds,
               quantile_cont(delay, 0.95) AS p95_seconds, quantile_cont(delay, 0.99) AS p99_seconds,
               max(delay) AS max_seconds
        FROM (SELECT {DELIVERY_MONTH}, trunc(epoch(received_at - published_at)) AS delay
              FROM {feed} WHERE published_at IS NOT NULL)
        GROUP BY delivery_month"""
    for feed in ("title_feed", "rating_feed")
)

RATING_DRIFT_BY_DELIVERY = f"""
WITH newest AS (
    SELECT {DELIVERY_MONTH}, least(floor(averagerating * 2), 19) AS bin
    FROM {CLEAN_RATING_FEED} WHERE tconst IS NOT NULL AND averagerating BETWEEN 0 AND 10
    QUALIFY row_number() OVER (PARTITION BY tconst, delivery_month
                               ORDER BY published_at DESC NULLS LAST, update_id DESC) = 1
), bins AS (
    SELECT delivery_month, count(*) AS title_count, avg((bin = i)::INTEGER) AS share,
           lag(share) OVER (PARTITION BY i ORDER BY delivery_month) AS share_before
    FROM (SELECT *, unnest(range(20)) AS i FROM newest) GROUP BY delivery_month, i
)
SELECT delivery_month, title_count, sum(abs(share - share_before)) / 2 AS shifted_share
FROM bins GROUP BY delivery_month, title_count
"""
