"""DuckDB SQL equivalents of the queries in :mod:`tastekin.plans.ingest`."""

from tastekin.plans.shared_sql import (
    HISTORY,
    RATING_IN_RANGE,
    TEST,
    TRAIN,
    VALID_ROW_FILTER,
    latest_ratings_sql,
)

_ID_PATTERN = "'[0-9]{1,18}'"
_NUMBER_PATTERN = r"'[0-9]+(\.[0-9]+)?'"
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _sheet_field_sql(group_index: int) -> str:
    field = f"regexp_extract({_trim_sql('raw_line')}, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})?$', {group_index})"
    return _trim_sql(
        f"""if({field} LIKE '"%', replace({field}[2:-2], '""', '"'), {field})"""
    )


PARSED_RATING_LINES = f"""
    WITH split AS (
        SELECT *, string_split(raw_line, field_sep) AS fields, {_trim_sql("fields[1]")} AS one,
               {_trim_sql("fields[2]")} AS two, {_trim_sql("fields[3]")} AS three
        FROM (SELECT DISTINCT * FROM rating_lines) LEFT JOIN rating_files USING (file_id))
    SELECT file_id, line_no, file_role,
           CASE WHEN coalesce(field_sep, '') = '' THEN 'unknown_file'
                WHEN coalesce({_trim_sql("raw_line")}, '') = '' THEN 'blank'
                WHEN len(fields) < 3 THEN 'short'
                WHEN NOT (regexp_full_match(one, {_ID_PATTERN}) AND regexp_full_match(two, {_ID_PATTERN}))
                    THEN 'bad_id'
                WHEN NOT regexp_full_match(three, {_NUMBER_PATTERN}) THEN 'bad_rating'
                WHEN TRY_CAST(three AS DOUBLE) BETWEEN 1 AND 5 THEN 'ok'
                ELSE 'out_of_range' END AS status,
           if(status = 'ok', TRY_CAST(one AS BIGINT), NULL) AS user_id,
           if(status = 'ok', TRY_CAST(two AS BIGINT), NULL) AS item_id,
           if(status = 'ok', TRY_CAST(three AS DOUBLE), NULL) AS rating
    FROM split"""

PARSED_SHEET_LINES = f"""
    WITH split AS (
        SELECT DISTINCT user_id, line_no,
               {_sheet_field_sql(1)} AS one, {_sheet_field_sql(2)} AS two, {_sheet_field_sql(3)} AS three
        FROM sheet_lines)
    SELECT user_id, line_no,
           CASE WHEN one IS NULL OR NOT regexp_full_match(one, {_ID_PATTERN}) THEN 'rejected'
                WHEN three = '' THEN 'unrated'
                WHEN regexp_full_match(three, {_NUMBER_PATTERN})
                     AND TRY_CAST(three AS DOUBLE) BETWEEN 1 AND 5 THEN 'rated'
                ELSE 'rejected' END AS status,
           if(status <> 'rejected', TRY_CAST(one AS BIGINT), NULL) AS item_id,
           if(status <> 'rejected', nullif(two, ''), NULL) AS title,
           if(status = 'rated', TRY_CAST(three AS DOUBLE), NULL) AS rating
    FROM split"""

RATING_FILE_AUDIT = f"""
    WITH parsed AS (
        SELECT file_id, count(*) AS distinct_lines, count(*) FILTER (status = 'ok') AS good_lines
        FROM ({PARSED_RATING_LINES}) GROUP BY file_id),
    delivered AS (SELECT file_id, count(*) AS n_rows FROM rating_lines GROUP BY file_id)
    SELECT file_id, expected_lines, coalesce(distinct_lines, 0) AS n_lines,
           coalesce(n_rows - distinct_lines, 0) AS n_redelivered, coalesce(good_lines, 0) AS n_ok,
           CASE WHEN file_name IS NULL THEN 'unlisted'
                WHEN n_lines = expected_lines THEN 'complete'
                WHEN n_lines = 0 THEN 'missing'
                WHEN expected_lines IS NULL THEN 'unchecked'
                WHEN n_lines < expected_lines THEN 'too_few' ELSE 'too_many' END AS verdict
    FROM parsed JOIN delivered USING (file_id) FULL JOIN rating_files USING (file_id)"""

SHEET_VALIDATION_RESULTS = f"""
    WITH marked AS (
        SELECT *, item_id IN (SELECT item_id FROM movies) AS is_known,
               count(DISTINCT rating) FILTER {RATING_IN_RANGE}
                   OVER (PARTITION BY user_id, item_id) AS n_values
        FROM personal_sheets)
    SELECT *, n_rated >= 20 AS has_enough, n_missing = 0 AS is_complete FROM (
        SELECT user_id, count(*) AS n_rows,
               count(*) FILTER (item_id IS NULL OR NOT {RATING_IN_RANGE}) AS n_bad_rows,
               count(DISTINCT item_id) FILTER (n_values > 0) AS n_rated,
               count(DISTINCT item_id) FILTER (n_values > 1) AS n_conflicting,
               count(DISTINCT item_id) FILTER (NOT is_known) AS n_unknown,
               (SELECT count(*) FROM movies) - count(DISTINCT item_id) FILTER (is_known)
                   AS n_missing
        FROM marked GROUP BY user_id)"""

RATINGS_QUALITY = f"""
    WITH found AS (
        SELECT user_id, CASE
            WHEN user_id IS NULL THEN 'null_user'
            WHEN item_id IS NULL THEN 'null_item'
            WHEN rating IS NULL THEN 'null_rating'
            WHEN NOT {RATING_IN_RANGE} THEN 'out_of_range'
            WHEN row_number() OVER (PARTITION BY user_id, item_id, rating, rated_at) > 1
                THEN 'repeat'
            WHEN rank() OVER (PARTITION BY user_id, item_id, {VALID_ROW_FILTER}
                              ORDER BY rated_at DESC, rating DESC) > 1 THEN 'superseded'
            WHEN item_id NOT IN (SELECT item_id FROM movies) THEN 'unknown_item'
            ELSE 'good' END AS finding, 1 AS one
        FROM ratings)
    SELECT finding, count(one) AS n_rows, count(DISTINCT user_id) AS n_users
    FROM unnest(['null_user', 'null_item', 'null_rating', 'out_of_range', 'repeat', 'superseded',
                 'unknown_item', 'good']) AS findings(finding)
    LEFT JOIN found USING (finding) GROUP BY finding"""

SPLIT_AUDIT = f"""
    WITH placed AS (
        SELECT *, CASE
            WHEN (user_id, item_id) IN (SELECT (user_id, item_id) FROM {TRAIN}) THEN 'leaked'
            WHEN user_id NOT IN (SELECT user_id FROM {TRAIN})
                THEN if(item_id IN (SELECT item_id FROM {TRAIN}), 'cold_user', 'cold_both')
            WHEN item_id NOT IN (SELECT item_id FROM {TRAIN}) THEN 'cold_item'
            ELSE 'warm' END AS situation
        FROM {TEST})
    SELECT situation, count(rating) AS n_rows, count(DISTINCT user_id) AS n_users,
           count(DISTINCT item_id) AS n_items, avg(rating) AS avg_rating
    FROM unnest(['leaked', 'cold_both', 'cold_user', 'cold_item', 'warm']) AS situations(situation)
    LEFT JOIN placed USING (situation) GROUP BY situation"""

LATEST_HELD_OUT = f"""
    SELECT user_id, item_id, rating, floor(epoch(rated_at))::BIGINT AS rated_seconds,
           if(count(*) OVER (PARTITION BY user_id) >= 20
              AND row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, item_id) <= 10,
              'test', 'train') AS file_role
    FROM {latest_ratings_sql(HISTORY)}"""
