"""DuckDB SQL equivalents of the queries in ``queries.intake`` that use no classifier or randomness."""

from redress.queries import masking_sql as text
from redress.queries.drift_sql import PARSED_REQUESTS, THRESHOLD, best_matches_sql


def _processed_text_sql(english_expr: str) -> str:
    return f"""regexp_replace(
        CASE lang
            WHEN 'EN' THEN {english_expr}
            WHEN 'HI' THEN {text.mask_tokens_sql("text", "hindi", "<abusive_data>")}
            ELSE ''
        END, '^[{text.WHITESPACE_CHARS}]+|[{text.WHITESPACE_CHARS}]+$', '', 'g')"""


_ADMISSION_CTES = f"""
parsed AS (SELECT * REPLACE (replace(text, chr(10), ' ') AS text) FROM ({PARSED_REQUESTS})),
admission AS (
    SELECT *, len(string_split(text, ' '))::INT AS n_words,
        CASE WHEN text IS NULL THEN 422
            WHEN n_words > 5 AND n_words < 300 AND lang IN ('EN', 'HI') THEN NULL
            ELSE 1001
        END AS error_code
    FROM parsed LEFT JOIN ({text.detect_languages_sql("parsed", "text")}) ON judged = text)"""

_NORMALIZATION_CTES = f"""{_ADMISSION_CTES},
polite AS ({text.fuzzy_mask_texts_sql("(FROM admission WHERE lang = 'EN')", "text")}),
normalized AS (
    SELECT admission.*, {_processed_text_sql("anonymous.masked")} AS processed_text
    FROM admission
    LEFT JOIN polite ON polite.original = text
    LEFT JOIN ({text.mask_texts_sql("polite", "masked", "intake")}) anonymous
        ON anonymous.original = polite.masked,
    {text.ABUSE_LISTS}
    WHERE text IS NOT NULL)"""

ADMISSION_VERDICTS = f"""
WITH {_ADMISSION_CTES} SELECT request_id, n_words, lang, error_code FROM admission"""

MASKED_SUBMISSIONS = f"""
WITH parsed AS ({PARSED_REQUESTS})
SELECT request_id, masked AS masked_text
FROM parsed JOIN ({text.mask_texts_sql("parsed", "text", "intake")}) ON original = text"""

NORMALIZED_SUBMISSIONS = f"""
WITH {_NORMALIZATION_CTES} SELECT request_id, lang, processed_text FROM normalized"""

NORMALIZED_SUBMISSIONS_MASKED_FIRST = rf"""
WITH {_ADMISSION_CTES},
readable AS (SELECT request_id, lang, {text.normalize_digits_sql("text")} AS text FROM admission),
anonymous AS MATERIALIZED (
    SELECT request_id, lang, masked AS text
    FROM readable JOIN ({text.mask_texts_sql("readable", "text", "intake")}) ON original = text),
cleaned AS MATERIALIZED (
    SELECT request_id, lang, CASE lang
        WHEN 'EN' THEN masked
        WHEN 'HI' THEN regexp_replace(regexp_replace(
            {text.mask_tokens_sql("text", "hindi", "<abusive_data>")},
            '([0-9])_+', '\1 ', 'g'), '_+([0-9])', ' \1', 'g')
        ELSE '' END AS text
    FROM anonymous
    LEFT JOIN ({text.fuzzy_mask_texts_sql("anonymous", "text", "intake")}) ON original = text,
    {text.ABUSE_LISTS})
SELECT request_id, lang,
    regexp_replace(masked, '^[{text.WHITESPACE_CHARS}]+|[{text.WHITESPACE_CHARS}]+$', '', 'g') AS processed_text
FROM cleaned JOIN ({text.mask_texts_sql("cleaned", "text", "intake")}) ON original = text"""

NEW_DRIFT_RECORDS = f"""
WITH {_NORMALIZATION_CTES}
SELECT request_id,
    (SELECT coalesce(max(entity_id), 9641755) FROM drift_log)
        + row_number() OVER (ORDER BY received_at, request_id) AS entity_id,
    if(lang = 'EN', processed_text, NULL) AS abuse_free_complaint,
    if(lang = 'HI', processed_text, NULL) AS abuse_free_complaint_hindi,
    NULL::VARCHAR AS product, NULL::VARCHAR AS department, max_cosine_similarity, received_at AS ts
FROM normalized JOIN ({best_matches_sql("admission", "request_id")}) USING (request_id)
WHERE error_code IS NULL AND max_cosine_similarity < {THRESHOLD}"""

_LOG_COLUMNS = "abuse_free_complaint, abuse_free_complaint_hindi, product, department"

REPAIRED_IDS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY old_entity_id ORDER BY {_LOG_COLUMNS}) = 1 AS keeps_id
    FROM (SELECT DISTINCT * RENAME (entity_id AS old_entity_id) FROM prediction_log))
SELECT if(keeps_id, old_entity_id, max(old_entity_id) OVER ()
        + row_number() OVER (PARTITION BY keeps_id ORDER BY old_entity_id, {_LOG_COLUMNS}))
        AS entity_id,
    old_entity_id, {_LOG_COLUMNS}
FROM ranked"""

_LOG_ENTRIES = """(
    SELECT DISTINCT ON (log_id) ts, string_split(event_type, chr(10))[1] AS outcome,
        coalesce(event_count, 0) AS n
    FROM service_logs)"""

DAILY_SERVICE_RATES = f"""
SELECT ts::DATE AS log_day,
    sum(if(outcome = 'REQUEST-RECEIVED', n, 0))::BIGINT AS n_requests,
    sum(if(outcome = 'VALIDATION-ERROR', n, 0))::BIGINT AS n_invalid,
    sum(if(outcome = 'DRIFT-DETECTED', n, 0))::BIGINT AS n_drifted,
    sum(if(outcome = 'DRIFT-DETECTION-FAILED', n, 0))::BIGINT AS n_drift_failures,
    sum(if(outcome = 'PRODUCT-PREDICTION-SUCCESS', n, 0))
        / nullif(sum(n) FILTER (outcome SIMILAR TO 'PRODUCT-PREDICTION-(SUCCESS|ERROR)'), 0)
        AS product_success_rate,
    sum(if(outcome = 'DEPARTMENT-PREDICTION-SUCCESS', n, 0))
        / nullif(sum(n) FILTER (outcome SIMILAR TO 'DEPARTMENT-PREDICTION-(SUCCESS|ERROR)'), 0)
        AS department_success_rate
FROM {_LOG_ENTRIES} GROUP BY log_day"""

HOURLY_OUTCOMES = f"""
SELECT date_trunc('hour', ts) AS window_start, outcome, sum(n)::BIGINT AS n_events
FROM {_LOG_ENTRIES} WHERE outcome IS NOT NULL GROUP BY ALL"""
