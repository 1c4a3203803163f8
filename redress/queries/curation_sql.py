"""DuckDB SQL equivalents of the queries in ``queries.curation``."""

from redress.queries import masking_sql as text
from redress.queries.profiling_sql import SENT_DATE, build_yearly_trends_sql
from redress.sources.schemas import COMPLAINTS

_DEDUPLICATED_COMPLAINTS = f"""
SELECT * FROM (SELECT * REPLACE (coalesce(tags, 'None') AS tags) FROM complaints)
WHERE complaint_id > 0
QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY {", ".join(COMPLAINTS.names)}) = 1"""

VALIDATED_COMPLAINTS = f"""
SELECT * REPLACE (
    if(time_resolved_in_days < 0, 0, time_resolved_in_days) AS time_resolved_in_days,
    {SENT_DATE} AS date_sent_to_company,
    left(complaint, 5000) AS complaint,
    if(timely_response IN ('Yes', 'No'), timely_response, NULL) AS timely_response,
    if(consumer_disputed IN ('Yes', 'No', 'N/A'), consumer_disputed, NULL) AS consumer_disputed)
FROM ({_DEDUPLICATED_COMPLAINTS})
WHERE (date_received > DATE '2025-01-01' OR date_resolved < date_received) IS NOT TRUE"""

_STANDARD_PRODUCT = """coalesce(
    (SELECT min(label) FROM label_catalog
     WHERE target = 'product' AND list_contains(synonyms, lower(product))),
    lower(product))"""

_STAGE_CTES = f"""
valid_dates AS ({VALIDATED_COMPLAINTS}),
words_and_dates AS (
    FROM valid_dates
    WHERE len(string_split(complaint, ' ')) > 5 AND len(string_split(complaint_hindi, ' ')) > 5
        AND date_received BETWEEN DATE '2015-03-19' AND DATE '2024-07-28'),
filtered AS (
    SELECT words_and_dates.* EXCLUDE (tags, company_response_public) REPLACE (
        date_received::TIMESTAMP AS date_received,
        date_resolved::TIMESTAMP AS date_resolved,
        date_sent_to_company::TIMESTAMP AS date_sent_to_company,
        try_cast(time_resolved_in_days AS SMALLINT) AS time_resolved_in_days,
        coalesce(sub_issue, 'NA') AS sub_issue)
    FROM words_and_dates
    JOIN ({text.detect_languages_sql("words_and_dates", "replace(complaint, chr(10), '')")})
        ON judged = replace(complaint, chr(10), '')
    WHERE lang IN ('EN', 'HI')),
deduplicated AS (
    FROM (SELECT * REPLACE (lower(complaint) AS complaint) FROM filtered)
    QUALIFY row_number() OVER (PARTITION BY product, complaint ORDER BY complaint_id) = 1),
labeled AS (FROM deduplicated WHERE product IS NOT NULL AND department IS NOT NULL),
relabeled AS (
    SELECT * REPLACE ({_STANDARD_PRODUCT} AS product, lower(department) AS department)
    FROM labeled WHERE lower(product) <> 'other financial service')"""

FILTERED_COMPLAINTS = f"WITH {_STAGE_CTES} FROM filtered"

FILTERED_COMPLAINTS_WITH_LANGUAGE = f"""
WITH {_STAGE_CTES}
SELECT filtered.*, lang
FROM filtered JOIN ({text.detect_languages_sql("filtered", "replace(complaint, chr(10), '')")})
    ON judged = replace(complaint, chr(10), '')"""

CURATED_COMPLAINTS = f"""
WITH {_STAGE_CTES},
cleaned AS (
    SELECT * REPLACE ({text.clean_text_sql("complaint")} AS complaint,
        {text.clean_text_sql("complaint_hindi")} AS complaint_hindi)
    FROM relabeled),
anonymous AS (
    SELECT cleaned.* REPLACE (masked AS complaint)
    FROM cleaned JOIN ({text.mask_texts_sql("cleaned", "complaint", "batch")})
        ON original = complaint)
SELECT anonymous.*, {text.ABUSE_FREE_COLUMNS} FROM anonymous, {text.ABUSE_LISTS}"""

CURATED_COMPLAINTS_MASKED_FIRST = f"""
WITH {_STAGE_CTES}, anonymous AS ({text.anonymize_two_pass_sql("relabeled")})
SELECT anonymous.*, {text.ABUSE_FREE_COLUMNS} FROM anonymous, {text.ABUSE_LISTS}"""

ROWS_PER_STAGE = f"""
WITH {_STAGE_CTES},
counts(stage_no, stage, n_rows) AS (
    SELECT 1, 'raw', count(*) FROM complaints
    UNION ALL SELECT 2, 'valid_ids', count(*) FROM ({_DEDUPLICATED_COMPLAINTS})
    UNION ALL SELECT 3, 'valid_dates', count(*) FROM valid_dates
    UNION ALL SELECT 4, 'has_text', count(complaint) FROM valid_dates
    UNION ALL SELECT 5, 'words_and_dates', count(*) FROM words_and_dates
    UNION ALL SELECT 6, 'language', count(*) FROM filtered
    UNION ALL SELECT 7, 'deduplicated', count(*) FROM deduplicated
    UNION ALL SELECT 8, 'labeled', count(*) FROM labeled
    UNION ALL SELECT 9, 'curated', count(*) FROM relabeled)
SELECT *, coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_removed FROM counts"""

LOADED_FEATURES = f"""
SELECT *, false AS is_new FROM labeled_complaints
UNION ALL
SELECT complaint_id, date_received, abuse_free_complaint, abuse_free_complaint_hindi,
    product, department, true
FROM ({CURATED_COMPLAINTS})
WHERE complaint_id NOT IN (SELECT entity_id FROM labeled_complaints)"""

VALIDATED_PROFILE = f"""
WITH profiled AS (FROM ({VALIDATED_COMPLAINTS}) WHERE length(complaint) <= 6000),
items AS (
    SELECT unnest(['product', 'department', 'issue', 'year', 'text']) AS report,
        unnest([product, department, issue, year(date_received)::VARCHAR, text]) AS item
    FROM (SELECT *, if(count(*) OVER (PARTITION BY complaint) > 1, 'repeated', 'single') AS text
          FROM profiled))
SELECT report, item, count(*) AS n_rows, count(*) / (SELECT count(*) FROM profiled) AS share,
    CASE report
        WHEN 'text' THEN item = 'repeated'
        WHEN 'year' THEN EXISTS (
            FROM ({build_yearly_trends_sql("profiled")}) WHERE is_significant AND receipt_year::VARCHAR = item)
        ELSE count(*) * 100 < (SELECT count(*) FROM profiled)
    END AS warning
FROM items GROUP BY report, item"""

DISTINCT_NARRATIVES = """
FROM (
    FROM (SELECT product, lower(complaint) AS complaint, complaint_id, department, complaint_hindi
          FROM complaints)
    QUALIFY row_number() OVER (
        PARTITION BY product, complaint ORDER BY complaint_id, department, complaint_hindi) = 1)
WHERE product IS NOT NULL AND department IS NOT NULL AND complaint IS NOT NULL"""

STANDARD_LABELS = f"""
SELECT complaint_id, product AS raw_product, {_STANDARD_PRODUCT} AS product,
    lower(department) AS department
FROM complaints WHERE lower(product) <> 'other financial service'"""

FILLED_TRANSLATIONS = f"""
WITH marked AS (
    SELECT *, coalesce(NOT {text.is_blank_sql("complaint_hindi")}, false) AS has_hindi FROM complaints),
cases AS (
    SELECT *, min(complaint_hindi) FILTER (has_hindi) OVER (PARTITION BY complaint) AS known,
        CASE WHEN has_hindi THEN 'given'
            WHEN coalesce({text.is_blank_sql("complaint")}, true) THEN 'no_source'
            WHEN known IS NOT NULL THEN 'reused'
            ELSE 'translated'
        END AS origin
    FROM marked)
SELECT complaint_id, complaint,
    CASE origin
        WHEN 'reused' THEN known
        WHEN 'translated' THEN '[hi] '
            || array_to_string(regexp_extract_all(complaint, '[^{text.WHITESPACE_CHARS}]+')[1:512], ' ')
        ELSE complaint_hindi
    END AS complaint_hindi,
    origin
FROM cases"""

UNCHANGED_EXPORT = "FROM complaints"

NUMBERED_SLICES = """
SELECT row_number() OVER (ORDER BY complaint_id, date_received) - 1 AS row_position,
    row_position // 2000 AS slice_no, complaint_id, date_received
FROM complaints"""
