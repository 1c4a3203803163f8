"""DuckDB SQL equivalents of ``queries.profiling``."""

from redress.queries.masking_sql import is_blank_sql
from redress.sources.schemas import COMPLAINTS

SENT_DATE = """if(
    date_sent_to_company SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND date_sent_to_company > '0001',
    try_cast(date_sent_to_company AS DATE), NULL)"""

_CORRECTABLE_RULES = f"""
    ('resolved_before_received', date_resolved < date_received, date_resolved::VARCHAR),
    ('sent_before_received', {SENT_DATE} < date_received, date_sent_to_company),
    ('disputed_in_progress', consumer_disputed = 'Yes'
        AND company_response_consumer = 'In progress', company_response_consumer),
    ('bad_zipcode', zipcode NOT SIMILAR TO '[0-9]{{5}}(-[0-9]{{4}})?', zipcode),
    ('bad_timely', timely_response NOT IN ('Yes', 'No'), timely_response),
    ('bad_disputed', consumer_disputed NOT IN ('Yes', 'No', 'N/A'), consumer_disputed),
    ('missing_sub_issue', issue IN ('Fraud or scam', 'Closing an account')
        AND coalesce({is_blank_sql("sub_issue")}, true), sub_issue)"""

RULE_VIOLATIONS = f"""
SELECT complaint_id, rule_name, offending_value
FROM complaints, LATERAL (VALUES {_CORRECTABLE_RULES}) checks(rule_name, broken, offending_value)
WHERE broken"""

VIOLATIONS_PER_RULE = rf"""
SELECT rule_name, count(*) FILTER (broken) AS n_violations
FROM complaints, LATERAL (VALUES {_CORRECTABLE_RULES},
    ('bad_id', coalesce(complaint_id, 0) <= 0, NULL),
    ('negative_days', time_resolved_in_days < 0, NULL),
    ('future_receipt', date_received > DATE '2025-01-01', NULL),
    ('bad_sent_date', date_sent_to_company IS NOT NULL AND {SENT_DATE} IS NULL, NULL),
    ('blank_text', {is_blank_sql("complaint")}, NULL),
    ('short_text', length(complaint) < 10, NULL),
    ('long_text', length(complaint) > 5000, NULL),
    ('non_ascii_text', regexp_matches(complaint, '[^\x00-\x7F]'), NULL)
) checks(rule_name, broken, offending_value)
GROUP BY rule_name
UNION ALL
SELECT 'repeated_id', count(*) - count(DISTINCT complaint_id)
FROM complaints WHERE complaint_id > 0"""

DUPLICATE_TEXTS = """
SELECT complaint, count(*) AS n_rows FROM complaints
WHERE complaint IS NOT NULL GROUP BY complaint HAVING count(*) > 1"""

ROWS_WITH_DUPLICATE_TEXT = (
    f"FROM complaints SEMI JOIN ({DUPLICATE_TEXTS}) USING (complaint)"
)

EXPORT_SUMMARY = f"""
SELECT count(*) AS n_rows, 22 AS n_columns,
    min(date_received) AS first_received, max(date_received) AS last_received,
    count(DISTINCT complaint_id) AS n_ids,
    count(*) FILTER (date_resolved < date_received) AS n_inconsistent,
    count(*) FILTER (length(complaint) > 6000) AS n_outliers,
    (SELECT count(*) FROM ({DUPLICATE_TEXTS})) AS n_duplicate_texts
FROM complaints"""

LENGTH_OUTLIERS = """
SELECT complaint_id, complaint, length(complaint)::INT AS complaint_length,
    count(*) OVER () AS n_outliers,
    100 * count(*) OVER () / (SELECT count(*) FROM complaints) AS outlier_percent
FROM complaints WHERE length(complaint) > 6000"""

_UNPIVOTED_VALUES = """(
    FROM (SELECT date_received AS received, COLUMNS(*)::VARCHAR FROM complaints)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (received)))))"""

CLASS_DISTRIBUTION = f"""
SELECT column_name, value AS class_value, count(*) AS n_rows,
    count(*) / (SELECT count(*) FROM complaints) AS share,
    count(*) * 100 < (SELECT count(*) FROM complaints) AS is_minority
FROM {_UNPIVOTED_VALUES} WHERE column_name IN ('product', 'department', 'issue') GROUP BY column_name, value"""

MOST_FREQUENT_CLASSES = f"""
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, class_value))::INT
        AS class_rank,
    class_value, n_rows, share
FROM ({CLASS_DISTRIBUTION}) WHERE column_name <> 'department' QUALIFY class_rank <= 5"""


def build_yearly_trends_sql(source: str) -> str:
    """Build a query for yearly complaint, product and issue counts and their relative changes."""
    return f"""
    WITH years AS (
        SELECT year(date_received)::INT AS receipt_year, count(complaint_id) AS complaint_count,
            count(DISTINCT [product]) AS product_count, count(DISTINCT [issue]) AS issue_count
        FROM {source} GROUP BY ALL)
    SELECT now.*,
        now.complaint_count / nullif(earlier.complaint_count, 0) - 1 AS complaint_change,
        now.product_count / earlier.product_count - 1 AS product_change,
        now.issue_count / earlier.issue_count - 1 AS issue_change,
        coalesce(abs(complaint_change) > 0.5 OR round(abs(product_change), 12) > 0.3
            OR round(abs(issue_change), 12) > 0.3, false) AS is_significant
    FROM years now ASOF LEFT JOIN years earlier ON now.receipt_year > earlier.receipt_year"""


YEARLY_TRENDS = build_yearly_trends_sql("complaints")

COLUMN_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null,
        (count(*) - count({name})) / count(*) AS null_share, count(DISTINCT {name}) AS n_distinct,
        min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value,
        avg(length({name}::VARCHAR)) FILTER (typeof({name}) = 'VARCHAR') AS mean_length
    FROM complaints""" for name in COMPLAINTS.names)

INFERRED_SCHEMA = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
        unnest(if(data_type = 'string' AND len(seen) BETWEEN 1 AND 100, seen, [NULL]))
            AS domain_value,
        data_type, present_share, is_required
    FROM (
        SELECT list_distinct(list({name}::VARCHAR)) AS seen,
            replace(lower(typeof(min({name}))), 'varchar', 'string') AS data_type,
            count({name}) / count(*) AS present_share, count({name}) = count(*) AS is_required
        FROM complaints)""" for name in COMPLAINTS.names)

_SCHEMA_CHECKED_VALUES = f"""(
    SELECT *, len(seen) BETWEEN 1 AND 100 AND NOT list_contains(seen, value) AS is_outside
    FROM {_UNPIVOTED_VALUES} LEFT JOIN (
        SELECT column_name, list_distinct(list(value))[1:101] AS seen,
            count(*) > count(value) AS had_nulls
        FROM {_UNPIVOTED_VALUES} WHERE received < DATE '2023-01-01' GROUP BY column_name
    ) USING (column_name))"""

SCHEMA_ANOMALIES = f"""
SELECT column_name, count(value) AS n_present, count(*) - count(value) AS n_missing,
    count(*) FILTER (is_outside) AS n_outside,
    if(n_present = 0, 1, 1 - n_outside / n_present) AS domain_mass,
    n_missing > 0 AND any_value(had_nulls) IS NOT TRUE AS presence_anomaly,
    n_outside > 0 AS strict_anomaly, n_outside * 10 > n_present AS relaxed_anomaly
FROM {_SCHEMA_CHECKED_VALUES}
WHERE (received < DATE '2023-01-01') IS NOT TRUE
    AND column_name IN ('complaint', 'product', 'department', 'issue', 'company', 'submitted_via')
GROUP BY column_name"""

UNEXPECTED_VALUES = f"""
SELECT column_name, value AS unexpected_value, count(*) AS n_rows,
    min(received) AS first_received, max(received) AS last_received
FROM {_SCHEMA_CHECKED_VALUES}
WHERE is_outside AND column_name IN ('product', 'department', 'issue', 'submitted_via')
GROUP BY ALL"""
