"""DuckDB SQL equivalents of the exact queries in ``queries.drift``, using brute-force vector search."""

from redress.queries.masking_sql import is_devanagari_sql
from redress.queries.modeling_sql import build_tfidf_ctes, build_top_terms_sql

THRESHOLD = "if(lang = 'EN', 0.55, 0.70)"

PARSED_REQUESTS = """
SELECT DISTINCT ON (request_id) request_id, received_at, embedding,
    CASE WHEN NOT json_valid(body) THEN NULL
        WHEN json_type(body, '$.complaint_text') = 'VARCHAR' THEN body ->> '$.complaint_text'
    END AS text
FROM intake_requests"""


def _valid_embeddings_sql(source: str) -> str:
    return f"""(
        SELECT * REPLACE (embedding::DOUBLE[] AS embedding) FROM {source}
        WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64)"""


def best_matches_sql(source: str, key: str, condition: str = "true") -> str:
    """Build SQL for each valid embedding's ``max_cosine_similarity`` and ``most_similar_ref_id``."""
    return f"""
    SELECT query.{key},
        coalesce(list_dot_product(query.embedding, known.embedding) / nullif(sqrt(
            list_dot_product(query.embedding, query.embedding)
            * list_dot_product(known.embedding, known.embedding)), 0), 0) AS max_cosine_similarity,
        known.ref_id AS most_similar_ref_id
    FROM {_valid_embeddings_sql(source)} query
    JOIN {_valid_embeddings_sql("reference_embeddings")} known ON query.lang = known.lang AND {condition}
    QUALIFY row_number() OVER (
        PARTITION BY query.{key} ORDER BY max_cosine_similarity DESC, known.ref_id) = 1"""


_SCREENING_CTES = f"""
requests AS (
    SELECT *, if({is_devanagari_sql("text")}, 'HI', 'EN') AS lang
    FROM ({PARSED_REQUESTS}) WHERE text IS NOT NULL),
screened AS (
    SELECT *, coalesce(max_cosine_similarity < {THRESHOLD}, false) AS drift_detected
    FROM requests LEFT JOIN ({best_matches_sql("requests", "request_id")}) USING (request_id))"""

DRIFT_VERDICTS = f"""
WITH {_SCREENING_CTES}
SELECT request_id, lang, max_cosine_similarity, most_similar_ref_id, drift_detected FROM screened"""

DRIFT_PER_DAY = f"""
WITH {_SCREENING_CTES}
SELECT *, (sum(n_drifted) OVER (PARTITION BY lang ORDER BY request_day))::BIGINT AS drifted_so_far
FROM (
    SELECT received_at::DATE AS request_day, lang, count(*) AS n_requests,
        count(max_cosine_similarity) AS n_scored, count(*) FILTER (drift_detected) AS n_drifted,
        n_drifted / nullif(n_scored, 0) AS drift_share,
        avg(max_cosine_similarity) AS mean_similarity
    FROM screened GROUP BY request_day, lang)"""

THRESHOLD_CALIBRATION = f"""
SELECT lang, count(*) AS n_references, avg(max_cosine_similarity) AS mean_similarity,
    count(*) FILTER (max_cosine_similarity < {THRESHOLD}) AS n_flagged,
    list_sort(list(max_cosine_similarity))[(count(*) + 99) // 100] AS suggested_threshold
FROM reference_embeddings
JOIN ({best_matches_sql("reference_embeddings", "ref_id", "query.ref_id <> known.ref_id")})
    USING (ref_id)
WHERE lang IN ('EN', 'HI') GROUP BY lang"""


def _top_keywords_sql(lang: str, column: str) -> str:
    documents = f"""
        SELECT row_number() OVER () AS doc, {column} AS text, '{lang}' AS lang, true AS fits
        FROM (SELECT DISTINCT * FROM drift_log) WHERE {column} IS NOT NULL"""
    return f"""(
        WITH {build_tfidf_ctes(documents, lang)}
        SELECT * RENAME (label AS lang) FROM ({build_top_terms_sql("lang")}))"""


DRIFTED_KEYWORDS = f"""
{_top_keywords_sql("EN", "abuse_free_complaint")}
UNION ALL {_top_keywords_sql("HI", "abuse_free_complaint_hindi")}"""

DRIFT_LOG_STATUS = """
SELECT count(*) AS n_drift, count(abuse_free_complaint) AS n_english,
    count(abuse_free_complaint_hindi) AS n_hindi, max(ts) AS latest_ts, count(*) >= 6 AS retrain_due
FROM drift_log"""
