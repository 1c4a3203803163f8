"""DuckDB SQL equivalents of the ``queries.modeling`` queries with closed-form results."""

from redress.queries.datasets_sql import IN_TRAINING_YEARS
from redress.queries.masking_sql import WORD_CHARS


def build_tfidf_ctes(documents_sql: str, stop_lang: str = "") -> str:
    """Build the ``documents``, ``vocabulary`` and ``weights`` CTEs for TF-IDF.

    ``documents_sql`` must return ``doc``, ``text`` and ``fits`` (true for training rows).
    """
    return f"""
    documents AS MATERIALIZED ({documents_sql}),
    counts AS (
        SELECT doc, fits, term, count(*) AS term_count
        FROM (SELECT *, unnest(regexp_extract_all(lower(text), '[{WORD_CHARS}]{{2,}}')) AS term
              FROM documents)
        ANTI JOIN (FROM lexicon WHERE kind = 'stop' AND lang = '{stop_lang}') USING (term)
        GROUP BY ALL),
    vocabulary AS (
        SELECT term, sum(term_count)::BIGINT AS n_occurrences, count(*) AS n_documents,
            ln((1 + (SELECT count(*) FROM documents WHERE fits)) / (1 + count(*))) + 1 AS idf
        FROM counts WHERE fits GROUP BY term ORDER BY n_occurrences DESC, term LIMIT 5000),
    weights AS (
        SELECT doc, term, term_count,
            term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY doc)) AS weight
        FROM counts JOIN vocabulary USING (term))"""


def build_top_terms_sql(label_col: str) -> str:
    """Build a query for each label's top ten terms by mean weight; needs ``build_tfidf_ctes``."""
    return f"""
    SELECT label, (row_number() OVER (
            PARTITION BY label ORDER BY round(importance_score, 9) DESC, term
        ))::INT AS keyword_rank, term AS keyword, importance_score
    FROM (
        SELECT label, term, sum(weight) / any_value(n_labeled) AS importance_score
        FROM weights JOIN (
            SELECT doc, {label_col} AS label, count(*) OVER (PARTITION BY {label_col}) AS n_labeled
            FROM documents) USING (doc)
        GROUP BY label, term)
    QUALIFY keyword_rank <= 10"""


_TFIDF_TRAINING_YEARS_CTES = build_tfidf_ctes(f"""
    SELECT *, entity_id AS doc, complaint_english AS text, {IN_TRAINING_YEARS} AS fits
    FROM labeled_complaints""")

_TFIDF_NO_STOP_WORDS_CTES = build_tfidf_ctes(
    """SELECT *, entity_id AS doc, complaint_english AS text, true AS fits
    FROM labeled_complaints WHERE complaint_english IS NOT NULL""",
    stop_lang="EN",
)

_NAIVE_BAYES_CTES = f"""{_TFIDF_TRAINING_YEARS_CTES},
priors AS (
    SELECT product, ln(count(*) / sum(count(*)) OVER ()) AS log_prior
    FROM documents WHERE fits GROUP BY product),
sums AS (
    SELECT product, term, sum(weight) AS mass
    FROM weights JOIN documents USING (doc) WHERE fits GROUP BY ALL),
model AS (
    SELECT product, term,
        ln((coalesce(mass, 0) + 0.8) / sum(coalesce(mass, 0) + 0.8) OVER (PARTITION BY product))
            AS log_likelihood,
        log_prior
    FROM (FROM priors, vocabulary) LEFT JOIN sums USING (product, term))"""

VOCABULARY = f"""
WITH {_TFIDF_TRAINING_YEARS_CTES}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index,
    n_occurrences, n_documents, idf
FROM vocabulary"""

TERM_WEIGHTS = f"""
WITH {_TFIDF_TRAINING_YEARS_CTES} SELECT doc AS entity_id, term, term_count, weight FROM weights"""

LABEL_KEYWORDS = f"""
WITH {_TFIDF_NO_STOP_WORDS_CTES}
SELECT 'product' AS target, * FROM ({build_top_terms_sql("product")})
UNION ALL SELECT 'department', * FROM ({build_top_terms_sql("department")})"""

NAIVE_BAYES_PARAMETERS = f"WITH {_NAIVE_BAYES_CTES} FROM model"

NAIVE_BAYES_PREDICTIONS = f"""
WITH {_NAIVE_BAYES_CTES},
evidence AS (
    SELECT doc, product AS candidate, sum(weight * log_likelihood) AS total
    FROM weights JOIN model USING (term) GROUP BY ALL),
scores AS (
    SELECT *, log_prior + coalesce(total, 0) AS score
    FROM (SELECT doc, documents.product, priors.product AS candidate, log_prior
          FROM documents, priors WHERE NOT fits)
    LEFT JOIN evidence USING (doc, candidate))
SELECT doc AS entity_id, product, candidate AS predicted_product,
    exp(score) / sum(exp(score)) OVER (PARTITION BY doc) AS probability
FROM scores
QUALIFY row_number() OVER (PARTITION BY doc ORDER BY round(score, 9) DESC, candidate) = 1"""
