"""DuckDB SQL equivalents of the queries in ``queries.datasets`` that use no random sampling."""

from redress.queries.masking_sql import WORD_CHARS

IN_TRAINING_YEARS = "year(feature_timestamp) BETWEEN 2018 AND 2020"

_NARRATIVES = """(
    SELECT *, unnest(['EN', 'HI']) AS lang,
        unnest([complaint_english, complaint_hindi]) AS narrative
    FROM labeled_complaints)"""

NARRATIVES_PER_LANGUAGE = f"""
SELECT entity_id, lang, narrative, product, department
FROM {_NARRATIVES} WHERE {IN_TRAINING_YEARS}"""

SPLIT_BY_POSITION = """
SELECT entity_id, row_number() OVER (ORDER BY entity_id) - 1 AS row_position,
    if(row_position < 4 * count(*) OVER () // 5, 'train', 'validation') AS split
FROM labeled_complaints"""

LABEL_INDICES = """
SELECT entity_id, target, label, label_index,
    (dense_rank() OVER (PARTITION BY target ORDER BY label) - 1)::INT AS sorted_index
FROM (UNPIVOT labeled_complaints ON product, department INTO NAME target VALUE label)
LEFT JOIN label_catalog USING (target, label)"""

TOKEN_SEQUENCES = f"""
WITH texts AS (
    SELECT *, regexp_extract_all(coalesce(narrative, ''), '[{WORD_CHARS}]+') AS tokens
    FROM {_NARRATIVES}),
placed AS (
    SELECT entity_id, lang, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM texts),
vocabulary AS (
    SELECT token, row_number() OVER (ORDER BY count(*) DESC, token) AS token_id
    FROM placed GROUP BY token),
encoded AS (
    SELECT entity_id, lang, list(token_id ORDER BY place) AS ids
    FROM placed JOIN vocabulary USING (token) GROUP BY ALL)
SELECT entity_id, lang, list_resize(coalesce(ids, []), 128, 0) AS token_ids,
    list_transform(range(128), lambda place: (place < len(tokens))::INT) AS attention_mask,
    len(tokens)::INT AS n_tokens, label_index
FROM texts LEFT JOIN encoded USING (entity_id, lang)
LEFT JOIN label_catalog ON target = 'product' AND label = product"""
