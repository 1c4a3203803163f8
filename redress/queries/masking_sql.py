"""DuckDB SQL equivalents of ``queries.masking``, plus shared text-processing SQL helpers."""

# Unicode whitespace and word characters, for use inside a regex character class.
WHITESPACE_CHARS = r"\t-\r \x85\p{Z}"
WORD_CHARS = r"\p{L}\p{M}\p{Nd}_"


def is_blank_sql(text_expr: str) -> str:
    """Build a predicate that is true if the text is empty or contains only whitespace."""
    return f"regexp_full_match({text_expr}, '[{WHITESPACE_CHARS}]*')"


def is_devanagari_sql(text_expr: str) -> str:
    """Build a predicate that is true if Devanagari characters outnumber ASCII letters."""
    return (
        rf"len(regexp_extract_all({text_expr}, '[\x{{900}}-\x{{97F}}]'))"
        f" > len(regexp_extract_all({text_expr}, '[A-Za-z]'))"
    )


def detect_languages_sql(source: str, text_expr: str) -> str:
    """Build a query that returns each distinct text as ``judged`` with its detected ``lang``."""
    return rf"""
    WITH texts AS (SELECT DISTINCT {text_expr} AS judged FROM {source}),
    words AS (
        SELECT judged, unnest(regexp_extract_all(lower(judged), '[\p{{L}}\p{{M}}]+')) AS term
        FROM texts),
    winners AS (
        SELECT judged, lang
        FROM words JOIN (SELECT DISTINCT term, lang FROM lexicon WHERE kind = 'stop') USING (term)
        GROUP BY judged, lang
        QUALIFY row_number() OVER (PARTITION BY judged ORDER BY count(*) DESC, lang) = 1)
    SELECT judged, if({is_devanagari_sql("judged")}, 'HI', lang) AS lang
    FROM texts LEFT JOIN winners USING (judged)"""


def clean_text_sql(text_expr: str) -> str:
    """Build an expression that strips redaction markers, most punctuation and extra whitespace."""
    for pattern, replacement in (
        (r"[/\\\n\t]", ""),
        (f"(^|[^{WORD_CHARS}])[xX][xX][{WORD_CHARS}]*", r"\1"),
        (r"[!-#%-/:;=?@\[-`|~]", " "),
        ("[xX][xX]+", " "),
        (f"[{WHITESPACE_CHARS}]+", " "),
    ):
        text_expr = f"regexp_replace({text_expr}, '{pattern}', '{replacement}', 'g')"
    return f"trim({text_expr})"


def masking_steps_sql(source: str, text_expr: str, profile: str) -> str:
    r"""Build a query that applies the profile's masking rules in order.

    It returns the ``masked`` text after each rule for each distinct ``original``, with
    ``is_final`` set on the last step. DuckDB's ``\b`` is ASCII-only, so runs of non-ASCII word
    characters are temporarily wrapped in underscore delimiters.
    """
    pronoun_pattern = r"\b(he|she|him|her|his|hers|himself|herself)\b"
    return rf"""
    WITH RECURSIVE rules AS (
        SELECT row_number() OVER (ORDER BY rule_id NULLS LAST) AS step,
            tag, '(?i)' || regex AS regex
        FROM (FROM pii_rules UNION ALL SELECT NULL, 'intake', 'gender', '{pronoun_pattern}')
        WHERE profile = '{profile}'),
    steps(original, step, fenced, tag, n_masked) AS (
        SELECT original, 0::BIGINT,
            regexp_replace(original, '[^\x00-\x7F\p{{C}}\p{{P}}\p{{S}}\p{{Z}}\p{{Nl}}\p{{No}}]+',
                '_' || chr(1) || '\0' || chr(2) || '_', 'g'),
            NULL::VARCHAR, 0::BIGINT
        FROM (SELECT DISTINCT {text_expr} AS original FROM {source}) WHERE original IS NOT NULL
        UNION ALL
        SELECT original, step, after, tag,
            CASE WHEN after = fenced THEN 0 ELSE len(regexp_extract_all(fenced, regex)) END
        FROM (
            SELECT original, fenced, rules.*,
                regexp_replace(fenced, regex, '<' || rules.tag || '>', 'g') AS after
            FROM steps JOIN rules ON rules.step = steps.step + 1))
    SELECT original, regexp_replace(fenced, '_\x01|\x02_', '', 'g') AS masked, tag, n_masked,
        step = (SELECT count(*) FROM rules) AS is_final
    FROM steps"""


def mask_texts_sql(source: str, text_expr: str, profile: str) -> str:
    """Build a query for the final ``masked`` text and total ``n_masked`` per ``original``."""
    return f"""
    SELECT original, any_value(masked) FILTER (is_final) AS masked, sum(n_masked) AS n_masked
    FROM ({masking_steps_sql(source, text_expr, profile)}) GROUP BY original"""


def mask_tokens_sql(text_expr: str, terms_expr: str, placeholder: str) -> str:
    """Build an expression that masks each space-separated token found in ``terms_expr``."""
    mask_lambda = (
        f"lambda piece: if(list_contains({terms_expr}, piece), '{placeholder}', piece)"
    )
    return f"array_to_string(list_transform(string_split({text_expr}, ' '), {mask_lambda}), ' ')"


def fuzzy_mask_texts_sql(
    source: str, text_expr: str, placeholder_profile: str = ""
) -> str:
    """Build a query that normalizes each distinct text and masks fuzzy matches of abusive terms.

    All word-term pairs are scored. Placeholders from ``placeholder_profile`` are preserved.
    """
    normalize_lambda = f"""lambda part: if(list_contains(placeholders, part), part,
        regexp_replace(part, '[^a-z0-9{WHITESPACE_CHARS}]', '', 'g'))"""
    return f"""
    WITH texts AS (
        SELECT original, regexp_extract_all(array_to_string(list_transform(
            regexp_extract_all(lower(original), '<[^<>]*>|<|[^<]+'), {normalize_lambda}), ''),
            '[^{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+') AS parts
        FROM (SELECT DISTINCT {text_expr} AS original FROM {source}),
            (SELECT list('<' || tag || '>') AS placeholders
             FROM pii_rules WHERE profile = '{placeholder_profile}')),
    words AS (
        SELECT unnest(parts) AS word FROM texts
        EXCEPT SELECT term FROM lexicon WHERE lang = 'EN' AND kind = 'stop'),
    terms AS (
        SELECT DISTINCT array_to_string(list_sort(regexp_extract_all(term, '[^{WHITESPACE_CHARS}]+')), ' ')
            AS term
        FROM lexicon WHERE lang = 'EN' AND kind = 'abuse'),
    near AS MATERIALIZED (
        SELECT word, term FROM words, terms
        WHERE 10 * levenshtein(word, term) <= length(word) + length(term)),
    common AS (
        WITH RECURSIVE walk(word, term, i, j, n) AS (
            SELECT word, term, 1, 1, 0 FROM near
            UNION
            SELECT word, term, i + di, j + dj, n + di * dj
            FROM walk, (VALUES (1, 0), (0, 1), (1, 1)) moves(di, dj)
            WHERE i <= length(word) AND j <= length(term) AND (di * dj = 1) = (word[i] = term[j]))
        SELECT list(DISTINCT word) AS hits FROM walk
        WHERE 20 * n >= 9 * (length(word) + length(term)))
    SELECT original,
        coalesce(array_to_string(list_transform(parts,
            lambda part: if(list_contains(hits, part), '<abusive_data>', part)), ''), '') AS masked,
        len(list_filter(parts, lambda part: list_contains(hits, part))) AS n_masked
    FROM texts, common"""


ABUSE_LISTS = """(
    SELECT list(term) FILTER (lang = 'EN') AS english, list(term) FILTER (lang = 'HI') AS hindi
    FROM lexicon WHERE kind = 'abuse' AND term <> '')"""

ABUSE_FREE_COLUMNS = f"""
    {mask_tokens_sql("complaint", "english", "<abusive_data>")} AS abuse_free_complaint,
    {mask_tokens_sql("complaint_hindi", "hindi", "<गाल>")} AS abuse_free_complaint_hindi"""


def mask_then_clean_sql(source: str) -> str:
    """Build a query that masks PII in both narratives, then cleans them, keeping placeholders."""
    narratives_sql = (
        f"(SELECT unnest([complaint, complaint_hindi]) AS narrative FROM {source})"
    )
    escape_lambda = "lambda text, tag: replace(text, tag, replace(tag, '_', chr(1)))"
    escaped_expr = f"list_reduce(tags, {escape_lambda}, masked)"
    return f"""
    WITH safe AS (
        SELECT original, replace({clean_text_sql(escaped_expr)}, chr(1), '_') AS text
        FROM ({mask_texts_sql(narratives_sql, "narrative", "batch")}),
            (SELECT list('<' || tag || '>') AS tags FROM pii_rules WHERE profile = 'batch'))
    SELECT source.* REPLACE (en.text AS complaint, hi.text AS complaint_hindi)
    FROM {source} source
    LEFT JOIN safe en ON en.original = complaint
    LEFT JOIN safe hi ON hi.original = complaint_hindi"""


def normalize_digits_sql(text_expr: str) -> str:
    """Build an expression that converts Devanagari digits to ASCII."""
    return f"translate({text_expr}, '०१२३४५६७८९', '0123456789')"


def anonymize_two_pass_sql(source: str) -> str:
    """Build a query that normalizes digits, applies ``mask_then_clean_sql``, then masks again."""
    columns = ("complaint", "complaint_hindi")
    normalized_columns = ", ".join(
        f"{normalize_digits_sql(name)} AS {name}" for name in columns
    )
    first_pass_sql = mask_then_clean_sql(
        f"(SELECT * REPLACE ({normalized_columns}) FROM {source})"
    )
    narratives_sql = (
        "(SELECT unnest([complaint, complaint_hindi]) AS narrative FROM once)"
    )
    return f"""
    WITH once AS MATERIALIZED ({first_pass_sql}),
    again AS ({mask_texts_sql(narratives_sql, "narrative", "batch")})
    SELECT once.* REPLACE (en.masked AS complaint, hi.masked AS complaint_hindi)
    FROM once
    LEFT JOIN again en ON en.original = complaint
    LEFT JOIN again hi ON hi.original = complaint_hindi"""


LANGUAGE_TAGS = f"""
SELECT complaint_id, lang, coalesce(lang IN ('EN', 'HI'), false) AS is_supported
FROM complaints
LEFT JOIN ({detect_languages_sql("complaints", "replace(complaint, chr(10), '')")})
    ON judged = replace(complaint, chr(10), '')"""

CLEANED_NARRATIVES = f"""
SELECT complaint_id, {clean_text_sql("complaint")} AS complaint,
    {clean_text_sql("complaint_hindi")} AS complaint_hindi
FROM complaints"""

MASKED_NARRATIVES = f"""
SELECT complaint_id, masked AS masked_complaint, coalesce(n_masked, 0)::BIGINT AS n_masked
FROM complaints
LEFT JOIN ({mask_texts_sql("complaints", "complaint", "batch")}) ON original = complaint"""

ANONYMIZED_NARRATIVES = f"""
SELECT complaint_id, complaint, complaint_hindi FROM ({mask_then_clean_sql("complaints")})"""

ABUSE_FREE_NARRATIVES = (
    f"SELECT complaint_id, {ABUSE_FREE_COLUMNS} FROM complaints, {ABUSE_LISTS}"
)

FUZZY_MASKED_NARRATIVES = f"""
SELECT complaint_id, masked AS masked_complaint, coalesce(n_masked, 0) AS n_masked
FROM complaints
LEFT JOIN ({fuzzy_mask_texts_sql("complaints", "complaint")}) ON original = complaint"""

MASKING_COUNTS_PER_COMPANY = f"""
WITH found AS (
    SELECT company, tag, n_masked
    FROM complaints JOIN (
        SELECT original, tag, sum(n_masked) AS n_masked
        FROM ({masking_steps_sql("complaints", "complaint", "batch")}) GROUP BY ALL
    ) ON original = complaint
    UNION ALL
    SELECT company, 'abusive_data',
        len(list_filter(string_split(complaint, ' '), lambda piece: list_contains(english, piece)))
    FROM complaints, {ABUSE_LISTS})
SELECT company, tag, sum(n_masked)::BIGINT AS n_masked, count(*) AS n_complaints,
    count(*) / (SELECT count(*) FROM complaints
                WHERE complaints.company IS NOT DISTINCT FROM found.company) AS share
FROM found WHERE n_masked > 0 GROUP BY company, tag"""
