"""DuckDB SQL equivalents of the queries in ``queries.evaluation``."""

_PREDICTIONS_CTE = """
decided AS (
    SELECT *, if(len(logits) > 0 AND len(list_filter(logits, lambda x: isfinite(x))) = len(logits),
        list_position(logits, list_max(logits)) - 1, NULL)::INT AS predicted
    FROM holdout_scores),
usable AS (FROM decided WHERE predicted IS NOT NULL)"""

_PER_LABEL_CTES = f"""{_PREDICTIONS_CTE},
per_label AS (
    SELECT target, model_name, label_index,
        count(*) FILTER (true_label = label_index) AS n_true,
        count(*) FILTER (predicted = label_index) AS n_predicted,
        count(*) FILTER (predicted = true_label) AS n_correct,
        if(n_correct = 0, 0, n_correct / n_predicted) AS precision_score,
        if(n_correct = 0, 0, n_correct / n_true) AS recall_score,
        if(n_correct = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score
    FROM (SELECT *, unnest(list_distinct([true_label, predicted])) AS label_index FROM usable)
    GROUP BY target, model_name, label_index)"""

DECODED_PREDICTIONS = f"""
WITH {_PREDICTIONS_CTE}
SELECT score_id, predicted AS predicted_index, guess.label AS predicted_name,
    truth.label AS true_name, predicted = true_label AS is_correct
FROM decided
LEFT JOIN label_catalog guess ON guess.target = decided.target AND guess.label_index = predicted
LEFT JOIN label_catalog truth ON truth.target = decided.target AND truth.label_index = true_label"""

CONFUSION_COUNTS = f"""
WITH {_PREDICTIONS_CTE}
SELECT target, model_name, truth.label AS true_name, guess.label AS predicted_name,
    (SELECT count(*) FROM usable
     WHERE usable.target = models.target AND usable.model_name = models.model_name
        AND true_label = truth.label_index AND predicted = guess.label_index) AS n_rows
FROM (SELECT DISTINCT target, model_name FROM holdout_scores) models
JOIN label_catalog truth USING (target) JOIN label_catalog guess USING (target)"""

SCORES_PER_LABEL = f"""
WITH {_PER_LABEL_CTES}
SELECT target, model_name, label_index, label, n_true, n_predicted, n_correct,
    precision_score, recall_score, f1_score
FROM per_label LEFT JOIN label_catalog USING (target, label_index)"""

SCORES_PER_MODEL = f"""
WITH {_PER_LABEL_CTES},
averages AS (
    SELECT target, model_name,
        weighted_avg(precision_score, n_true) AS weighted_precision,
        weighted_avg(recall_score, n_true) AS weighted_recall,
        weighted_avg(f1_score, n_true) AS weighted_f1,
        avg(precision_score) AS macro_precision, avg(recall_score) AS macro_recall,
        avg(f1_score) AS macro_f1
    FROM per_label GROUP BY target, model_name),
losses AS (
    SELECT target, model_name, avg(ln(list_sum(list_transform(logits,
        lambda x: exp(x::DOUBLE - logits[true_label + 1]))))) AS log_loss
    FROM usable WHERE true_label BETWEEN 0 AND len(logits) - 1 GROUP BY target, model_name)
FROM (
    SELECT target, model_name, count(predicted) AS n_scored,
        count(*) - count(predicted) AS n_skipped, avg((predicted = true_label)::INT) AS accuracy
    FROM decided GROUP BY ALL)
JOIN averages USING (target, model_name) LEFT JOIN losses USING (target, model_name)"""

BEST_MODELS = f"""
SELECT target, model_name, weighted_f1 AS f1_score,
    count(*) OVER (PARTITION BY target) AS n_candidates, round(weighted_f1, 9) > 0.2 AS promoted
FROM ({SCORES_PER_MODEL})
QUALIFY row_number() OVER (
    PARTITION BY target ORDER BY round(weighted_f1, 9) DESC, model_name) = 1"""

ACCURACY_PER_LABEL = f"""
WITH {_PER_LABEL_CTES}
SELECT target, model_name, label_index AS true_label, coalesce(label, 'Unknown') AS label,
    n_true AS n_rows, n_correct, recall_score AS accuracy, recall_score < 0.1 AS alert
FROM per_label LEFT JOIN label_catalog USING (target, label_index) WHERE n_true > 0"""

ACCURACY_PER_SLICE = f"""
WITH {_PREDICTIONS_CTE}
SELECT model_name, product, department, count(*) AS n_rows,
    count(*) FILTER (predicted = true_label) / count(*) AS accuracy, accuracy < 0.8 AS alert
FROM usable LEFT JOIN labeled_complaints USING (entity_id)
WHERE target = 'department' GROUP BY model_name, product, department"""

RATES_PER_LANGUAGE = f"""
WITH {_PREDICTIONS_CTE}
SELECT target, model_name, lang, label_index, count(*) AS n_rows,
    avg((predicted = label_index)::INT) FILTER (true_label = label_index) AS true_positive_rate,
    avg((predicted = label_index)::INT) FILTER (true_label <> label_index) AS false_positive_rate,
    avg((predicted = label_index)::INT) AS selection_rate
FROM usable
JOIN (SELECT DISTINCT target, model_name, true_label AS label_index FROM usable)
    USING (target, model_name)
GROUP BY target, model_name, lang, label_index"""

BEST_THRESHOLDS = f"""
WITH {_PREDICTIONS_CTE},
cells AS (
    SELECT *, unnest(logits)::DOUBLE AS threshold,
        (generate_subscripts(logits, 1) - 1)::INT AS label_index
    FROM usable),
swept AS (
    SELECT target, model_name, lang, label_index,
        count(*) FILTER (true_label = label_index) OVER curve AS n_positive, threshold,
        count(*) OVER downward AS n_selected,
        2 * count(*) FILTER (true_label = label_index) OVER downward / (n_positive + n_selected)
            AS f1_score
    FROM cells
    WINDOW curve AS (PARTITION BY target, model_name, lang, label_index),
        downward AS (PARTITION BY target, model_name, lang, label_index ORDER BY threshold DESC))
FROM swept WHERE n_positive > 0
QUALIFY row_number() OVER (
    PARTITION BY target, model_name, lang, label_index
    ORDER BY f1_score DESC, threshold DESC) = 1"""
