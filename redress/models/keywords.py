"""TF-IDF keyword extraction for groups of documents."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redress.models.linear import TIE_DECIMALS
from redress.models.tfidf import Vocabulary
from redress.operators.lexicon import WordList

TOP_TERMS = 10


def get_top_keywords(
    documents: DataFrame,
    text: str,
    label_columns: Sequence[str],
    stop_words: WordList,
    limit: int = TOP_TERMS,
) -> DataFrame:
    """Return the terms with the highest mean TF-IDF weight for each value of each label column.

    ``target`` holds the column name and ``label`` the value. The mean is over all of the label's
    documents, excluding those with null text.
    """
    documents = documents.filter(F.col(text).isNotNull())
    vocabulary = Vocabulary.fit(documents, text, stop_words=stop_words)
    mean_weights = vector_to_array(Summarizer.mean(F.col("features")))
    scores_df = (
        vocabulary.with_features(documents, text)
        .unpivot("features", list(label_columns), "target", "label")
        .groupBy("target", "label")
        .agg(mean_weights.alias("means"))
        .select(
            "target",
            "label",
            F.posexplode("means").alias("term_index", "importance_score"),
        )
        .filter(F.col("importance_score") > 0)
    )
    rank_window = Window.partitionBy("target", "label").orderBy(
        F.round("importance_score", TIE_DECIMALS).desc(), "term_index"
    )
    ranked_df = scores_df.withColumn("keyword_rank", F.row_number().over(rank_window))
    return vocabulary.with_terms(
        ranked_df.filter(F.col("keyword_rank") <= limit)
    ).select(
        "target",
        "label",
        "keyword_rank",
        F.col("term").alias("keyword"),
        "importance_score",
    )
