"""Column expressions for numeric arrays, such as logits and embeddings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from redress.functions.core import is_true, let


def is_finite(vector: Column) -> Column:
    """Check whether the array is non-empty and contains only finite numbers."""
    # array_contains returns null rather than false if the array contains a null.
    has_no_nan = ~F.array_contains(vector, F.lit(float("nan")).cast("float"))
    is_bounded = (F.array_min(vector) > float("-inf")) & (
        F.array_max(vector) < float("inf")
    )
    return is_true(has_no_nan & is_bounded)


def is_embedding(vector: Column, dimensions: int) -> Column:
    """Check whether the array consists of exactly ``dimensions`` finite numbers."""
    return is_finite(vector) & (F.size(vector) == dimensions)


def argmax(vector: Column) -> Column:
    """Return the 0-based index of the first maximum, or null if the array fails ``is_finite``."""
    index = F.array_position(vector, F.array_max(vector)) - 1
    return F.when(is_finite(vector), index.cast("int"))


def cross_entropy(logits: Column, label_index: Column) -> Column:
    """Return the negative log-softmax at the 0-based ``label_index``, or null if out of range."""

    def stable_loss(max_logit: Column) -> Column:
        sum_exp = F.aggregate(
            logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
        )
        return F.log(sum_exp) - (F.get(logits, label_index) - max_logit)

    return let(F.array_max(logits).cast("double"), stable_loss)
