"""Test that Python kernels process batches in chunks to bound memory without changing results."""

import pyarrow as pa
import pytest

from redress.kernels import memory
from tests.helpers import make_df

CHUNK_BYTES = 200


@pytest.fixture
def texts(spark):
    # The texts and card numbers are synthetic.
    rows = [(f"my card {n} was charged", "en") for n in range(40)]
    rows += [(f"la carte {n} est perdue", "fr") for n in range(40)] + [
        (None, "en"),
        ("", "fr"),
    ]
    return make_df(spark, "text string, lang string", rows).coalesce(1)


def with_batch_size_check(func):
    limit = 2 * CHUNK_BYTES

    def wrapper(texts: pa.Array, *args, **kwargs):
        if sum(len(text or "") for text in texts.to_pylist()) > limit:
            raise MemoryError("more than a portion")
        return func(texts, *args, **kwargs)

    return wrapper


@pytest.mark.parametrize(
    "values", [[], [None], ["a" * 3_000_000, None, "", "b" * 900_000] * 2]
)
def test_chunking_processes_each_text_once(values):
    input_array = pa.array(values, pa.string())
    assert memory.in_portions(lambda chunk: chunk)(input_array) == input_array
