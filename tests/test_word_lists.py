"""Tests for language detection and abuse masking with inlined and joined lexicons."""

import functools
import itertools
import random

import pytest
from pyspark.sql import functions as F

from redress.operators import language, partitioning
from redress.operators import lexicon as lexicon_module
from tests.helpers import make_df


@pytest.fixture(params=["inlined", "joined"])
def any_list_size(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(lexicon_module, "MAX_INLINE_TERMS", 0)
        monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 200)
        monkeypatch.setattr(partitioning, "MAX_HOT_KEYS", 1)


def make_text_df(spark, values):
    return make_df(spark, "text string", [(value,) for value in values])


def test_detects_language_by_script_then_stop_words(spark, lexicon, any_list_size):
    expected = {
        "THE card is lost": "EN",
        "le compte a ÉTÉ the": "EN",
        "le compte est à a": "FR",
        "me": "EN",
        "me el le": "ES",
        "the42the le": "EN",
        "यह शिकायत the": "HI",
        "card loan है": "HI",
        "qwerty": None,
        "": None,
        None: None,
    }
    tagged_df = language.with_language(
        make_text_df(spark, [*expected, "me"]), F.col("text"), lexicon
    )
    assert dict(tagged_df.collect()) == expected
    assert tagged_df.count() == len(expected) + 1


@functools.cache
def common_length(left: str, right: str) -> int:
    if not left or not right:
        return 0
    if left[0] == right[0]:
        return 1 + common_length(left[1:], right[1:])
    return max(common_length(left[1:], right), common_length(left, right[1:]))
