"""Tests for text and parsing functions."""

import random
from datetime import date

import pytest

from redress.functions import parsing, text
from tests.helpers import apply_column_function, make_df

LONG_WHITESPACE_TEXT = "a" + " " * 50_000 + "b"

CLEANING_CASES = {
    "Sent xxxx2022 a form abcxxx on xxx Monday xxx.": "Sent a form abc on Monday",
    "and/or back\\slash line\nfeed": "andor backslash linefeed",
    "{$20.00} <date>": "{$20 00} <date>",
    "x/x7 goes, x stays": "goes x stays",
    "a_xx xx_a": "a",
    "शिकायतxxx xxशिकायत है।": "शिकायत है।",
    "\U0001d400xxb \U0001f620xxb": "\U0001d400 b \U0001f620",
    "\N{NO-BREAK SPACE}a\r\N{EM SPACE} b ": "a b",
    "": "",
    None: None,
}


def test_clean_redactions(spark):
    assert (
        apply_column_function(spark, text.clean_redactions, CLEANING_CASES)
        == CLEANING_CASES
    )


def test_clean_redactions_is_idempotent(spark):
    cleaned_twice = apply_column_function(
        spark,
        lambda col: text.clean_redactions(text.clean_redactions(col)),
        CLEANING_CASES,
    )
    assert cleaned_twice == CLEANING_CASES


def test_clean_redactions_preserves_only_exact_placeholders(spark):
    expected = {
        "<ssn_tin>,<a/xx>.": "<ssn_tin> <a/xx>",
        "<SSN_TIN> <ssn_tin ssn_tin> <other_tag>": "<SSN TIN> <ssn tin ssn tin> <other tag>",
        "xx<ssn_tin>xx_ b": "<ssn_tin> b",
    }
    cleaned = apply_column_function(
        spark, lambda col: text.clean_redactions(col, ["ssn_tin", "a/xx"]), expected
    )
    assert cleaned == expected


@pytest.mark.parametrize("tags", [[], ["ssn_tin", "x_x"]])
def test_clean_redactions_uses_two_regex_passes_and_matches_stepwise_result(
    spark, tags
):
    # Generate synthetic fuzz inputs from random fragments.
    fragments = [*"xxXX/\\\n\t  _,.a7कि<>$\xa0\r\U0001d400\U0001f620"]
    fragments += ["<ssn_tin>", "<x_x>", "<ssn_"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 10))) for _ in range(20_000)
    ]
    texts += [
        None,
        "<ssn_/tin>",
        "<x/_x>",
        "/" * 50_000 + "xx",
        ", xxx" * 50_000,
        LONG_WHITESPACE_TEXT,
    ]
    df = make_df(spark, "text string", [(value,) for value in texts])

    cleaned_df = df.select("text", text.clean_redactions(df.text, tags))
    assert cleaned_df.columns[1].count("regexp_replace") == 2
    stepwise_result = apply_column_function(
        spark, lambda col: text.clean_redactions(col, [*tags, "un/used"]), texts
    )
    assert dict(cleaned_df.collect()) == stepwise_result


def test_normalize_ascii_preserves_whitespace_and_specified_placeholders(spark):
    expected = {
        "It's <ssn_tin>, <no>\tCafé\N{NO-BREAK SPACE}4!": "its <ssn_tin> no\tcaf\xa04"
    }
    assert (
        apply_column_function(
            spark, lambda col: text.normalize_ascii(col, ["ssn_tin"]), expected
        )
        == expected
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.piece_count, {"a b": 2, " a  b ": 5, "": 1, "क\tख ग": 2, None: None}),
        (text.is_blank, {"": True, "\xa0\n": True, " a": False, None: None}),
        (
            text.strip,
            {
                "\xa0 a  b\r\n": "a  b",
                " ": "",
                f"{LONG_WHITESPACE_TEXT} ": LONG_WHITESPACE_TEXT,
            },
        ),
        (
            text.is_mostly_devanagari,
            {"कख a": True, "कख ab": False, "12 é": False, None: None},
        ),
    ],
)
def test_text_helper_functions(spark, function, expected):
    assert apply_column_function(spark, function, expected) == expected


def test_iso_date_parses_only_valid_dates_in_strict_format(spark):
    invalid_inputs = [
        "2023-02-29",
        "2023-2-28",
        "2023-02-28\n",
        " 2023-02-28",
        "2023-02-28T1",
        "",
        None,
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_inputs)}
    assert apply_column_function(spark, parsing.iso_date, expected) == expected


def test_complaint_text_requires_string_field_in_single_valid_json_object(spark):
    valid_cases = {
        '{"complaint_text": "a\\n\\u0915\\ud83d\\ude20"}': "a\nक\U0001f620",
        ' {"other": {"complaint_text": 1}, "complaint_text": ""}\n': "",
        '{"complaint_text": "first", "complaint_text": "last"}': "last",
        '{"complaint_text": "12"}': "12",
    }
    invalid_inputs = [
        '{"complaint_text": 12}',
        '{"complaint_text": ["a"]}',
        '{"complaint_text": null}',
        '{"Complaint_Text": "a"}',
        '{"complaint_text": "a"',
        '{"complaint_text": "a", "other": ',
        '{"complaint_text": "a"} trailing',
        '{"complaint_text": "a"}]',
        '{"complaint_text": "a"}, {"complaint_text": "b"}',
        '[{"complaint_text": "a"}]',
        '{"complaint_text": "raw\nline feed"}',
        "{'complaint_text': 'a'}",
        "null",
        "",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert apply_column_function(spark, parsing.complaint_text, expected) == expected
