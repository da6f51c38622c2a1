"""Unit tests for column expressions, using hand-computed cases. Malformed values are synthetic."""

import datetime
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer
from pyspark.sql.functions import lit

from platewise.functions import itemsets, reviews, text, values
from platewise.plans.text_sql import STOP_WORDS
from tests.support import utc_datetime


@pytest.fixture(scope="module")
def evaluate(table):
    """Return a helper that evaluates an expression on column ``x`` for each input, preserving order."""

    def evaluate_expression(expression, inputs, data_type="string"):
        df = table([(value,) for value in inputs], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_parse_finite_double_accepts_decimal_formats(evaluate):
    inputs = ["4", "0", "4.0", " 4", "4 ", "+4", "4.", ".5", "-1", "4e0", "10"]
    assert evaluate(values.parse_finite_double("x"), inputs) == [
        4,
        0,
        4,
        4,
        4,
        4,
        4,
        0.5,
        -1,
        4,
        10,
    ]


def test_parse_finite_double_returns_null_for_invalid_input(evaluate):
    inputs = [
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "4d",
        "4f",
        "0x1p2",
        "4 4",
        ":",
        "٤",
        "five",
        "",
        " ",
        None,
    ]
    assert evaluate(values.parse_finite_double("x"), inputs) == [None] * len(inputs)


def test_parse_finite_double_accepts_double_column(evaluate):
    assert evaluate(
        values.parse_finite_double("x"), [3.5, float("nan"), 1e-9], "double"
    ) == [3.5, None, 1e-9]


def test_parse_int_accepts_only_32_bit_integers(evaluate):
    inputs = [" 7 ", "+1", "-2147483648", "2147483648", "1.0", "1e2", "NaN", None]
    assert evaluate(values.parse_int("x"), inputs) == [
        7,
        1,
        -(2**31),
        None,
        None,
        None,
        None,
        None,
    ]


def test_parse_iso_date_requires_strict_format_and_valid_date(evaluate):
    inputs = [
        "2016-02-29",
        "2013-02-30",
        "2016-2-3",
        " 2016-02-03",
        "2016-02-03\n",
        "0000-01-01",
        None,
    ]
    assert (
        evaluate(values.parse_iso_date("x"), inputs)
        == [datetime.date(2016, 2, 29)] + [None] * 6
    )


def test_is_missing_matches_only_null_and_nan(evaluate):
    inputs = [None, "NaN", " nAn ", "", " ", "nano", "nan\n"]
    assert evaluate(values.is_missing("x"), inputs) == [True] * 3 + [False] * 4


def test_utc_date_ignores_session_time_zone(evaluate):
    timestamps = [
        utc_datetime(2016, 12, 31, 23, 59),
        utc_datetime(1969, 12, 31, 23, 59, 59, 500),
    ]
    assert evaluate(values.utc_date("x"), timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_sentiment_label_treats_three_stars_as_negative_unless_neutral(evaluate):
    stars = [1.0, 3.0, 3.5, 4.0, 9.0, None]
    assert evaluate(reviews.sentiment_label("x"), stars, "double") == [
        0,
        0,
        0,
        1,
        1,
        None,
    ]
    assert evaluate(reviews.sentiment_label("x", neutral=3), stars, "double") == [
        0,
        None,
        0,
        1,
        1,
        None,
    ]


def test_text_cleaning_removes_or_replaces_line_breaks(evaluate):
    inputs = ["Don't go!\r\nBad É", string.punctuation + string.digits, None]
    assert evaluate(text.strip_punctuation("x"), inputs) == ["Dont goBad É", "", None]
    assert evaluate(text.normalize_text("x", breaks=" "), inputs) == [
        "dont go  bad é",
        "",
        None,
    ]


def test_tokenize_splits_on_ascii_whitespace_only(evaluate):
    inputs = [" a  b ", "a\tb\x0bc\x0cd e", "a\xa0b", "", None]
    assert evaluate(text.tokenize("x"), inputs) == [
        ["a", "b"],
        list("abcde"),
        ["a\xa0b"],
        [],
        [],
    ]


def test_tokenize_remove_stop_words_and_ngrams_match_mllib(table):
    df = table(
        [("it is not  good dont go good",), ("a b",), ("i'll say it isn't",)],
        "text string",
    )
    stages = [
        Tokenizer(inputCol="text", outputCol="tokens"),
        StopWordsRemover(inputCol="tokens", outputCol="terms"),
        NGram(n=3, inputCol="tokens", outputCol="trigrams"),
    ]
    for stage in stages:
        df = stage.transform(df)
    actual_df = df.select(
        text.tokenize("text", keep_empty=True),
        text.remove_stop_words("tokens"),
        text.ngrams("tokens"),
    )
    assert actual_df.collect() == df.drop("text").collect()


@pytest.mark.parametrize(
    ("stop_words", "kept"), [([], ["it's", "a\\", "the"]), (["it's", "a\\"], ["the"])]
)
def test_custom_stop_words_support_special_characters(evaluate, stop_words, kept):
    assert evaluate(
        text.remove_stop_words("x", stop_words),
        [["it's", "a\\", "the"]],
        "array<string>",
    ) == [kept]


@pytest.mark.usefixtures("spark")
def test_sql_stop_words_match_spark_defaults():
    assert STOP_WORDS == [word for word in text.english_stop_words() if "'" not in word]


def test_fuse_phrases_handles_overlapping_and_substring_matches(evaluate):
    phrases = values.array_literal(["a b c", "b c d", "c d e", "the red fox"], "string")
    inputs = ["a b c d e", "bathe red fox", "a  b c", None]
    assert evaluate(text.fuse_phrases("x", phrases), inputs) == [
        "a_b_c_d_e",
        "bathe_red_fox",
        "a  b c",
        None,
    ]


def test_normalize_item_name_keeps_only_ascii_alphanumerics(evaluate):
    assert evaluate(
        itemsets.normalize_item_name("x"), ["Zoë's Café #2", "竹云", None]
    ) == ["ZosCaf2", "", None]


def test_parse_basket_handles_all_line_formats(evaluate):
    assert (
        evaluate(itemsets.parse_basket("x"), ['"A, B"', '"[A, B]"', "A, , B ,"])
        == [["A", "B"]] * 3
    )
    assert evaluate(itemsets.parse_basket("x"), ["", '""', "[]", "  "]) == [[]] * 4
    assert evaluate(itemsets.parse_basket("x", trim=False), ['"A, B"']) == [["A", " B"]]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.lists(st.text(string.ascii_letters + "0é", min_size=1)), min_size=1),
    st.booleans(),
)
def test_format_and_parse_basket_round_trip(evaluate, baskets, brackets):
    assert (
        evaluate(
            itemsets.parse_basket(itemsets.format_basket("x", brackets)),
            baskets,
            "array<string>",
        )
        == baskets
    )


def test_set_operations(evaluate):
    def evaluate_on_itemsets(expression):
        return evaluate(expression, [["a", "c"], ["a", "b"], ["b"]], "array<string>")

    itemset_ab = values.array_literal("ab", "string")
    assert evaluate_on_itemsets(itemsets.add_item("x", lit("b"))) == [
        ["a", "b", "c"],
        ["a", "b"],
        ["b"],
    ]
    assert evaluate_on_itemsets(itemsets.itemset_difference(itemset_ab, "x")) == [
        ["b"],
        [],
        ["a"],
    ]
    assert evaluate_on_itemsets(itemsets.is_subset("x", itemset_ab)) == [
        False,
        True,
        True,
    ]
    assert evaluate_on_itemsets(itemsets.is_subset("x", itemset_ab, proper=True)) == [
        False,
        False,
        True,
    ]


def test_confidence_is_null_for_zero_antecedent_count(evaluate):
    assert evaluate(itemsets.confidence_pct(lit(3), "x"), [4, 0], "bigint") == [
        75.0,
        None,
    ]
