"""Tests for column expressions on fixed and generated inputs. Malformed strings are synthetic."""

import csv
import io
import json
import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, md5, transform

from feedhouse.functions import dates, keys, numbers, text, vectors
from feedhouse.functions.csv_text import csv_cells, split_csv_records
from feedhouse.functions.json_text import is_json_object
from tests import support
from tests.support import make_df

JANUARY_5 = datetime(2026, 1, 5)


def evaluate(spark, column_fn, data_type, values):
    df = make_df(spark, f"position int, value {data_type}", enumerate(values))
    results = df.select("position", column_fn(col("value"))).collect()
    return [result for _, result in sorted(results, key=lambda row: row[0])]


def assert_cases(spark, column_fn, data_type, cases):
    assert (
        dict(zip(cases, evaluate(spark, column_fn, data_type, cases), strict=True))
        == cases
    )


def test_counters_are_floored_and_null_when_out_of_range(spark):
    valid = {2.9: 2, -1.5: -2, 100 * 0.29: 28, -(2.0**63): -(2**63)}
    invalid = dict.fromkeys([math.nan, math.inf, -math.inf, 2.0**63, 1e300, None])
    assert_cases(spark, numbers.counter, "double", valid | invalid)


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"7": 7.0, " 7 ": 7.0, "1e3": 1000.0, "-.5": -0.5, "+3.": 3.0}
    invalid = [
        "",
        "-",
        "N/A",
        "NaN",
        "Infinity",
        "1,204",
        "1e999",
        "7d",
        "0x1p3",
        "7\n",
        None,
    ]
    assert_cases(spark, numbers.parse_number, "string", valid | dict.fromkeys(invalid))


def test_engagement_rate_is_zero_without_impressions(spark):
    cases = {100.0: 0.05, 0.0: 0.0, None: None}
    assert_cases(
        spark,
        lambda impressions: numbers.engagement_rate(lit(5), impressions),
        "double",
        cases,
    )


def test_parses_export_dates(spark):
    invalid = ["Mon, Feb 30, 2026", "Jan 5, 2026", "Mon, Jan 5, 26", "Total", "", None]
    valid = dict.fromkeys(["Mon, Jan 5, 2026", "Fri, Jan 05, 2026"], JANUARY_5)
    assert_cases(spark, dates.parse_x_date, "string", valid | dict.fromkeys(invalid))
    invalid = ["13/01/2026", "02/30/2026", "2026-01-05", "1/5/0000", "1/5/2026 "]
    valid = dict.fromkeys(["1/5/2026", "01/05/2026"], JANUARY_5)
    assert_cases(
        spark, dates.parse_linkedin_date, "string", valid | dict.fromkeys(invalid)
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_timestamps_and_keys_ignore_session_time_zone(spark, zone):
    with support.settings(spark, {"spark.sql.session.timeZone": zone}):
        cases = {
            "2026-03-07T20:30:00-0600": datetime(2026, 3, 8, 2, 30),
            "2026-01-05T00:00:00Z": JANUARY_5,
            "2026-01-05T00:00:00": JANUARY_5,
            **dict.fromkeys(["2026-02-30T00:00:00+0000", "2026", "now", None]),
        }
        assert_cases(spark, dates.parse_iso_time, "string", cases)
        dst_gap_expr = "TIMESTAMP_NTZ '2026-03-08 02:30:00.5' AS metric_date"
        df = spark.sql(f"SELECT 1 AS account_id, {dst_gap_expr}")
        assert df.select(
            keys.metric_key() == md5(lit("1|2026-03-08 02:30:00"))
        ).first()[0]


def test_row_keys_match_expected_hashes(spark):
    schema = "account_id long, metric_date timestamp_ntz, post_text string, term string"
    df = make_df(spark, schema, [(1, JANUARY_5, "hello", None)])
    assert tuple(df.select(keys.metric_key(), keys.post_key()).first()) == (
        "b25fac62387521a7df335d81ac69944e",
        "2706199766796928d371bcad88cc6aa3",
    )
    assert df.select(keys.term_key() == md5(lit("1|None"))).first()[0]


def test_text_cleaning_and_blank_detection(spark):
    cases = {
        "Hola @josé #Robótica 2026 https://example.com/a": "hola  robótica      ",
        "xhttp://a\N{NO-BREAK SPACE}b http": "x\N{NO-BREAK SPACE}b http",
        "a#b # @#c #@d": "ab    c  ",
        "cafe\N{COMBINING ACUTE ACCENT} ÑU\tÇa": "cafe  ñu\t a",
        None: None,
    }
    assert_cases(spark, text.clean_text, "string", cases)
    blank_cases = dict.fromkeys([None, "", " \t\n\N{NO-BREAK SPACE}"], False)
    assert_cases(spark, text.has_content, "string", blank_cases | {"!": True})


def test_bigrams_skip_over_stop_words_and_single_letters(spark):
    cases = {
        "Robot and a data!": ["robot", "data", "robot data"],
        "go go go": ["go", "go", "go", "go go", "go go"],
        "alone": ["alone"],
        "and": [],
    }
    assert_cases(
        spark,
        lambda post: text.unigrams_and_bigrams(text.words(post, ["and"])),
        "string",
        cases,
    )


def test_tokens_are_redacted(spark):
    # These are dummy tokens.
    cases = {
        "a?access_token=abc&b=1 access_token=": "a?access_token=REDACTED&b=1 access_token=REDACTED",
        '{"m": "access_token=abc"}': '{"m": "access_token=REDACTED"}',
    }
    assert_cases(spark, text.redact_tokens, "string", cases)


def split_csv(column):
    return transform(split_csv_records(column), csv_cells)


def test_csv_edge_cases(spark):
    long_cell = 'say "" hi,\n' * 50_000
    cases = {
        "\N{ZERO WIDTH NO-BREAK SPACE}a,b\r\n\r\n\n1,\r\n": [["a", "b"], ["1", ""]],
        '"x\r\ny","""",c\\\n,\n \n""': [["x\r\ny", '"', "c\\"], ["", ""], [" "], [""]],
        '5" wide,b\nc,d': [['5" wide', "b"], ["c", "d"]],
        f'"{long_cell}",z': [[long_cell.replace('""', '"'), "z"]],
        "": [],
    }
    assert_cases(spark, split_csv, "string", cases)


CELLS = st.text('ab ,"\\\r\né🌲', max_size=6)
TABLES = st.lists(st.lists(CELLS, min_size=1, max_size=4), max_size=4)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(tables=st.lists(TABLES, min_size=25, max_size=25))
def test_csv_round_trip(spark, tables):
    def to_csv(table):
        buffer = io.StringIO()
        csv.writer(buffer).writerows(table)
        return buffer.getvalue()

    assert evaluate(spark, split_csv, "string", map(to_csv, tables)) == tables


def test_is_json_object_matches_strict_parser(spark):
    def is_strict_json_object(candidate):
        try:
            return isinstance(json.loads(candidate, parse_constant=int), dict)
        except ValueError:
            return False

    valid_json = ' {"a": [1, {"b": "}\\""}], "a": null}\n'
    candidates = [valid_json[:end] for end in range(len(valid_json) + 1)]
    candidates += [
        valid_json[:i] + char + valid_json[i:]
        for i in range(len(valid_json))
        for char in ',]}"x'
    ]
    candidates += [
        "{}{}",
        "{},{}",
        "{},0",
        "{}] ",
        "[{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": "\t"}',
    ]
    assert_cases(
        spark,
        is_json_object,
        "string",
        {None: False} | {item: is_strict_json_object(item) for item in candidates},
    )


def test_vector_validation_and_normalization(spark):
    values = [
        [3.0, 4.0],
        [0.0, 0.0],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        None,
    ]
    is_valid = evaluate(
        spark, lambda vector: vectors.is_valid_vector(vector, 2), "array<float>", values
    )
    assert is_valid == [True, True, False, False, False, False, False]
    assert evaluate(spark, vectors.unit, "array<float>", values[:2]) == [
        [0.6, 0.8],
        [0.0, 0.0],
    ]
