from __future__ import annotations

import datetime as dt
import math
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayline.functions import csv_text, dates, draws, numeric, rules, text
from tests.support import assert_same_rows, day


@pytest.fixture
def assert_maps(table):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def check(column_fn, data_type, cases):
        pairs = list(cases.items() if isinstance(cases, dict) else cases)
        df = table(f"x {data_type}", *(value for value, _ in pairs))
        assert_same_rows(df.select("x", column_fn(F.col("x"))), pairs)

    return check


def test_finite_or_zero_replaces_non_finite_and_null_values(assert_maps):
    cases = {1.5: 1.5, -2.0: -2.0, math.inf: 0, -math.inf: 0, math.nan: 0, None: 0}
    assert_maps(numeric.finite_or_zero, "double", cases)


def test_nan_to_null_replaces_nan_and_preserves_infinity(assert_maps):
    assert_maps(
        numeric.nan_to_null, "double", {math.nan: None, math.inf: math.inf, None: None}
    )


def test_round_to_matches_numpy_on_ties(table):
    values = np.arange(5, 100_000, 10) / 1000
    rounded = (
        table("x double", *values).select(numeric.round_to(F.col("x"), 2)).collect()
    )
    assert [row[0] for row in rounded] == list(values.round(2))


def test_round_to_does_not_return_negative_zero(table):
    rounded = (
        table("x double", -1e-17).select(numeric.round_to(F.col("x"), 9)).first()[0]
    )
    assert math.copysign(1, rounded) == 1


def test_meets_threshold_tolerates_floating_point_error(assert_maps):
    assert_maps(
        lambda x: numeric.meets_threshold(x, 0.1 + 0.2),
        "double",
        {0.3: True, 0.29999: False},
    )


def test_lookup_falls_back_for_unknown_and_null_keys(assert_maps):
    assert_maps(
        lambda x: rules.lookup(x, {"a": 1}, 9), "string", {"a": 1, "A": 9, None: 9}
    )


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    whitespace = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    } - separators
    assert set(text.WHITE_SPACE) == whitespace


def test_strip_preserves_internal_whitespace(assert_maps):
    padded = f"{text.WHITE_SPACE}a \n b{text.WHITE_SPACE}"
    assert_maps(text.strip, "string", {padded: "a \n b", "\t": "", None: None})


def test_is_blank_detects_whitespace_empty_and_null(assert_maps):
    cases = dict.fromkeys([text.WHITE_SPACE, "", None], True)
    cases |= dict.fromkeys([" a ", "\N{ZERO WIDTH SPACE}"], False)
    assert_maps(text.is_blank, "string", cases)


def test_words_lowercases_and_splits_on_non_letters(assert_maps):
    cases = {"It's DÉÇU, x2y": ["it", "s", "déçu", "x", "y"], "12": [], None: []}
    assert_maps(text.words, "string", cases)


def test_parse_day_accepts_supported_formats(assert_maps):
    valid = [
        "2024-02-29",
        "2024/02/29",
        "02/29/2024",
        "2024-02-29 23:59:59",
        "2024-02-29T00:00:00",
    ]
    assert_maps(dates.parse_day, "string", dict.fromkeys(valid, day("2024-02-29")))


def test_parse_day_returns_null_for_invalid_input(assert_maps):
    out_of_range = ["2025-02-29", "13/01/2025", "0000-01-01"]
    out_of_range += ["2025-01-01 24:00:00", "2025-01-01T10:61:00"]
    malformed = [
        "2025-1-1",
        "2025",
        " 2025-01-01",
        "2025-01-01\n",
        "2025/01/01 10:00:00",
        "",
        None,
    ]
    assert_maps(dates.parse_day, "string", dict.fromkeys(out_of_range + malformed))


def test_parse_any_day_accepts_informal_and_spreadsheet_formats(assert_maps):
    valid = [
        "1/5/2025",
        "01/05/2025 9:07",
        "1/5/2025 9:07:03 PM",
        "2025-1-5",
        " 2025/1/05 23:59 ",
    ]
    valid += ["January 5, 2025", "JAN 05 2025", "5-Jan-2025", "5 january 2025, 0:00"]
    valid += ["2025-01-05T23:59:59.5-08:00"]
    invalid = [
        "2/30/2025",
        "13/1/2025",
        "31-Apr-2025",
        "Janu 5, 2025",
        "1/5/25",
        "1/5/2025 24:00",
    ]
    invalid += ["2025-1", "2025", "1/5/2025\n", "", None]
    cases = dict.fromkeys(valid, day("2025-01-05")) | dict.fromkeys(invalid)
    assert_maps(
        dates.parse_any_day, "string", cases | {"29-feb-2024": day("2024-02-29")}
    )


def test_parse_iso_time_maps_equivalent_formats_to_same_timestamp(assert_maps):
    valid = ["1970-01-02T00:00:07Z", "1970-01-02 00:00:07", "1970-01-02T05:30:07+05:30"]
    valid += ["1970-01-01T16:00:07.000000000-08:00", "1970-01-02T00:00:07.0"]
    invalid = [
        "1970-02-30T00:00:07Z",
        "1970-01-02T24:00:00Z",
        "1970-01-02T00:00:07+99:00",
    ]
    invalid += ["1970-01-02", "Fri Jan 02 00:00:07 +0000 1970", "", None]
    cases = dict.fromkeys(valid, 86_407_000) | {"1970-01-01 00:00:00.25": 250}
    assert_maps(
        lambda x: F.unix_millis(dates.parse_iso_time(x)),
        "string",
        cases | dict.fromkeys(invalid),
    )


def test_parse_log_time_converts_to_utc(assert_maps):
    def to_epoch_seconds(*parts):
        return dt.datetime(*parts, tzinfo=dt.timezone.utc).timestamp()

    cases = {
        "Tue Mar 04 22:10:47 +0000 2025": to_epoch_seconds(2025, 3, 4, 22, 10, 47),
        "Sun Mar 04 22:10:47 -0800 2025": to_epoch_seconds(2025, 3, 5, 6, 10, 47),
        "Xyz Mar 04 22:10:47 +0000 2025": None,
        "Tue Mar 04 22:10:47 +9900 2025": None,
        "Tue Mar 4 22:10:47 +0000 2025": None,
        "Tue Mar 04 22:10:47 +0000 2025 ": None,
        "Sun Feb 30 10:15:00 +0000 2025": None,
        "": None,
    }
    assert_maps(lambda x: F.unix_seconds(dates.parse_log_time(x)), "string", cases)


def test_to_utc_date_rolls_over_at_utc_midnight(assert_maps):
    cases = {-1: day("1969-12-31"), 0: day("1970-01-01"), 86_399: day("1970-01-01")}
    assert_maps(lambda x: dates.to_utc_date(F.timestamp_seconds(x)), "bigint", cases)


def test_parse_number_accepts_only_decimal_and_scientific_notation(assert_maps):
    valid = {"12": 12, "-1.5": -1.5, "+.5": 0.5, "3.": 3, "1E3": 1000, "2e-1": 0.2}
    invalid = ["12,50", "free", " 1", "1d", "0x1p3", "Infinity", "NaN", ".", "", None]
    assert_maps(csv_text.parse_number, "string", {**valid, **dict.fromkeys(invalid)})


def test_large_field_with_escaped_quotes_parses_as_single_record(table):
    content = 'h\n"' + 'a""\n' * 200_000 + '"\n'
    record = csv_text.split_records(F.col("x"))[1]
    length = F.length(csv_text.split_fields(record)[0])
    assert table("x string", content).select(length).first()[0] == 600_000


def test_draws_are_uniform_and_independent(spark):
    first, second = (draws.uniform_draw(42, salt, "id") for salt in ("one", "other"))
    samples_df = spark.range(50_000).select(
        first.alias("first"),
        second.alias("second"),
        draws.draw_to_int(first, 1, 4).alias("whole"),
        draws.draw_to_poisson(first).alias("poisson"),
    )
    samples = samples_df.toPandas()
    assert 0 <= samples["first"].min() and samples["first"].max() < 1
    assert abs(samples["first"].corr(samples["second"])) < 0.02
    proportions = samples["whole"].value_counts(normalize=True).to_dict()
    assert proportions == pytest.approx(dict.fromkeys([1, 2, 3, 4], 0.25), abs=0.01)
    assert (samples["poisson"].mean(), samples["poisson"].var()) == pytest.approx(
        (1, 1), abs=0.03
    )
