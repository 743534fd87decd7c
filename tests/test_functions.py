"""Tests for column functions against hand-computed values. Malformed inputs are synthetic."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import parse_datetime, configured
from tillhouse.functions import documents, flags, numbers, text, times, urls


@pytest.fixture
def check(spark):
    """Return a helper asserting that a string column function maps each ``cases`` key to its value."""

    def assert_cases(column_fn, cases: dict) -> None:
        input_df = spark.range(1).select(F.explode(F.lit(list(cases))).alias("value"))
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases
        )

    return assert_cases


def test_local_time_follows_daylight_saving(check):
    check(
        lambda utc: times.to_local(utc.cast("timestamp_ntz"), "America/Los_Angeles"),
        {
            "2024-03-10 09:30": parse_datetime("2024-03-10 01:30"),
            "2024-03-10 10:30": parse_datetime("2024-03-10 03:30"),
            "2024-11-03 08:30": parse_datetime("2024-11-03 01:30"),
            "2024-11-03 09:30": parse_datetime("2024-11-03 01:30"),
        },
    )


@pytest.mark.parametrize(
    ("start", "end", "weeks_days_hours_minutes"),
    [
        ("2025-06-29 23:59:59", "2025-06-30 00:00:01", (1, 1, 1, 1)),
        ("2025-06-23 00:00:00", "2025-06-29 23:59:59", (0, 6, 167, 10079)),
        ("2025-06-30 00:00:01", "2025-06-29 23:59:59", (-1, -1, -1, -1)),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:30", (0, 1, 1, 1)),
    ],
)
def test_timestamp_differences_count_boundaries_crossed(
    spark, start, end, weeks_days_hours_minutes
):
    diff_fns = (
        times.weeks_crossed,
        times.days_crossed,
        times.hours_crossed,
        times.minutes_crossed,
    )
    bounds = times.timestamp(parse_datetime(start)), times.timestamp(
        parse_datetime(end)
    )
    differences_df = spark.range(1).select(*[diff_fn(*bounds) for diff_fn in diff_fns])
    assert differences_df.first() == weeks_days_hours_minutes


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_epoch_and_iso_formats_parse_to_same_timestamp(spark, check, session_zone):
    raw_values = (
        "1710037800",
        "1710037800000",
        "1710037800000000",
        "1710037800000000999",
        "2024-03-10T02:30:00",
        "2024-03-10 02:30Z",
        "2024-03-09T21:30:00-05:00",
        "2024-03-10T08:00:00.000+0530",
    )
    with configured(spark, {"spark.sql.session.timeZone": session_zone}):
        check(
            times.parse_epoch_or_instant,
            dict.fromkeys(raw_values, parse_datetime("2024-03-10 02:30")),
        )


def test_epoch_unit_is_inferred_from_magnitude(check):
    check(
        times.parse_epoch_or_instant,
        {
            "-1": parse_datetime("1969-12-31 23:59:59"),
            "31535999999": parse_datetime("2969-05-02 23:59:59"),
            "31536000000": parse_datetime("1971-01-01"),
            "31536000000000": parse_datetime("1971-01-01"),
            "31536000000000000": parse_datetime("1971-01-01"),
        },
    )


def test_invalid_dates_and_timestamps_parse_to_null(check):
    invalid_values = (
        "",
        "never",
        "now",
        "1.5",
        "2025-02-30T00:00:00",
        "2025-1-1",
        "10:30",
        "9" * 24,
        "9" * 50,
    )
    check(times.parse_epoch_or_instant, dict.fromkeys(invalid_values))
    check(
        times.from_epoch_millis,
        {"1500": parse_datetime("1970-01-01 00:00:01.5"), "9" * 18: None, "": None},
    )
    check(
        times.parse_date,
        {"2024-02-29": date(2024, 2, 29), "2025-02-29": None, "2024": None},
    )


def test_parse_wall_clock_ignores_utc_offset(check):
    check(
        times.parse_wall_clock,
        {"2025-01-02T03:04:05+09:00": parse_datetime("2025-01-02 03:04:05")},
    )


def test_parses_numeric_strings(check):
    check(
        numbers.parse_number,
        {"1e3": 1000.0, "-.5": -0.5, "": None, "NaN": None, "1d": None},
    )
    check(
        numbers.parse_rounded, {"29.99": 30, "14.5": 15, "-2.5": -3, "on request": None}
    )
    check(
        lambda price: numbers.parse_rounded(price, 2),
        {"0.004": 0, "0.005": Decimal("0.01")},
    )


def test_assign_tier_handles_inclusive_and_exclusive_bounds(check):
    bounds = [(10, "small"), (100, "large")]
    check(
        lambda size: numbers.assign_tier(size.cast("int"), bounds, inclusive=True),
        {"-1": "small", "10": "small", "11": "large", "101": None, None: None},
    )
    check(
        lambda size: numbers.assign_tier(size.cast("int"), bounds, inclusive=False),
        {"10": "large"},
    )


def test_contains_any_is_literal_and_never_null(check):
    check(
        lambda app: flags.contains_any(app, ["a_b", "Slack"], ignore_case=True),
        {"SLACKbot": True, "axb": False, None: False},
    )


def test_multiset_difference_removes_only_one_occurrence(check):
    def remove_helper_apps(apps):
        sorted_apps = F.sort_array(F.split(apps, ","))
        return F.array_join(
            text.multiset_difference(sorted_apps, ["filter", "loop"]), ","
        )

    check(
        remove_helper_apps,
        {"sms,filter,sms,filter": "filter,sms,sms", "loop": "", None: None},
    )


def test_parses_and_counts_csv_fields(check):
    check(
        lambda line: text.parse_csv_fields(line, ["a", "b"]),
        {
            '"x,y","say ""hi""",z': ("x,y", 'say "hi"'),
            ' x,""': (" x", None),
            '"x,y': ("x,y", None),
        },
    )
    check(
        lambda line: text.has_csv_fields(line, 3),
        {
            ",,": True,
            "a,b": False,
            'a,"b,c"': False,
            'a,"b,c': False,
            'a,"b"",c",d': True,
        },
    )


def test_decodes_url_values_and_detects_malformed_encoding(check):
    check(
        urls.decode_value,
        {
            "a%2Bb+c%20d": "a b c d",
            "%2520": "%20",
            "caf%C3%A9": "café",
            "": "",
            "undefined": None,
        },
    )
    malformed = dict.fromkeys(
        ["%zz", "100%", "%-1", "%FF", "%C3", "%ED%A0%80", "%EF%BF%BD%FF"], True
    )
    check(
        urls.is_malformed,
        malformed | {"%EF%BF%BD": False, "é": False, "undefined": False},
    )


def test_strict_decoding_fails_on_a_malformed_value(check):
    with pytest.raises(Exception, match="malformed URL value: %zz"):
        check(lambda value: urls.decode_value(value, strict=True), {"%zz": None})


def test_extracts_json_field_by_path(check):
    present = {
        '{"a":{"b":[{"c":7}]}}': "7",
        '{"x":[{}],"a":{"b":[{"c":"7"},{"c":8}]}}': "7",
    }
    absent = [
        '{"a":{"b":[{"c":null}]}}',
        '{"A":{"b":[{"c":7}]}}',
        '{"a":{"b":[]}}',
        '{"a":"b"}',
        "",
    ]
    invalid = [
        '{"a":{"b":[{"c":7}]}',
        '{"a":{"b":[{"c":7}]},"x":"cut',
        '{"a":{"b":[{"c":7}]}} and more',
        '{"a":{"b":[{"c":7}]}}}',
        '{"a":{"b":[{"c":7}],"x":tru},"y":1}',
        "{'a':{'b':[{'c':7}]}}",
    ]
    check(
        lambda doc: documents.field(doc, "a.b[0].c"),
        present | dict.fromkeys(absent + invalid),
    )


def test_json_field_extraction_matches_strict_parser(check):
    # Synthetic inputs: at every position, truncate the document, or delete or insert a character.
    valid_json = (
        '{"n":[1,{"m":null}],"a":{"t":true,"b":[{"c":"é"},false]},"z":{"y":"}"}}'
    )
    mutations = [valid_json[:pos] for pos in range(len(valid_json))]
    mutations += [
        valid_json[:pos] + valid_json[pos + 1 :] for pos in range(len(valid_json))
    ]
    mutations += [
        valid_json[:pos] + char + valid_json[pos:]
        for pos in range(len(valid_json) + 1)
        for char in '}]",x\\ \n'
    ]

    def extract_strict(doc: str) -> str | None:
        try:
            return json.loads(doc)["a"]["b"][0]["c"]
        except (ValueError, LookupError):
            return None

    check(
        lambda doc: documents.field(doc, "a.b[0].c"),
        {doc: extract_strict(doc) for doc in mutations},
    )


def test_type_mismatch_in_one_field_does_not_affect_others(check):
    check(
        lambda doc: documents.parse_json_paths(doc, ["plan.id", "name"])["name"],
        {'{"plan":"none","name":"x"}': "x", '{"plan":[1,{"id":2}],"name":"x"}': "x"},
    )


def test_json_prefilter_handles_unicode_escapes(check):
    check(
        lambda doc: documents.may_contain(doc, "input"),
        {'{"t":"input"}': True, r'{"t":"\u0069nput"}': True, '{"t":"inputs"}': False},
    )


def test_quoting_numbers_preserves_strings(check):
    check(
        documents.with_numbers_quoted,
        {
            r'{"a":1.50,"b":"x\":2.0"}': r'{"a":"1.50","b":"x\":2.0"}',
            '{"a":-1e3,"b":[true,7]}': '{"a":"-1e3","b":[true,"7"]}',
            '{"a":15}': None,
        },
    )


def test_regexes_handle_very_long_strings(check):
    quotes = r"\"" * 100_000
    members = '"k":"v",' * 100_000
    json_template = f'{{{members}"long":"{quotes}","n":%s}}'
    check(
        documents.with_numbers_quoted,
        {json_template % "1.50": json_template % '"1.50"'},
    )
    check(
        lambda line: text.has_csv_fields(line, 2), {'"' + 'x""' * 100_000 + '",': True}
    )
