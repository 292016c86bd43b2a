"""Tests for decoding delimited lines and JSON objects. The malformed messages and passwords are synthetic."""

from __future__ import annotations

import json
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from clicktide import schemas
from clicktide.operators.decode import (
    Field,
    decode_clicks,
    decode_delimited,
    decode_students,
    decode_views,
)
from clicktide.operators.quality import field_profile, first_failures
from clicktide.session import settings as session_settings
from tests.support import as_messages, row_multiset, create_df

CLICK_CASES = {
    "411,1,100": (411, "1", 100),
    "411,1,100,x,y": (411, "1", 100),
    "411,,100": (411, "", 100),
    '+007, "a" ,-0': (7, ' "a" ', 0),
    f"-2147483648,é,{2**63 - 1}": (-(2**31), "é", 2**63 - 1),
    "0" * 5_000 + "1,a,1": (1, "a", 1),
    None: "empty",
    "": "empty",
    "411,1": "too_few_fields",
    "411\t1\t100": "too_few_fields",
    ",,": "bad_id",
    " 411,1,x": "bad_id",
    "2147483648,1,100": "bad_id",
    "٤,1,100": "bad_id",
    "-,1,100": "bad_id",
    "411,1,": "bad_time",
    "411,1, 100": "bad_time",
    "411,1,100\n": "bad_time",
    '411,"a,b",100': "bad_time",
    "411,1,1.5": "bad_time",
    "411,1,1.0": "bad_time",
    "411,1,1e3": "bad_time",
    f"411,1,{2**63}": "bad_time",
}

STUDENT_CASES = {
    '{"id":1,"name":"a","password":"p","age":18}': (1, "a", "p", 18),
    '{"id":-1,"name":"","password":"","age":0}': (-1, "", "", 0),
    '{"id":1,"name":"{$1}","password":"[\u2028","age":18}': (1, "{$1}", "[\u2028", 18),
    '{"id":2}': (2, None, None, 0),
    '{"id":"3","name":7,"age":"20"}': (3, "7", None, 20),
    "{id:4,name:'d'}": (4, "d", None, 0),
    '{"id":5,"age":18.0,"x":1}': (5, None, None, 18),
    '{"id":7,"age":null}': (7, None, None, 0),
    '{"ID":8}': (0, None, None, 0),
    ' \n{"id":-2147483648,"age":1.2e2}\t': (-(2**31), None, None, 120),
    '{"age":"x","age":3,"name":"a","name":null}': (0, None, None, 3),
    '{"name":1.50,"password":-0}': (0, "1.50", "-0", 0),
    '{"name" : 1E+400,"password":true}': (0, "1E+400", "true", 0),
    '{"name":"a\\":1.50","password":2.50}': (0, 'a":1.50', "2.50", 0),
    '{"name":"{\\"a\\":1}","password":"[]"}': (0, '{"a":1}', "[]", 0),
    '{"n\\u0061me":" \\ud83c\\udf31\\n"}': (0, " \U0001f331\n", None, 0),
    '{"tutor":{"id":9,"id":8.5},"id":1}': (1, None, None, 0),
    '{"name":"' + "\\n:" * 50_000 + '","password":1.0}': (0, "\n:" * 50_000, "1.0", 0),
    None: "empty",
    "": "empty",
    " ": "not_one_object",
    "null": "not_one_object",
    "7": "not_one_object",
    '{"id":': "not_one_object",
    '{"id":1,}': "not_one_object",
    '{"id":007,"name":"a","password":"p","age":18}': "not_one_object",
    '{"id":1,"name":"a\tb","password":"p","age":18}': "not_one_object",
    '{"id":1,"name":"a","password":"p","age":18}}': "not_one_object",
    '1"a"p"18': "not_one_object",
    '{"name":NaN}': "not_one_object",
    '{"name":1.}': "not_one_object",
    '{"name":"\\u12"}': "not_one_object",
    '[{"id":1}]': "not_one_object",
    '{"id":1}{"id":2}': "not_one_object",
    '{"id":1},{"id":2}': "not_one_object",
    '{"id":1},{"":"0"}] x': "not_one_object",
    '{"id":2147483648}': "bad_id",
    '{"id":[1]}': "bad_id",
    '{"name":{"a":1}}': "bad_name",
    '{"name":"{","password":[]}': "bad_password",
    '{"age":18.5}': "bad_age",
    '{"id":1,"name":"a","password":"p","age":2147483648}': "bad_age",
    '{"age":18.000000000000000000001}': "bad_age",
    '{"age":1e-400}': "bad_age",
    '{"age":true}': "bad_age",
    '{"age":""}': "bad_age",
    '{"age":" 20"}': "bad_age",
}


def decode(spark, decoder, values, **options):
    """Return each value's decoded fields or error code in input order, asserting that invalid rows have all-null fields."""
    rows = sorted(
        decoder(
            create_df(spark, as_messages(values), schemas.MESSAGE), **options
        ).collect()
    )
    assert all(field is None for row in rows if row.error for field in row[4:-1])
    return [row.error or tuple(row[4:-1]) for row in rows]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("decoder", "cases"),
    [(decode_clicks, CLICK_CASES), (decode_students, STUDENT_CASES)],
)
def test_decoders_return_expected_fields_or_error_codes(spark, decoder, cases, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(cases, decode(spark, decoder, cases))) == cases


def test_user_ids_decode_as_64_bit_integers(spark):
    assert decode(spark, decode_views, [f"{2**53 + 1},p,1", f"{2**63},p,1"]) == [
        (2**53 + 1, "p", 1),
        "bad_id",
    ]


def test_decodes_custom_schema_and_delimiter(spark):
    def decode_pipe_delimited(messages):
        return decode_delimited(
            messages, [Field("name", "string"), Field("size", "int")], delimiter="|"
        )

    assert decode(spark, decode_pipe_delimited, ["a,b|2", "a|x"]) == [
        ("a,b", 2),
        "bad_field",
    ]


@pytest.mark.parametrize(
    ("decoder", "good"), [(decode_clicks, "1,a,2"), (decode_students, "{}")]
)
def test_fail_mode_raises_on_invalid_message(spark, decoder, good):
    assert len(decode(spark, decoder, [good], on_error="fail")) == 1
    with pytest.raises(PySparkException, match="Invalid message: empty"):
        decoder(
            create_df(spark, as_messages([good, ""]), schemas.MESSAGE), on_error="fail"
        ).count()


def test_integer_parsing_matches_regex_on_short_strings(spark):
    texts = [
        "".join(characters)
        for length in range(5)
        for characters in product("07+-. \neL/\x00٣", repeat=length)
    ]
    expected = [
        (int(text), "a", int(text)) if re.fullmatch("[+-]?[0-9]+", text) else "bad_id"
        for text in texts
    ]
    for decoder in (decode_clicks, decode_views):
        assert (
            decode(spark, decoder, [f"{text},a,{text}" for text in texts]) == expected
        )


TEXTS = st.none() | st.text() | st.text("{}[]:,\"'\\ 1.5e-0")
INTS = st.integers(-(2**31), 2**31 - 1)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(INTS, TEXTS, TEXTS, INTS), min_size=40, max_size=40),
    st.booleans(),
    st.none() | st.just(2),
)
def test_students_round_trip_through_json(spark, students, ascii_only, indent):
    records = [dict(zip(schemas.STUDENT_FIELDS, student)) for student in students]
    compact_json = [
        json.dumps(record, ensure_ascii=ascii_only, separators=(",", ":"))
        for record in records
    ]
    formatted_json = [
        json.dumps({**record, "grade": 2.5}, ensure_ascii=ascii_only, indent=indent)
        for record in records
    ]
    assert decode(spark, decode_students, compact_json + formatted_json) == students * 2


def test_first_failure_is_reported_only_for_shards_with_invalid_lines(spark):
    valid_line = "1,a,1"
    rows = [
        (1, 0, 5, valid_line),
        (2, 0, 5, None),
        (3, 0, 5, valid_line),
        (0, 0, 6, "bad"),
        (4, 0, 7, valid_line),
        (5, 1, 0, valid_line),
    ]
    messages = create_df(spark, rows, schemas.MESSAGE)
    failures_df = first_failures(messages, decode_clicks(messages), ["shard"])
    assert row_multiset(failures_df) == row_multiset(
        [(0, 2, None, 1, 2), (1, None, None, 1, 0)]
    )


def test_field_profile_distinguishes_json_types(spark):
    values = [
        "{a:1,a:'true',b:true,c:null,d:[],e:{f:1},g:-1.5}",
        '{"a":"[","G":"1"}',
        '{"a":1} x',
        None,
    ]
    assert row_multiset(
        field_profile(create_df(spark, as_messages(values), schemas.MESSAGE), ["a"])
    ) == row_multiset(
        [
            ("a", "string", 2, 0, True),
            ("b", "boolean", 1, 0, False),
            ("c", "null", 1, 0, False),
            ("d", "array", 1, 0, False),
            ("e", "object", 1, 0, False),
            ("g", "number", 1, 0, False),
            ("G", "string", 1, 1, False),
        ]
    )
