import pytest
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DoubleType

from rowfence import schemas
from rowfence.functions.ids import bigint_sql, key_from_text_sql
from rowfence.functions.sqltext import quote_name, quote_string
from rowfence.functions.text import ascii_lower, ascii_trim
from rowfence.operators.strict_json import count_field_types, with_json_object
from tests.compare import assert_rows_equal, collect_sorted_rows


def evaluate(frame, expression, texts):
    return dict(
        collect_sorted_rows(
            frame("text string", [(text,) for text in texts]).select("text", expression)
        )
    )


def test_bigint_parsing_accepts_only_sign_and_ascii_digits(frame):
    valid_cases = {
        "7": 7,
        "007": 7,
        " \t+7\r\n": 7,
        "-0": 0,
        "0" * 30 + "1": 1,
        str(-(2**63)): -(2**63),
    }
    invalid_inputs = [
        "",
        "+",
        "7.0",
        "7E0",
        "7L",
        "1 2",
        " 7",
        "7\x00",
        "٧",
        str(2**63),
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(frame, expr(bigint_sql("text")), expected) == expected


def test_rejects_floating_point_key_type():
    with pytest.raises(TypeError, match="double"):
        key_from_text_sql(DoubleType())


def test_ascii_trim_and_lower_preserve_non_ascii_characters(frame):
    expected = {"\x0b AbÉ\x0c": "abÉ", " X": " x", "K": "K", None: None}
    assert evaluate(frame, ascii_lower(ascii_trim("text")), expected) == expected


@pytest.mark.parametrize(
    "text", ["o'brien", "a\\'; DROP TABLE t; --", "${spark.app.name}", "\n"]
)
def test_quoted_string_literal_round_trips(spark, text):
    assert spark.sql(f"VALUES ({quote_string(text)})").first()[0] == text


def test_quoted_identifiers_allow_dots_and_backticks(spark):
    assert spark.sql(f"SELECT 1 AS {quote_name('a.`b')}").columns == ["a.`b"]


def test_parses_only_a_single_complete_json_object(frame):
    # Synthetic payloads, intentionally invalid.
    invalid_payloads = [
        '{"a":"x"} x',
        '{"a":"x"}]}',
        '{"a":"x"},{}',
        '[{"a":"x"}]',
        "{'a':'x'}",
        '{"a":',
    ]
    expected = dict.fromkeys(
        [*invalid_payloads, '{"a":"x",}', '{"b":NaN}', "null", "", None]
    ) | {
        ' {"a":"x","a":"y"} ': {"a": "y"},
        '{"a":{"b": [1, true]}}': {"a": '{"b":[1,true]}'},
        '{"A":"x"}': {"a": None},
        '{"a":1},{"_end_of_text":""}]} junk': None,
        '{"a":{"b":[0.1234567890123456789012, -1e400],"c":"1.50"}}': {
            "a": '{"b":[0.1234567890123456789012,-1e400],"c":"1.50"}'
        },
        '{"b":"\\"2.5,","a":1.50}': {"a": "1.50"},
        '{"a":01.5}': None,
        '{"a":1.}': None,
        "{1.5:2}": None,
    }
    payloads_df = frame("text string", [(text,) for text in expected])
    parsed_df = with_json_object(
        payloads_df, "fields", col("text"), schemas.make_schema(a=schemas.TEXT)
    )
    assert dict(collect_sorted_rows(parsed_df)) == expected


def test_top_level_field_types_use_last_value_of_duplicate_key(frame):
    long_text = '\\"' * 100_000
    short_fields = '"a":1,"a":"1","b":"{}","c":{"d":2},"e":[],"f":null,"g":false'
    payload = f'{{{short_fields},"":"{long_text}"}}'
    payloads_df = frame("text string", [(payload,), (payload,), ("{}",), ("[]",)])
    assert_rows_equal(
        count_field_types(payloads_df, "text", []),
        [
            ("a", "string", 2),
            ("b", "string", 2),
            ("c", "object", 2),
            ("e", "array", 2),
            ("f", "null", 2),
            ("g", "boolean", 2),
            ("", "string", 2),
            ("", "unreadable", 1),
        ],
    )
