"""Tests for column expressions. All malformed JSON and timestamp strings are synthetic test data."""

import json
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arenalake.functions import json_text, times
from arenalake.functions.hashing import digest
from arenalake.functions.numbers import floor_div, ceil_div
from tests.building import make_dataframe
from tests.odd_tables import MALFORMED_JSON, UNPARSEABLE_TIMESTAMPS

NOT_OBJECTS = [
    *MALFORMED_JSON,
    None,
    "{'n': 1}",
    '{"n": 1,}',
    '{"x": NaN}',
    '{"n": 1} trailing',
    '{"n": 1}}',
    '{"n": 1}]',
    '{"n": 1}, {"n": 2}',
    '{"n": 1}, {"n": 2}]',
    '{"weapon":"bow"},null] junk',
    '{"n": 1}, "n": null} junk',
    '{"n": 1}, "n": {"n": 2}',
    '{"n": 1}, "": {"n": 2}',
]
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e300, 1e300)
    | st.text(max_size=6),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.just("id"), children),
    max_leaves=4,
)
JSON_OBJECTS = st.dictionaries(
    st.sampled_from(["id", "Id", "", '"]']) | st.text(), JSON_VALUES
)
JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_dataframe(spark, [(value,) for value in values], f"value {data_type}")
    return (
        df.select(column_fn(F.col("value")).alias("out")).toArrow()["out"].to_pylist()
    )


def test_is_object_accepts_only_a_single_complete_json_object(spark):
    assert evaluate(spark, json_text.is_object, NOT_OBJECTS) == [False] * len(
        NOT_OBJECTS
    )
    assert evaluate(spark, json_text.is_object, ["{}", ' {"unused": [1]}\n']) == [
        True,
        True,
    ]


def test_parse_object_nulls_only_fields_with_type_mismatches(spark):
    cases = {
        '{"s": "a", "n": 4, "x": 2}': ("a", 4, 2.0),
        '{"s": "a", "n": "4", "x": "2.5"}': ("a", None, None),
        '{"n": 4.0, "x": "NaN", "s": [1, null]}': ("[1,null]", None, None),
        '{"n": 2147483648, "x": {"s": "inner"}, "s": false}': ("false", None, None),
        '{"S": "a", "other": 1}': (None, None, None),
    }
    parsed = evaluate(
        spark, lambda t: json_text.parse_object(t, "s string, n int, x double"), cases
    )
    assert [tuple(fields.values()) for fields in parsed] == list(cases.values())


def test_parse_object_array_requires_complete_array_of_objects(spark):
    texts = [
        "[]",
        '[{"s": "a"}, {}]',
        "{}",
        "[{}, 1]",
        "[{}, null]",
        '["{}"]',
        "[{}",
        "[][]",
        "",
    ]
    texts += ['[{"s":"e"}],null] junk', '[{"s":"e"}],"":null} junk']
    parsed = evaluate(
        spark, lambda text: json_text.parse_object_array(text, "s string"), texts
    )
    assert parsed == [[], [{"s": "a"}, {"s": None}], *[None] * 9]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(objects=st.lists(JSON_OBJECTS, min_size=10, max_size=20))
def test_field_kinds_and_with_null_fields_match_python_reference(spark, objects):
    texts = [
        json.dumps(fields, ensure_ascii=n % 2 == 0) for n, fields in enumerate(objects)
    ]
    field_types = evaluate(spark, json_text.field_kinds, texts)
    assert [[tuple(field.values()) for field in fields] for fields in field_types] == [
        [
            (name, JSON_TYPE_NAMES.get(type(value), "null"))
            for name, value in fields.items()
        ]
        for fields in objects
    ]
    updated = evaluate(
        spark, lambda text: json_text.with_null_fields(text, ["id"]), texts
    )
    assert [repr(json.loads(text)) for text in updated] == [
        repr({name: None if name == "id" else value for name, value in fields.items()})
        for fields in objects
    ]


def test_with_null_fields_preserves_other_numeric_literals(spark):
    other_fields = '"big":1e400,"long":0.12345678901234567890123,"deep":[-0.0,{"id":1E-400,"s":"n1 \\"2\\""}]'
    texts = [
        f'{{"id":7,{other_fields}}}',
        '{"id":01}',
        '{"id":1,"x":1.}',
        '{"id":1,2:3}',
    ]
    updated = evaluate(
        spark, lambda text: json_text.with_null_fields(text, ["id"]), texts
    )
    assert updated == [f'{{"id":null,{other_fields}}}', *texts[1:]]


def test_field_kinds_uses_last_value_of_duplicate_key(spark):
    [field_types] = evaluate(
        spark, json_text.field_kinds, ['{"a": 1, "b": {"c": 1, "c": 2}, "a": "1"}']
    )
    assert [tuple(field.values()) for field in field_types] == [
        ("b", "object"),
        ("a", "string"),
    ]


def test_with_null_fields_handles_long_strings_with_many_escapes(spark):
    fields = {"trace": 'at "x"\n' * 50_000, "id": 1}
    [updated] = evaluate(
        spark, lambda t: json_text.with_null_fields(t, ["id"]), [json.dumps(fields)]
    )
    assert json.loads(updated) == {**fields, "id": None}


def test_nested_json_preserves_emoji_and_backslashes(spark):
    element = json.dumps(
        {"a": '😀 \\😀 \\uD83D "\n'}, ensure_ascii=False, separators=(",", ":")
    )

    def extract_first_element(text):
        return json_text.unescape_surrogates(json_text.element_texts(text)[0])

    assert evaluate(spark, extract_first_element, [f"[{element}]", None]) == [
        element,
        None,
    ]


def test_with_null_fields_leaves_non_objects_unchanged(spark):
    assert (
        evaluate(spark, lambda t: json_text.with_null_fields(t, ["n"]), NOT_OBJECTS)
        == NOT_OBJECTS
    )


def test_valid_timestamps_parse_as_utc_and_round_trip(spark):
    texts = [
        "2026-03-08T02:30:00",
        "2026-11-01T01:30:00.000001",
        "1969-12-31T23:59:59.999999",
        "0001-01-01T00:00:00",
        "9999-12-31T23:59:59.120000",
    ]

    def parse_timestamp(text):
        return times.micros_to_timestamp_ntz(times.parse_micros(text))

    assert evaluate(spark, parse_timestamp, texts) == [
        datetime.fromisoformat(text) for text in texts
    ]
    assert (
        evaluate(
            spark, lambda text: times.format_iso_timestamp(parse_timestamp(text)), texts
        )
        == texts
    )
    assert evaluate(spark, times.parse_micros, ["1970-01-01T00:00:01.5"]) == [1_500_000]


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        *UNPARSEABLE_TIMESTAMPS,
        "0000-01-01T00:00:00",
        "2026-8-1T1:2:3",
        "2026-08-01T12:00:00.",
    ]
    assert evaluate(spark, times.parse_micros, texts) == [None] * len(texts)


def test_pre_epoch_timestamps_floor_to_correct_bucket_and_date(spark):
    assert evaluate(
        spark, lambda micros: times.floor_to(micros, 10), [-1, 0, 19], "long"
    ) == [-10, 0, 10]
    assert evaluate(spark, times.utc_date, [-1, 0], "long") == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]


def test_integer_division_is_exact(spark):
    counts = [0, 10, 11, 2**62 + 5]
    assert evaluate(spark, lambda n: floor_div(n, 10), counts, "long") == [
        n // 10 for n in counts
    ]
    assert evaluate(spark, lambda n: ceil_div(n, 10), counts, "long") == [
        -(-n // 10) for n in counts
    ]


def test_digest_distinguishes_nulls_and_field_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("null", "a"),
        ("a,", "b"),
        ("a", ",b"),
    ]
    assert (
        make_dataframe(spark, pairs, "x string, y string")
        .select(digest("x", "y"))
        .distinct()
        .count()
        == 6
    )
