"""Tests for JSON serialization and parsing. The corrupt payloads are synthetic."""

import json
import math
import random
import uuid
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from cardrisk.functions.times import from_iso
from cardrisk.operators.validation import check_submissions, validate
from cardrisk.operators.wire import (
    dead_letters,
    decode,
    file_records_to_messages,
    explode_json_files,
)
from cardrisk.plans.intake import encode_messages
from cardrisk.schemas import (
    LOGGED_MESSAGE_SCHEMA,
    REPLAY_FILE_SCHEMA,
    SUBMISSION_SCHEMA,
    TEXT,
    TRANSACTION_SCHEMA,
    TRANSACTION_FIELDS,
    WIRE_NAMES,
    pick,
    build_schema,
)
from cardrisk.session import session_settings
from cardrisk.sources.tables import read_replay_files, read_table
from tests.compare import to_multiset, to_dicts
from tests.rows import START, by_key, column, make_df, txn

MINIMAL_PAYLOAD = {
    "card_id": "c",
    "user_id": "u",
    "amount": 100,
    "merchant": "m",
    "country": "gb",
}


def make_messages_df(spark, *values: bytes | None):
    rows = [{"message_id": n, "msg_value": value} for n, value in enumerate(values)]
    return make_df(spark, rows, LOGGED_MESSAGE_SCHEMA)


def run_submission_checks(spark, *payloads: dict) -> list[dict]:
    rows = [
        {"submission_id": n, "received_at": START, "payload": json.dumps(payload)}
        for n, payload in enumerate(payloads)
    ]
    return to_dicts(
        check_submissions(make_df(spark, rows, SUBMISSION_SCHEMA)).sort("submission_id")
    )


def test_encode_decode_round_trip_preserves_values(spark, data_dir):
    encoded_df = encode_messages(spark, data_dir)
    original_df = read_table(spark, data_dir, "raw_transactions")
    decoded_df = decode(encoded_df.select("msg_value"))
    assert to_multiset(decoded_df) == to_multiset(
        original_df.select(*TRANSACTION_FIELDS)
    )
    metadata_cols = ["transaction_id", "event_time"]
    assert to_multiset(encoded_df.select(*metadata_cols)) == to_multiset(
        original_df.select(*metadata_cols)
    )


def test_messages_are_plain_json_keyed_by_card(spark, awkward_dir):
    for message in to_dicts(encode_messages(spark, awkward_dir)):
        fields = json.loads(message["msg_value"])
        assert set(fields) <= set(WIRE_NAMES.values())
        assert message["msg_key"] == (
            fields["card_id"].encode() if "card_id" in fields else None
        )
        if message["event_time"]:
            assert datetime.fromisoformat(fields["timestamp"]) == message["event_time"]


def test_invalid_messages_are_dead_lettered_with_cause(spark):
    expected_causes = {
        None: "empty",
        b"": "empty",
        b" ": "malformed",
        b"null": "malformed",
        b'{"transaction_id": "a"': "malformed",
        b'{"transaction_id": "a"} junk': "malformed",
        b'{"transaction_id": "a"}, {"transaction_id": "b"}': "malformed",
        b'{"transaction_id": "a"}]}': "malformed",
        b'{"transaction_id":"d"},null],"closed":true} junk': "malformed",
        b'{"transaction_id":"d"},{"seal":"guess"}],"other":[{}': "malformed",
        b'{"transaction_id": "a", "amount": +INF}': "malformed",
        b'{"transaction_id": "a", "amount": -INF}': "malformed",
        b'{"transaction_id": "a", "other": [+Infinity]}': "malformed",
        b'[{"transaction_id": "a"}]': "malformed",
        b"{'transaction_id': 'a'}": "malformed",
        b'{"transaction_id": "a", "amount": [oops]}': "malformed",
        b'{"transaction_id": "\xff"}': "malformed",
        b"{}": "missing_id",
        b'{"transaction_id": null}': "missing_id",
        b'{"Transaction_ID": "a"}': "missing_id",
    }
    assert (
        by_key(
            dead_letters(make_messages_df(spark, *expected_causes)),
            "cause",
            "msg_value",
        )
        == expected_causes
    )
    assert decode(make_messages_df(spark, *expected_causes)).isEmpty()


def generate_mutations(text: str, count: int) -> list[str]:
    """Return distinct fuzzed strings, each with one or two insertions, replacements or deletions."""
    rng, mutations = random.Random(0), set()
    tokens = [
        "",
        *'{}[]",:\\/ \n\t\x00-+.eE01',
        "null",
        "NaN",
        "Infinity",
        "INF",
        "true",
        "//",
    ]
    while len(mutations) < count:
        mutated = text
        for _ in range(rng.choice([1, 2])):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice(tokens)
                + mutated[pos + rng.choice([0, 1, 4]) :]
            )
        mutations.add(mutated)
    return sorted(mutations)


def try_parse_json(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return None


def test_malformed_message_detection_matches_python_json_parser(spark):
    texts = generate_mutations(
        '{"card_id": "a\\u00e9", "amount": 12.5, "x": [NaN, {"y": "z"}]}', 20_000
    )
    causes = by_key(
        dead_letters(make_messages_df(spark, *map(str.encode, texts))),
        "cause",
        "msg_value",
    )
    expected_malformed = {
        text for text in texts if not isinstance(try_parse_json(text), dict)
    }
    assert {
        text for text in texts if causes[text.encode()] == "malformed"
    } ^ expected_malformed == set()


def test_malformed_file_detection_matches_python_json_parser(spark):
    texts = generate_mutations(
        '[{"card_id": "a", "amount": 12.5}, 3, [], {"x": {"y": "z"}}]', 10_000
    )
    files_df = make_df(
        spark,
        [{"file_name": text, "file_text": text} for text in texts],
        REPLAY_FILE_SCHEMA,
    )
    malformed_files = column(
        explode_json_files(files_df).filter("status = 'broken'"), "file_name"
    )
    assert (
        set(malformed_files)
        ^ {text for text in texts if not isinstance(try_parse_json(text), list)}
        == set()
    )


def test_invalid_value_nulls_only_its_own_field(spark):
    values = [
        b'{"amount": "12.5", "timestamp": "soon", "transaction_id": 7, "country": "de"}',
        b'{"amount": [1], "timestamp": {"a": 1}, "transaction_id": "", "country": "de"}',
        b'{"amount": true, "timestamp": 1e30, "transaction_id": "x", "country": "de", "y": [{}]}',
        b'{"amount": {"a": 1, "a": 2}, "transaction_id": "y", "country": "de"}',
    ]
    decoded_df = decode(make_messages_df(spark, *values))
    assert column(decoded_df, "transaction_id") == ["", "7", "x", "y"]
    assert to_multiset(decoded_df.select("amount", "event_time", "country")) == {
        (None, None, "de"): 4
    }


AMOUNT_CASES = {
    "NaN": "nan",
    "1e999": "inf",
    "-1e999": "-inf",
    "12.5": "12.5",
    '"NaN"': "None",
    '"\\u004eaN"': "None",
    '"Infinity"': "None",
    '"-Infinity"': "None",
    '"+INF"': "None",
}


@pytest.mark.parametrize("other", ["", ', "{ in a string"'])
def test_only_unquoted_amounts_parse_as_numbers_in_messages_and_replay_files(
    spark, other
):
    json_objects = [
        f'{{"transaction_id": {json.dumps(text)}, "amount": {text}}}'
        for text in AMOUNT_CASES
    ]
    files_df = make_df(
        spark,
        [{"file_text": f"[{', '.join(json_objects)}{other}]"}],
        REPLAY_FILE_SCHEMA,
    )
    replayed_df = file_records_to_messages(explode_json_files(files_df)).select(
        "msg_value"
    )
    for messages_df in (
        make_messages_df(spark, *map(str.encode, json_objects)),
        replayed_df,
    ):
        amounts = by_key(decode(messages_df), "amount")
        assert {text: str(amount) for text, amount in amounts.items()} == AMOUNT_CASES


def test_replay_keeps_strings_that_look_like_numbers(spark):
    payload = {
        "NaN": "NaN",
        "a": "NaN~",
        "b": ["-Infinity~~", math.inf],
        "c": 'said "NaN',
    }
    files_df = make_df(
        spark, [{"file_text": json.dumps([payload])}], REPLAY_FILE_SCHEMA
    )
    assert (
        json.loads(
            file_records_to_messages(explode_json_files(files_df)).first().msg_value
        )
        == payload
    )


def test_json_parsing_is_independent_of_initial_session_config(spark):
    duplicate_key_json = '{"transaction_id":"c","amount":{"v":1,"v":2}}'
    assert (
        spark.newSession().conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    )
    assert by_key(
        decode(make_messages_df(spark.newSession(), duplicate_key_json.encode())),
        "amount",
    ) == {"c": None}
    assert dead_letters(
        make_messages_df(spark.newSession(), duplicate_key_json.encode())
    ).isEmpty()

    valid_json = json.dumps(MINIMAL_PAYLOAD)
    payloads = [
        valid_json.replace("100", '{"v":1,"v":2}'),
        valid_json + ',null],"closed":true} junk',
    ]
    rows = [
        {"submission_id": n, "payload": payload} for n, payload in enumerate(payloads)
    ]
    checked_df = check_submissions(make_df(spark.newSession(), rows, SUBMISSION_SCHEMA))
    assert by_key(checked_df, "errors", "submission_id") == {
        0: [{"field": "amount", "error": "wrong_type"}],
        1: [{"field": "payload", "error": "malformed"}],
    }


def test_parses_iso_timestamps(spark):
    noon = datetime(2025, 9, 29, 12, tzinfo=UTC)
    expected = {
        "2025-09-29T12:00:00Z": noon,
        "2025-09-29T12:00:00": noon,
        "2025-09-29 12:00": noon,
        "2025-09-29T17:30+05:30": noon,
        "2025-09-29T07:00:00-0500": noon,
        "2025-09-29T14:00:00.123456789+02": noon.replace(microsecond=123_456),
        "2025-09-29T12:00:00,5Z": noon.replace(microsecond=500_000),
        "2025-09-29": noon.replace(hour=0),
        "20250929T120000Z": noon,
        "20250929T173000.25+0530": noon.replace(microsecond=250_000),
        "20250929T1200": noon,
        "20250929": noon.replace(hour=0),
        **dict.fromkeys(["20250230T120000Z", "20250929T12000Z", "20250929T1200:00"]),
        **dict.fromkeys(["2025", "yesterday", "now", "12:00:00", "1759147200", ""]),
        **dict.fromkeys(
            ["2025-02-30T00:00:00Z", "2025-09-29T25:00:00Z", " 2025-09-29"]
        ),
    }
    input_df = make_df(
        spark, [{"text": text} for text in expected], build_schema(text=TEXT)
    )
    assert (
        by_key(input_df.withColumn("time", from_iso(col("text"))), "time", "text")
        == expected
    )


def test_minimal_submission_gets_defaults_and_is_normalised(spark):
    first, retry = run_submission_checks(spark, MINIMAL_PAYLOAD, MINIMAL_PAYLOAD)
    assert (first["status"], first["id_assigned"]) == ("accepted", True)
    assert (first["currency"], first["country"], first["event_time"]) == (
        "USD",
        "GB",
        START,
    )
    assert uuid.UUID(first["transaction_id"]) != uuid.UUID(retry["transaction_id"])
    assert (
        run_submission_checks(spark, MINIMAL_PAYLOAD)[0]["transaction_id"]
        == first["transaction_id"]
    )


def test_invalid_submission_is_rejected_with_field_error(spark):
    invalid_cases = [
        ("amount", 0, "not_positive"),
        ("amount", "-5", "not_positive"),
        ("amount", math.nan, "not_positive"),
        ("amount", " 5", "wrong_type"),
        ("amount", True, "wrong_type"),
        ("country", "USA", "wrong_length"),
        ("country", "ß", "wrong_length"),
        ("currency", None, "wrong_type"),
        ("user_id", 12, "wrong_type"),
        ("timestamp", 1.5, "wrong_type"),
    ]
    results = run_submission_checks(
        spark, *(MINIMAL_PAYLOAD | {field: value} for field, value, _ in invalid_cases)
    )
    for result, (field, _, error) in zip(results, invalid_cases):
        assert result["errors"] == [{"field": field, "error": error}]
        assert (result["status"], result["card_id"]) == ("rejected", None)


def test_validate_accepts_rows_without_optional_columns(spark):
    input_df = make_df(
        spark, [txn("t", country="us")], pick(TRANSACTION_SCHEMA, *MINIMAL_PAYLOAD)
    )
    (row,) = to_dicts(validate(input_df, lit(START)))
    assert (row["status"], row["currency"], row["country"]) == ("accepted", "USD", "US")


@pytest.mark.parametrize(
    ("text", "status", "ids"),
    [
        (
            '[{"transaction_id": "a"}, 1, "{}", {"transaction_id": 2}]',
            "read",
            ["2", "a"],
        ),
        ('[{"transaction_id": "a", "transaction_id": "b"}]', "read", ["b"]),
        ("[]", "read", [None]),
        ('[{"transaction_id": "a"}, {"tr', "broken", [None]),
        ('{"transaction_id": "a"}', "broken", [None]),
        ('[{"transaction_id": "a"}],null],"closed":true} junk', "broken", [None]),
        ('[{"transaction_id": "a", "amount": +INF}]', "broken", [None]),
        (None, "missing", [None]),
    ],
)
def test_file_parsing_is_all_or_nothing(spark, text, status, ids):
    records_df = explode_json_files(
        make_df(spark, [{"file_id": 1, "file_text": text}], REPLAY_FILE_SCHEMA)
    )
    with session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        assert (
            set(column(records_df, "status")),
            column(records_df, "transaction_id"),
        ) == ({status}, ids)


def test_reads_replay_files_from_directory(folder, tmp_path):
    (tmp_path / "good.json").write_text(
        '[\n {"transaction_id": "é"}\n]\n', encoding="utf-8"
    )
    (tmp_path / "binary.json").write_bytes(b'["\xff"]')
    (tmp_path / "notes.txt").write_text("[{}]")
    records_df = explode_json_files(read_replay_files(folder))
    assert by_key(records_df, "status") == {"é": "read", None: "broken"}
    assert column(
        explode_json_files(read_replay_files(folder / "absent.json")), "status"
    ) == ["missing"]
