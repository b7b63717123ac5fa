"""Tests for decoding, validating and enriching logged messages. Malformed payloads are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from changefeed.model import LOG_SCHEMA, LOOKUP_SCHEMA, MESSAGE_FIELDS
from changefeed.plans.messages import audits, codec, enrichment, routing, validation
from changefeed.sources.lookup import publish_lookup, read_lookup
from tests.building import (
    HOSTILE_JSON,
    SPELLED_NUMBERS,
    at,
    events,
    make_df,
    message,
    records,
)
from tests.comparing import collect_sorted_rows


def test_type_mismatch_does_not_affect_other_fields(spark):
    payload = message(
        bot="true",
        minor={"a": [1]},
        namespace_id=2**31,
        title=7,
        schema_version=1.0,
        comment="kept",
    )
    decoded_df = codec.decode(records(spark, [payload]))
    actual = collect_sorted_rows(
        decoded_df, "bot", "minor", "namespace_id", "title", "schema_version", "comment"
    )
    assert actual == [(None, None, None, "7", "1.0", "kept")]


def test_decode_preserves_numeric_literals_in_string_fields(spark):
    values = [*SPELLED_NUMBERS, '[1.50,{"a":-2E+3,"b":"3.10]"},7]']
    payloads = [
        rf'{{"comment":"\\\":1.0,","x":{{"title":0.1}},"title" : {value} ,"bot":1.0}}'.encode()
        for value in values
    ]
    actual = collect_sorted_rows(
        codec.decode(records(spark, payloads)), "message_id", "title", "comment", "bot"
    )
    assert [row[1:] for row in actual] == [
        (value, '\\":1.0,', None) for value in values
    ]


def test_decode_preserves_numeric_literals_with_escaped_field_names(spark):
    escaped_names = [r"\u0074itle", r"tit\u006ce", r"tit\u006C\u0065"]
    decoded_df = codec.decode(
        records(spark, [f'{{"{name}":1.50}}'.encode() for name in escaped_names])
    )
    assert collect_sorted_rows(decoded_df, "title") == [("1.50",)] * len(escaped_names)


def test_numeric_schema_version_requires_exact_literal_match(spark):
    verdicts = {"1.0": "valid", "01.0": "malformed", "1.": "malformed"}
    verdicts |= dict.fromkeys(["1.00", "1e0", "1.00000000000000000001"], "bad_version")
    log_df = records(
        spark, [message().replace(b'"1.0"', literal.encode()) for literal in verdicts]
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            validation.with_verdict(log_df), "message_id", "verdict"
        )
    ] == list(verdicts.values())


def test_malformed_or_non_object_payload_decodes_to_nulls(spark):
    valid_payload = message(namespace_id=14, comment='a "quoted" \\ é')
    truncated = [valid_payload[:length] for length in range(len(valid_payload))]
    malformed = [
        valid_payload[:-1] + suffix
        for suffix in (
            rb', "source": "a\}"}',
            b', "source": [1}]}',
            b', "minor": {"a"}}',
        )
    ]
    payloads = [None, b"null", b"[" + valid_payload + b"]", *truncated, *malformed]
    assert collect_sorted_rows(
        codec.decode(records(spark, payloads)), *MESSAGE_FIELDS
    ) == [(None,) * 13] * len(payloads)


def test_first_failed_check_determines_verdict(spark):
    cases = {
        None: "malformed",
        b"[]": "malformed",
        message()[:-1]: "malformed",
        b" {}": "bad_version",
        message(schema_version=1, event_time="soon"): "bad_version",
        message(event_time="soon", wiki=""): "bad_time",
        message(wiki=""): "no_wiki",
        message(wiki=None): "no_wiki",
        message(wiki=" "): "valid",
        message(schema_version=1.0, event_type="log", bot="true", extra=[1]): "valid",
    }
    log_df = records(spark, cases)
    assert [
        row[1]
        for row in collect_sorted_rows(
            validation.with_verdict(log_df), "message_id", "verdict"
        )
    ] == list(cases.values())
    assert collect_sorted_rows(validation.valid_events(log_df), "message_id") == [
        (9,),
        (10,),
    ]


def test_validation_and_field_audit_tolerate_pathological_json(spark):
    log_df = records(
        spark,
        [
            message()[:-1] + f',"minor":{value},"source":{value}}}'.encode()
            for value in HOSTILE_JSON
        ],
    )
    assert collect_sorted_rows(
        validation.with_verdict(log_df, *MESSAGE_FIELDS), "verdict"
    ) == [("valid",), ("valid",)]
    wrong_type_df = audits.audit_field_conformance(log_df).filter(
        "wrong_type_count > 0"
    )
    assert collect_sorted_rows(wrong_type_df, "field", "wrong_type_count") == [
        ("minor", 2),
        ("source", 2),
    ]


def test_routing_preserves_dead_letter_payloads_and_partitions_archive_by_event_date(
    spark, tmp_path
):
    output_dir = tmp_path / "routed"
    routing.write_routed(
        records(spark, [message(at("23:59", day=7), namespace_id=4), b"\xff\xfe"]),
        str(output_dir),
    )
    routed_df = routing.read_routed(spark, str(output_dir))
    actual = collect_sorted_rows(
        routed_df, "route", "day", "verdict", "log_offset", "namespace_id", "payload"
    )
    assert actual == [
        ("archive", date(2025, 3, 7), "valid", 1, 4, None),
        ("dead_letters", date(2025, 3, 9), "malformed", 2, None, b"\xff\xfe"),
    ]
    assert (output_dir / "route=archive" / "day=2025-03-07").is_dir()


def test_enrichment_matches_join_key_exactly_and_deduplicates_lookup_rows(spark):
    lookup_rows = [
        ("a", "Books", "qaa", "North"),
        ("a", "", "qzz", None),
        ("b", "Maps", "qab", "South"),
        (None, "X", "x", "x"),
    ]
    enriched_df = enrichment.enrich(
        events(spark, [message(wiki=wiki) for wiki in ("a", "b", "b", "B")]),
        make_df(spark, LOOKUP_SCHEMA, lookup_rows * 2),
    )
    assert collect_sorted_rows(
        enriched_df, "wiki", "project_family", "language", "region"
    ) == [
        ("B", "Other", "unknown", "unknown"),
        ("a", "Other", "qzz", "unknown"),
        ("b", "Maps", "qab", "South"),
        ("b", "Maps", "qab", "South"),
    ]


def test_publish_lookup_replaces_previous_version(spark, tmp_path):
    new_rows = [(" a ", 'The "Shelf", too', "007", "Hills\nEast é")]
    for rows in ([("old", "Old", "o", "o")], new_rows):
        publish_lookup(make_df(spark, LOOKUP_SCHEMA, rows), str(tmp_path))
    assert collect_sorted_rows(read_lookup(spark, str(tmp_path))) == new_rows


def test_read_lookup_resolves_columns_by_header_name(spark, tmp_path):
    csv_path = tmp_path / "lookup.csv"
    csv_path.write_bytes(
        b"region,note,wiki,language,project_family\r\nNorth,x,a,007,Books\r\n"
    )
    assert collect_sorted_rows(read_lookup(spark, str(csv_path))) == [
        ("a", "Books", "007", "North")
    ]


def test_read_lookup_raises_error_naming_missing_column(spark, tmp_path):
    csv_path = tmp_path / "lookup.csv"
    csv_path.write_text("wiki,project_family,region\na,Books,North\n")
    with pytest.raises(ValueError, match="lacks the column.* language"):
        read_lookup(spark, str(csv_path))


def test_detects_offset_gaps_across_bitmap_word_boundaries(spark):
    offsets = [*range(-64, 130), 131, *range(188, 190), 2**40]
    log_df = make_df(
        spark,
        LOG_SCHEMA,
        [(offset, 0, offset, at("10:00"), None, None) for offset in offsets],
    )
    missing_count = 2**40 + 64 + 1 - len(offsets)
    assert collect_sorted_rows(audits.audit_partitions(log_df)) == [
        (0, len(offsets), 0, -64, 2**40, missing_count, 3, None, 0)
    ]
