"""Parsing rules for wire lines, on small made-up records."""

from pyspark.sql import functions as F

from tripflow.functions.wire import SPEED_PATTERN, TIME_PATTERN
from tripflow.operators.readings import classify, quarantine_records, parse_events
from tripflow.schemas import ENVELOPE

T0 = "2020-03-04 05:06:07"

# Made-up payloads covering each rule and the odd-but-valid forms.
CASES = [
    (f"7;{T0}.0;60".encode(), None, 60.0, 0),
    (f"7;{T0}.500;60;extra".encode(), None, 60.0, 500),
    (f"7;{T0}.0; 60 \r".encode(), None, 60.0, 0),
    (f"7;{T0}.0;6.34e+01".encode(), None, 63.4, 0),
    (f"7;{T0}.5;60".encode(), None, 60.0, 500),
    (f"7;{T0}.12;60".encode(), None, 60.0, 120),
    (f"7;{T0}.1234;60".encode(), "bad_time", None, None),
    (f"7;{T0}.0junk;60".encode(), "bad_time", None, None),
    (b"7;2020-13-04 05:06:07.0;60", "bad_time", None, None),
    (b"7;2020-02-30 05:06:07.0;60", "bad_time", None, None),
    (b"7;2020-3-04 05:06:07.0;60", "bad_time", None, None),
    (f"7;{T0};60".encode(), "bad_time", None, None),
    (b"7;null;60", "bad_time", None, None),
    (f"7;{T0}.0".encode(), "missing_field", None, None),
    (f"7;{T0}.0;".encode(), "missing_field", None, None),
    (f"7;{T0}.0;  \r".encode(), "missing_field", None, None),
    (b"", "missing_field", None, None),
    (None, "missing_field", None, None),
    (f";{T0}.0;60".encode(), "missing_field", None, None),
    (f"7;{T0}.0;6,5".encode(), "bad_speed", None, None),
    (f"7;{T0}.0;NaN".encode(), "bad_speed", None, None),
    (f"7;{T0}.0;Infinity".encode(), "bad_speed", None, None),
    (f"7;{T0}.0;1d".encode(), "bad_speed", None, None),
    (b"A\xff;2020-03-04 05:06:07.0;60", "bad_encoding", None, None),
]


def _envelope(spark, payloads):
    rows = [(None, p, "0", str(i), None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE).withColumn("timestamp", F.current_timestamp())


def test_reasons_and_values(spark):
    env = _envelope(spark, [c[0] for c in CASES])
    got = {int(r.offset): r for r in classify(env).collect()}
    for i, (payload, reason, speed, millis) in enumerate(CASES):
        r = got[i]
        assert r.reason == reason, (payload, r.reason)
        if reason is None:
            assert r.speed == speed
            assert r.event_time.microsecond == millis * 1000
            assert r.device_id == "7"


def test_each_field_is_parsed_once(spark):
    plan = classify(_envelope(spark, [CASES[0][0]]))._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(pattern) for pattern in (TIME_PATTERN, SPEED_PATTERN)] == [1, 1]


def test_every_row_is_accepted_or_rejected(spark):
    env = _envelope(spark, [c[0] for c in CASES])
    assert parse_events(env).count() + quarantine_records(env).count() == len(CASES)


def test_device_kept_exactly(spark):
    env = _envelope(spark, [f" 7;{T0}.0;1".encode()])
    assert parse_events(env).first().device_id == " 7"


def test_file_lines_drop_bom_and_reject_replacement(spark):
    from tripflow.sources.envelope import file_envelope

    rows = [("f", 1, "\ufeff7;" + T0 + ".0;5", None), ("f", 2, "7;" + T0 + ".0;\ufffd", None)]
    lines = spark.createDataFrame(rows, "file_path string, line_number long, value string, modified_at timestamp")
    got = {r.offset: r.reason for r in classify(file_envelope(lines), from_text=True).collect()}
    assert got == {"1": None, "2": "bad_encoding"}
