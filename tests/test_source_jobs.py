"""Jobs over raw inputs against plain Python versions, on the smallest tables."""

import datetime as dt
import math
import re
from collections import defaultdict

import pytest

from tripflow.plans import audits, streams, trips

TIME = re.compile(r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)\.(\d{1,3})", re.ASCII)
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
GAP = dt.timedelta(minutes=2)


def parse(data):
    """(device, time, speed) of a wire line, or the reason why it is none."""
    try:
        text = data if isinstance(data, str) else None if data is None else bytes(data).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding"
    if isinstance(data, str) and "�" in text:
        return "bad_encoding"
    fields = (text or "").split(";")
    if len(fields) < 3 or not fields[0] or not fields[1] or not fields[2].strip():
        return "missing_field"
    match = TIME.fullmatch(fields[1])
    try:
        *whole, digits = match.groups()
        time = dt.datetime(*map(int, whole), int(digits.ljust(6, "0")))
    except (AttributeError, ValueError):
        return "bad_time"
    speed = fields[2].strip()
    if not NUMBER.fullmatch(speed) or not math.isfinite(float(speed)):
        return "bad_speed"
    return fields[0], time, float(speed)


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def inputs(spark, base):
    """Per source: (position, payload, arrival time)."""
    rows = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{base}/{name}.parquet").select(*columns).collect()]
    files = rows("landing_lines", "file_path", "line_number", "value", "modified_at")
    return {
        "topic": [((p, o), v, t) for p, o, v, t in rows("telemetry_log", "partition", "offset", "value", "timestamp")],
        "shard": [((s, n), v, t) for s, n, v, t in rows("shard_log", "shard_id", "sequence_number", "data", "approximate_arrival_timestamp")],
        "file": [((f, n), v.removeprefix("﻿"), t) for f, n, v, t in files],
    }


@pytest.fixture(scope="module")
def merged(inputs):
    """{(device, time): (arrival, speed, source)} over all sources."""
    best = {}
    for rank, (source, rows) in enumerate(inputs.items()):
        for _, data, arrival in rows:
            if isinstance(reading := parse(data), tuple):
                device, time, speed = reading
                entry = (arrival, speed, rank, source)
                best[device, time] = min(best.get((device, time), entry), entry)
    return best


def _trips(times, gap):
    """Lists of (device, time, item), split where the silence exceeds the gap."""
    found = []
    for device, time, item in sorted(times):
        if found and found[-1][-1][0] == device and time - found[-1][-1][1] <= gap:
            found[-1].append((device, time, item))
        else:
            found.append([(device, time, item)])
    return found


def test_trips_of_all_sources(spark, base, merged):
    expected = [
        (t[0][0], t[0][1], t[-1][1], len(t), len({source for *_, source in t}))
        for t in _trips([(d, time, entry[3]) for (d, time), entry in merged.items()], GAP)
    ]
    got = trips.all_source_trips(spark, base).select("device_id", "start_time", "end_time", "num_events", "sources").collect()
    assert sorted(map(tuple, got)) == expected


def test_trips_by_arrival(spark, base, inputs):
    first = {}
    for _, data, arrival in inputs["topic"]:
        if isinstance(reading := parse(data), tuple):
            first[reading[:2]] = min(first.get(reading[:2], (arrival, reading[2])), (arrival, reading[2]))
    arrivals = [(d, arrival, speed) for (d, _), (arrival, speed) in first.items()]
    expected = [(t[0][0], t[0][1], t[-1][1], len(t), max(v for *_, v in t)) for t in _trips(arrivals, dt.timedelta(hours=1))]
    got = trips.arrival_time_trips(spark, base).select("device_id", "start_time", "end_time", "num_events", "speed_max").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_readings_in_several_sources(spark, base, inputs):
    seen = defaultdict(lambda: (set(), set()))
    for source, rows in inputs.items():
        for _, data, _ in rows:
            if isinstance(reading := parse(data), tuple):
                sources, speeds = seen[reading[:2]]
                sources.add(source)
                speeds.add(reading[2])
    expected = defaultdict(lambda: [0] * 5)
    for (device, _), (sources, speeds) in seen.items():
        if len(sources) > 1:
            pairs = [{"topic", "shard"}, {"topic", "file"}, {"shard", "file"}]
            for i, hit in enumerate([True, *[pair <= sources for pair in pairs], len(speeds) > 1]):
                expected[device][i] += hit
    got = audits.cross_source_repeats(spark, base)
    got = got.select("device_id", "pairs_multi", "topic_shard", "topic_file", "shard_file", "speed_conflicts").collect()
    assert {r[0]: list(r[1:]) for r in got} == expected


def test_shard_records_by_kind(spark, base, inputs):
    expected = {}
    for position, data, arrival in inputs["shard"]:
        reading = parse(data)
        probe = re.fullmatch(rb"testData-([0-9]+)", bytes(data))
        kind = "probe" if probe else reading if isinstance(reading, str) else "reading"
        age = round(arrival.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) - int(probe[1]) if probe else None
        expected[position] = (kind, age)
    got = audits.shard_consumer_audit(spark, base).collect()
    assert {(r.shard_id, r.sequence_number): (r.kind, r.age_ms) for r in got} == expected and len(got) == len(expected)


def test_uploaded_files(spark, base, inputs):
    files = defaultdict(list)
    for (path, number), _, modified in inputs["file"]:
        files[path].append((number, modified))
    raw = defaultdict(set)
    for r in spark.read.parquet(f"{base}/landing_lines.parquet").select("file_path", "line_number", "value").collect():
        raw[r.file_path].add((r.line_number, r.value))
    alike = defaultdict(list)
    for path, lines in raw.items():
        alike[frozenset(lines)].append(path)
    got = audits.landing_file_audit(spark, base).collect()
    assert len(got) == len(files)
    for r in got:
        parsed = [parse(value.removeprefix("﻿")) for _, value in raw[r.file_path]]
        times = [p[1] for p in parsed if isinstance(p, tuple)]
        lines = len({number for number, _ in files[r.file_path]})
        others = sorted(set(alike[frozenset(raw[r.file_path])]) - {r.file_path})
        assert (r.lines, r.repeats, r.rejected) == (lines, len(files[r.file_path]) - lines, len(parsed) - len(times))
        assert (r.first_event, r.last_event) == (min(times, default=None), max(times, default=None))
        assert (r.modified_at, r.copy_of) == (max(m for _, m in files[r.file_path]), others[0] if others else None)


def test_lists_of_device_readings(spark, base, inputs):
    expected = defaultdict(list)
    for _, data, _ in inputs["topic"]:
        if isinstance(reading := parse(data), tuple):
            expected[reading[0]].append(reading[1:])
    got = trips.collect_device_readings(spark, base).collect()
    assert {r.device_id: [tuple(x) for x in r.readings] for r in got} == {d: sorted(x) for d, x in expected.items()}
    assert all(r.n == len(r.readings) for r in got)


def test_republished_readings_parse_to_themselves(spark, base, merged):
    got = streams.republish_clean_readings(spark, base).collect()
    assert sorted(parse(r.value) for r in got) == sorted((d, t, speed) for (d, t), (_, speed, *_) in merged.items())
    assert all(bytes(r.value).split(b";")[0] == bytes(r.key) for r in got)


def test_records_keyed_by_device(spark, base, inputs):
    expected = {position: (bytes(data).split(b";")[0], bytes(data)) for position, data, _ in inputs["topic"] if data is not None}
    got = streams.rekey_topic_by_device(spark, base).collect()
    assert {(r.source_partition, r.source_offset): (bytes(r.key), bytes(r.value)) for r in got} == expected
    assert len(got) == len(expected)


def test_endless_trips_of_shard_readings(spark, base, inputs):
    devices = defaultdict(list)
    for _, data, _ in inputs["shard"]:
        if isinstance(reading := parse(data), tuple):
            devices[reading[0]].append(reading[1:])
    got = {r.device_id: r for r in streams.shard_trip_tracking(spark, base).collect()}
    assert got.keys() == devices.keys() and len({r.trip_id for r in got.values()}) == len(got)
    for device, rows in devices.items():
        r, speeds = got[device], [v for _, v in rows]
        assert (r.num_events, r.speed_min, r.speed_max, r.status) == (len(rows), min(speeds), max(speeds), "RUNNING")
        assert (r.start_time, r.end_time) == (min(rows)[0], max(rows)[0])
        assert math.isclose(r.speed_avg, sum(speeds) / len(speeds))
