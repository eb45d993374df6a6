"""The shard source with a client over a folder: one text file of made-up records for each shard."""

import datetime as dt
import os
import sys

from pyspark import cloudpickle

from tripflow.schemas import ENVELOPE_COLUMNS
from tripflow.sources.envelope import shard_envelope
from tripflow.sources.shards import shard_stream
from tripflow.streaming.runner import drain

cloudpickle.register_pickle_by_value(sys.modules[__name__])
T = dt.datetime(2026, 3, 2, 10)


class FolderClient:
    def __init__(self, folder):
        self.folder = folder

    def _lines(self, shard):
        with open(os.path.join(self.folder, shard)) as file:
            return [(f"{i:056}", line) for i, line in enumerate(file.read().splitlines(), 1)]

    def last_positions(self):
        return {shard: lines[-1][0] for shard in os.listdir(self.folder) if (lines := self._lines(shard))}

    def records(self, shard, after, upto):
        for number, line in self._lines(shard):
            if after < number <= upto:
                yield number, "key", line.encode(), T


def _add(folder, shard, *lines):
    with open(os.path.join(folder, shard), "a") as file:
        file.writelines(f"{line}\n" for line in lines)


def test_each_shard_goes_on_from_its_own_position(spark, tmp_path):
    folder = str(tmp_path / "shards")
    os.mkdir(folder)
    batches = []

    def run():
        def sink(batch, _):
            rows = [(r.partition, int(r.offset), bytes(r.value).decode()) for r in batch.collect()]
            if rows:
                batches.append(sorted(rows))

        stream = shard_envelope(shard_stream(spark, lambda: FolderClient(folder), "vehicles"))
        assert stream.columns == ENVELOPE_COLUMNS
        drain(stream, str(tmp_path / "checkpoint"), sink)

    _add(folder, "a", "a1", "a2")
    _add(folder, "b", "b1")
    _add(folder, "none")
    run()
    _add(folder, "a", "a3")
    _add(folder, "c", "c1")
    run()
    run()
    assert batches == [[("a", 1, "a1"), ("a", 2, "a2"), ("b", 1, "b1")], [("a", 3, "a3"), ("c", 1, "c1")]]
