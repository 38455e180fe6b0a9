"""A stream source for recorded responses of an aircraft feed.

A response is a JSON document with the time of a poll and the list of aircraft
states polled then.  Each lies in a file of its own, named so that names sort by
time.  The stream's position is the last name that was handed out, and Spark
keeps it in the checkpoint.

    spark.dataSource.register(RecordedPolls)
    spark.readStream.format("recorded_polls").load(folder)
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator, Sequence

from pyarrow import fs
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tessera.sources.tables import SCHEMAS

SUFFIX = ".json"
#: Responses that one task reads.
TASK_RESPONSES = 1000


class Responses(InputPartition):
    """Names of the responses for one task."""

    def __init__(self, names: Sequence[str]) -> None:
        super().__init__(None)
        self.names = names


class PollReader(DataSourceStreamReader):
    """Hands out the responses of ``folder`` in order of their names."""

    def __init__(self, folder: str, schema: T.StructType) -> None:
        self.folder, self.schema = folder, schema

    def _place(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder if ":/" in self.folder else f"file://{self.folder}")

    def _names(self) -> list[str]:
        files, path = self._place()
        found = files.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return sorted(f.base_name for f in found if f.base_name.endswith(SUFFIX))

    def initialOffset(self) -> dict:
        return {"last": ""}

    def latestOffset(self) -> dict:
        return {"last": max(self._names(), default="")}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        names = [n for n in self._names() if start["last"] < n <= end["last"]]
        return [Responses(names[i:i + TASK_RESPONSES]) for i in range(0, len(names), TASK_RESPONSES)]

    def read(self, partition: Responses) -> Iterator[tuple]:
        files, path = self._place()
        times = {f.name for f in self.schema if isinstance(f.dataType, T.TimestampNTZType)}
        for name in partition.names:
            with files.open_input_stream(f"{path}/{name}") as file:
                response = json.loads(file.read())
            for state in response["states"]:
                row = state | {"polled_at": response["time"]}
                yield tuple(dt.datetime.fromisoformat(v) if v is not None and f in times else v
                            for f, v in ((f, row.get(f)) for f in self.schema.fieldNames()))


class RecordedPolls(DataSource):
    """The source "recorded_polls"; ``load`` takes the folder of the responses."""

    @classmethod
    def name(cls) -> str:
        return "recorded_polls"

    def schema(self) -> T.StructType:
        return SCHEMAS["flight_states"]

    def streamReader(self, schema: T.StructType) -> PollReader:
        return PollReader(self.options["path"], schema)
