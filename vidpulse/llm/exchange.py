"""Fixed-width records sent between tasks by the hash of a key.

Tasks pack numpy records into one binary value per receiving part, which costs
Spark far less than a row per record.  Senders combine records of equal keys
first, so a key that occurs in every document reaches its part once per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK_RECORDS = 1 << 20
_SCHEMA = pa.schema([("part", pa.int32()), ("kind", pa.int32()), ("records", pa.binary())])


def part_count(df: DataFrame) -> int:
    """Receiving parts: in proportion to the session's shuffle partitions, which grow with the data."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def chunks(records: Iterator[np.ndarray], limit: int = CHUNK_RECORDS) -> Iterator[np.ndarray]:
    """Joins small arrays of records until they hold about `limit`."""
    held, size = [], 0
    for found in records:
        held.append(found)
        size += len(found)
        if size >= limit:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def deal(records: np.ndarray, key: str, parts: int, kind: int = 0) -> pa.RecordBatch:
    """One row per part that gets any of the records, chosen by the hash in column `key`."""
    part = (records[key].view(np.uint64) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    records, part = records[order], part[order]
    cuts = np.flatnonzero(np.diff(part)) + 1
    begins = np.append(0, cuts)[: len(records)]
    packed = [records[i:j].tobytes() for i, j in zip(begins, np.append(cuts, len(records)))]
    return pa.RecordBatch.from_arrays([pa.array(part[begins], pa.int32()), pa.array([kind] * len(packed), pa.int32()), pa.array(packed, pa.binary())], schema=_SCHEMA)


def received(group: pa.Table, dtype: np.dtype, kind: int = 0) -> np.ndarray:
    packed = [r for k, r in zip(group["kind"].to_pylist(), group["records"].to_pylist()) if k == kind]
    return np.frombuffer(b"".join(packed), dtype)


def exchange(df: DataFrame, send: Callable, receive: Callable, schema: str) -> DataFrame:
    """`send` turns batches of rows into dealt records; `receive` gets all of one part at once."""
    sent = df.mapInArrow(send, "part int, kind int, records binary")
    return sent.groupBy("part").applyInArrow(receive, schema)
