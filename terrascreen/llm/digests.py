"""SHA-256 of pieces that belong together, however many there are."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def ordered_sha256(pieces: DataFrame, key: str, order: str, piece: str, separator: str) -> DataFrame:
    """``key, sha256``: the digest of each key's pieces in ``order``, joined by ``separator``.

    Rows are sorted and read one after the other, so a key of any size takes no more memory than a small one.
    A null piece is left out; a null key is a key like any other. Rows with equal order should be equal.
    """
    rows = pieces.select(F.col(key).alias("key"), F.col(order).alias("order"), F.col(piece).alias("piece"))
    rows = rows.repartition("key").sortWithinPartitions("key", "order").drop("order")
    schema = pa.schema([("key", pa.string()), ("sha256", pa.string())])
    mark = separator.encode()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, started = None, None, False
        for batch in batches:
            done = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if digest is None or name != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest, started = name, hashlib.sha256(), False
                if text is not None:
                    digest.update((mark if started else b"") + text.encode())
                    started = True
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*done, strict=True)], schema=schema)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.string()), pa.array([digest.hexdigest()])], schema=schema)

    out = rows.withColumn("key", F.col("key").cast("string")).mapInArrow(digests, "key string, sha256 string")
    return out.select(F.col("key").cast(pieces.schema[key].dataType).alias(key), "sha256")
