"""Record batches from rows, for functions that Spark maps over Arrow data."""

from __future__ import annotations

import pyarrow as pa

_KINDS = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}


def record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows in the order of a schema such as ``"doc_id long, text string"``."""
    names, kinds = zip(*(field.split() for field in schema.split(", ")), strict=True)
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, _KINDS[k]) for c, k in zip(columns, kinds, strict=True)], names)
