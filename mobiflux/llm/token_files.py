"""Token ids stored as Arrow stream files of equally long sequences.

Every record batch holds the same number of fixed-length sequences and masks, so
all its messages are equally long and sequence k lies at a computed place: a
memory map reads it without a copy. Documents follow each other without gaps;
the last sequence of a file is padded and its mask tells so. A small second file
lists the documents and their lengths.
"""

from __future__ import annotations

import uuid
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflux.llm.common import map_batches
from mobiflux.llm.encoding import encoder, in_parts
from mobiflux.session import stored

SEQUENCE = 1024  # ids per sequence
BATCH = 64  # sequences per record batch

_MANIFEST = "part int, path string, head long, stride long, n_docs long, n_ids long"


class SequenceWriter:
    """Writes ids to one file; ``head`` and ``stride`` locate each record batch in it."""

    def __init__(self, sink, dtype: str, sequence: int = SEQUENCE, batch: int = BATCH):
        self.sink, self.dtype, self.sequence, self.batch = sink, np.dtype(dtype), sequence, batch
        ids = pa.list_(pa.field("id", pa.from_numpy_dtype(self.dtype), nullable=False), sequence)
        mask = pa.list_(pa.field("real", pa.bool_(), nullable=False), sequence)
        self.schema = pa.schema([pa.field("ids", ids, nullable=False), pa.field("mask", mask, nullable=False)])
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.held, self.n_held, self.n_ids = [], 0, 0
        self.head, self.stride = 0, 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.dtype))
        self.n_held += len(ids)
        self.n_ids += len(ids)
        room = self.sequence * self.batch
        if self.n_held >= room:
            ready = np.concatenate(self.held)
            whole = len(ready) // room * room
            for start in range(0, whole, room):
                self._write(ready[start : start + room], room)
            self.held, self.n_held = [ready[whole:]], len(ready) - whole

    def _write(self, ids: np.ndarray, real: int) -> None:
        size = self.sequence * self.batch
        values = np.zeros(size, self.dtype)
        values[: len(ids)] = ids
        columns = [pa.array(values), pa.array(np.arange(size) < real)]
        lists = [pa.FixedSizeListArray.from_arrays(c, type=f.type) for c, f in zip(columns, self.schema, strict=True)]
        batch = pa.RecordBatch.from_arrays(lists, schema=self.schema)
        self.stream.write_batch(batch)
        if not self.stride:  # the first write also writes the schema
            self.stride = pa.ipc.get_record_batch_size(batch)
            self.head = self.sink.tell() - self.stride

    def close(self) -> None:
        if self.n_held:
            self._write(np.concatenate(self.held), self.n_held)
        self.stream.close()


class SequenceReader:
    """Random access to a written file; a memory-mapped source is read without copying."""

    def __init__(self, source, head: int, stride: int):
        self.source, self.head, self.stride = source, head, stride
        source.seek(0)
        self.schema = pa.ipc.read_schema(source)
        self.sequence = self.schema.field("ids").type.list_size

    def batch(self, number: int) -> pa.RecordBatch:
        self.source.seek(self.head + number * self.stride)
        return pa.ipc.read_record_batch(pa.ipc.read_message(self.source), self.schema)

    def ids(self, start: int, n: int) -> np.ndarray:
        """Ids ``start`` to ``start + n`` of the file."""
        if not n:
            return np.zeros(0, "<u4")
        parts, room = [], self.sequence * BATCH
        for number in range(start // room, (start + n - 1) // room + 1):
            values = self.batch(number)["ids"].values.to_numpy()
            parts.append(values[max(0, start - number * room) : start + n - number * room])
        return np.concatenate(parts)


def write_documents(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode all documents in ascending ``doc_id`` order into files under ``folder``; returns the manifest.

    One file per range of ids. A task that is run again writes a new file, and
    only the files that the manifest names count. NULL ids come first, equal ids
    follow each other by text, and a NULL or empty text consists of the end id.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(
        F.col("doc_id").asc_nulls_first(), "text"
    )
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        ids_of = encoder(tokenizer)
        small = max(ids_of.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name, n_docs, writer = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.arrow", 0, None
        with store.open_output_stream(f"{root}/{name}") as sink, store.open_output_stream(f"{root}/{name}.docs") as list_sink:
            writer, listing = SequenceWriter(sink, "<u2" if small else "<u4"), None
            for batch in batches:
                texts = batch["text"].to_pylist()
                lengths = []
                for piece in in_parts(texts, [len(t or "") for t in texts]):
                    encoded = [x + end for x in ids_of.encode(texts[piece])]
                    writer.add(np.frombuffer(b"".join(encoded), "<u4"))
                    lengths += [len(x) // 4 for x in encoded]
                found = pa.record_batch({"doc_id": batch["doc_id"], "n_ids": pa.array(lengths, pa.int64())})
                listing = listing or pa.ipc.new_stream(list_sink, found.schema)
                listing.write_batch(found)
                n_docs += len(texts)
            writer.close()
            if listing:
                listing.close()
        if n_docs:
            row = (part, name, writer.head, writer.stride, n_docs, writer.n_ids)
            yield {k: [v] for k, v in zip(("part", "path", "head", "stride", "n_docs", "n_ids"), row, strict=True)}

    return stored(map_batches(ordered, run, _MANIFEST), "token-manifest")


def _documents(folder: str, batches):
    store, root = fs.FileSystem.from_uri(folder)
    opened = pa.memory_map if isinstance(store, fs.LocalFileSystem) else store.open_input_file
    for row in (r for batch in batches for r in batch.to_pylist()):
        with opened(f"{root}/{row['path']}") as source, store.open_input_stream(f"{root}/{row['path']}.docs") as listing:
            reader, at = SequenceReader(source, row["head"], row["stride"]), 0
            for found in pa.ipc.open_stream(listing):
                lengths = found["n_ids"].to_pylist()
                for part in in_parts(lengths, [4 * n for n in lengths]):
                    ids = reader.ids(at, sum(lengths[part])).astype("<u4")
                    starts = np.cumsum([0, *lengths[part]])
                    yield {
                        "doc_id": found["doc_id"][part.start : part.stop],
                        "start": starts[:-1] + at + row["before"],
                        "ids": [ids[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)],
                    }
                    at += int(starts[-1])


def read_documents(manifest: DataFrame, folder: str, doc_id_type: str = "bigint") -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (little-endian unsigned 32-bit) from written files."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    spread = files.repartition(max(1, manifest.count()), "part")
    return map_batches(spread, partial(_documents, folder), f"doc_id {doc_id_type}, start long, ids binary")
