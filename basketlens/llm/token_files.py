"""Encode documents into Arrow files of equal-length token sequences, and read them back.

A folder holds one pair of Arrow IPC files per partition of the documents:

- ``NAME.tokens.arrow``: record batches of fixed-size lists ``ids`` and ``mask``,
  one row for each sequence. Any sequence is a constant-offset slice of the
  memory-mapped file. The mask is false on the padding of the last sequence.
- ``NAME.docs.arrow``: ``id`` and ``n_tokens`` of the documents in that order,
  which cut the stream of ids back into documents.

Files go to the given folder through Arrow's file systems (local or shared
mounts, HDFS, object stores). Every task attempt writes under a name of its own
and only finished attempts enter the manifest, so a lost executor or a repeated
task leaves no wrong file in use.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm.pieces import PieceEncoder
from basketlens.llm.text import Slice, SpanHashes, find_pieces, slices
from basketlens.session import run_folder

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_ID = 2
#: Sequences in one record batch, and distinct pieces a task remembers before it starts afresh.
BATCH_SEQUENCES = 512
MEMORY_PIECES = 500_000

_MANIFEST = "part: int, name: string, documents: bigint, tokens: bigint"


def _encode(part: Slice, encode: PieceEncoder, known: dict[int, bytes], end_id: int, kind) -> tuple:
    """Ids of the slice's documents, each followed by ``end_id``, and their number by document."""
    pieces = find_pieces(part, with_space=False)
    hashes, at, which = np.unique(
        SpanHashes(part.data)(pieces.start, pieces.end), return_index=True, return_inverse=True
    )
    raw, keys = part.data.tobytes(), hashes.tolist()
    new = [i for i, key in enumerate(keys) if key not in known]
    start, end = pieces.start[at].tolist(), pieces.end[at].tolist()
    for i, ids in zip(new, encode([raw[start[i] : end[i]].decode() for i in new]), strict=True):
        known[keys[i]] = np.array(ids, kind).tobytes()
    coded = [known[key] for key in keys]
    flat = np.frombuffer(b"".join(coded), kind)
    sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // np.dtype(kind).itemsize
    if len(known) > MEMORY_PIECES:
        known.clear()

    begin = (np.cumsum(sizes) - sizes)[which]
    sizes = sizes[which]
    place = np.cumsum(sizes) - sizes
    ids = flat[np.arange(sizes.sum()) + np.repeat(begin - place, sizes)]
    cuts = np.concatenate([place, [len(ids)]])[pieces.first]
    lengths = np.diff(cuts) + 1
    ids = np.insert(ids, cuts[1:], np.array(end_id, kind))
    if len(odd := encode.whole_texts(part)):
        documents = np.split(ids, np.cumsum(lengths)[:-1])
        for doc in odd:
            text = raw[part.offsets[doc] : part.offsets[doc + 1]].decode()
            documents[doc] = np.array([*encode.full([text])[0], end_id], kind)
            lengths[doc] = len(documents[doc])
        ids = np.concatenate(documents)
    return ids, lengths


def read_sequence(path: str | os.PathLike, number: int) -> np.ndarray:
    """Ids of one sequence of a ``.tokens.arrow`` file, counted from 0, without its padding.

    The file is mapped into memory, and only the pages of this sequence are read.
    """
    with pa.memory_map(os.fspath(path)) as source:
        batch = ipc.open_file(source).get_batch(number // BATCH_SEQUENCES)
        row = batch.slice(number % BATCH_SEQUENCES, 1)
        ids, mask = (row[c].flatten().to_numpy(zero_copy_only=False) for c in ("ids", "mask"))
        return ids[mask]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | os.PathLike,
    end_id: int = END_ID,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``) in ascending ``doc_id`` order; return the manifest.

    The manifest has one row for each pair of files, stored as Parquet in
    ``folder``. A null text is encoded like an empty one, as ``end_id`` alone.
    Rows with equal ids stay next to each other; null ids come first. No rows
    give no files and an empty manifest. Ids take two bytes where the
    vocabulary allows, else four.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    largest = max(PieceEncoder(definition).vocabulary_size, end_id + 1)
    kind = np.uint16 if largest <= 1 << 16 else np.uint32
    item = pa.from_numpy_dtype(kind)
    schema = pa.schema({"ids": pa.list_(item, length), "mask": pa.list_(pa.bool_(), length)})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known, name = PieceEncoder(definition), {}, uuid.uuid4().hex
        store, root = fs.FileSystem.from_uri(folder)
        left, ids, lengths, total = np.zeros(0, kind), [], [], 0
        sink = writer = None
        size = length * BATCH_SEQUENCES

        def put(tokens: np.ndarray) -> None:
            rows = -(-len(tokens) // length)
            padded = np.zeros(rows * length, kind)
            padded[: len(tokens)] = tokens
            mask = pa.array(np.arange(rows * length) < len(tokens))
            lists = [pa.FixedSizeListArray.from_arrays(x, length) for x in (pa.array(padded), mask)]
            writer.write_batch(pa.record_batch([x.cast(f.type) for x, f in zip(lists, schema)], schema=schema))

        for batch in batches:
            if writer is None:
                sink = store.open_output_stream(f"{root}/{name}.tokens.arrow")
                writer = ipc.new_file(sink, schema)
            ids.append(batch.column("doc_id"))
            for part in slices(batch.column("text")):
                found, sizes = _encode(part, encode, known, end_id, kind)
                lengths.append(sizes)
                total += len(found)
                left = np.concatenate([left, found])
                while len(left) >= size:
                    put(left[:size])
                    left = left[size:]
        if writer is None:
            return
        if len(left):
            put(left)
        writer.close()
        sink.close()
        counts = np.concatenate(lengths)
        table = pa.table({"id": pa.chunked_array(ids), "n_tokens": pa.array(counts, pa.int64())})
        with store.open_output_stream(f"{root}/{name}.docs.arrow") as out, ipc.new_file(out, table.schema) as docs_out:
            docs_out.write_table(table)
        row = {"part": [TaskContext.get().partitionId()], "name": [name], "documents": [len(counts)], "tokens": [total]}
        yield pa.RecordBatch.from_pydict(
            row, pa.schema({"part": pa.int32(), "name": pa.string(), "documents": pa.int64(), "tokens": pa.int64()})
        )

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """Per document, from the files alone: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """
    # One row for each pair of files, far fewer than documents: a single ordered window is small.
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    files = manifest.select("name", before.alias("before"))
    files = files.repartition(max(1, manifest.count()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        opened = (lambda p: pa.memory_map(p)) if isinstance(store, fs.LocalFileSystem) else store.open_input_file
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with opened(f"{root}/{name}.docs.arrow") as file:
                    docs = ipc.open_file(file).read_all().combine_chunks()
                counts = docs["n_tokens"].to_numpy()
                ends = np.cumsum(counts)
                sums = np.zeros(len(counts), np.int64)
                with opened(f"{root}/{name}.tokens.arrow") as file:
                    tokens, doc, at = ipc.open_file(file), 0, 0
                    for k in range(tokens.num_record_batches):
                        ids = tokens.get_batch(k).column("ids").flatten().to_numpy().astype("<u4")
                        low = 0
                        while doc < len(counts) and low < len(ids):
                            high = min(int(ends[doc]) - at, len(ids))
                            sums[doc] = zlib.crc32(ids[low:high], int(sums[doc]))
                            low = high
                            doc += at + high == ends[doc]
                        at += len(ids)
                columns = [docs["id"].combine_chunks(), pa.array(start + ends - counts), pa.array(counts), pa.array(sums)]
                table = pa.Table.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])
                yield from table.to_batches(max_chunksize=10_000)

    return files.mapInArrow(read, f"doc_id: {id_type}, start: bigint, n_tokens: bigint, ids_crc32: bigint")


def token_file_report(docs: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Encode ``docs`` into a fresh folder below the shared one and report each document from its files."""
    folder = run_folder(docs.sparkSession, "token-files")
    manifest = write_token_files(docs, folder, tokenizer_path)
    return read_token_files(manifest, folder, dict(docs.dtypes)["doc_id"])
