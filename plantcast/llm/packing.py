"""Packing documents into training sequences by the sum-of-squares rule.

A piece goes to the open sequence that leaves the squared counts of open sequences per
remaining gap smallest, which keeps many different gaps available for later pieces.
Pieces are packed in groups, longest first, one Spark partition a group.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.llm.storage import stored
from plantcast.llm.tokens import worker_encoder

PIECES_PER_GROUP = 20_000


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = False,
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """Pieces of at most ``capacity`` ids: each document's ids, then ``end_id``.

    Only documents longer than ``capacity`` are cut. Returns doc_id, piece (from 0),
    start (ids of the document before the piece), length, ids_crc32, and with
    ``keep_ids`` the ids as little-endian unsigned 32-bit bytes. A null or empty text
    gives one piece holding the end id; repeated rows give repeated pieces. Pieces have
    their document's ``order_cols``, which are whole numbers.
    """
    fields = ["doc_id bigint", "piece int", "start bigint", "length bigint", "ids_crc32 bigint"]
    fields += ["ids binary"] * keep_ids + [f"{c} bigint" for c in order_cols]

    def cut(batches):
        import pyarrow as pa

        encoder, width = worker_encoder(tokenizer_path), 4 * capacity
        for batch in batches:
            rows: list[tuple] = []
            doc_ids, texts, *order = batch.columns
            order = [c.to_pylist() for c in order]
            encoded = encoder.encode(texts, end_id)
            for i, (doc_id, ids) in enumerate(zip(doc_ids.to_pylist(), encoded, strict=True)):
                places = tuple(c[i] for c in order)
                ids = ids.as_py()
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, part, *places) if keep_ids else (*row, *places))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            types += [pa.binary()] * keep_ids + [pa.int64()] * len(order)
            columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=[f.split()[0] for f in fields],
            )

    order = [F.col(c).cast("bigint") for c in order_cols]
    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"), *order)
    return texts.mapInArrow(cut, ", ".join(fields))


def sum_of_squares(lengths, capacity: int):
    """Bin and offset of each length, placed in the given order.

    Among open bins with room, the one whose use leaves the sum of squared bin counts
    per gap smallest; the smaller gap on ties. A new bin opens only when none has room.
    """
    import numpy as np

    count = np.zeros(capacity + 1, np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths):
        here = count[size:capacity]
        if size < capacity and here.any():
            change = 1 - 2 * here
            change[1:] += 2 * count[1 : capacity - size] + 1
            gap = size + int(np.where(here > 0, change, np.iinfo(np.int64).max).argmin())
            count[gap] -= 1
            chosen = open_bins[gap].pop()
        else:
            gap, chosen, used = capacity, used, used + 1
        bins[i], offsets[i] = chosen, capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_bins[gap - size].append(chosen)
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = 2048, order_cols: Sequence[str] = ()) -> DataFrame:
    """Adds sequence_id and offset to rows with a ``length`` from 1 to ``capacity``.

    Rows are stored once, dealt evenly into groups of about 20,000 whatever their keys,
    and packed within each group, so a group wastes at most a few open sequences. Other
    columns are carried along; an empty input gives an empty result.

    With ``order_cols``, a group is a stretch of that order, and ascending sequence ids
    follow the order of the pieces that begin the sequences. The result lacks these columns.
    """
    rows = stored(pieces, "pieces")
    groups = max(1, -(-rows.count() // PIECES_PER_GROUP))

    def pack(batches):
        import numpy as np
        import pyarrow as pa

        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        lengths = table.column("length").to_numpy()
        order = np.argsort(-lengths, kind="stable")
        bins, offsets = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        bins[order], offsets[order] = sum_of_squares(lengths[order].tolist(), capacity)
        if order_cols:
            in_order = np.lexsort([table.column(c).to_numpy() for c in reversed(order_cols)])
            begun = bins[in_order][offsets[in_order] == 0]
            bins = np.argsort(begun)[bins]
        bins += TaskContext.get().partitionId() << 32
        table = table.append_column("sequence_id", pa.array(bins))
        yield from table.append_column("offset", pa.array(offsets)).to_batches(10_000)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    if order_cols:  # the hash splits pieces of equal place, such as those without an id
        dealt = rows.repartitionByRange(groups, *order_cols, F.xxhash64(*rows.columns))
    else:
        dealt = rows.repartition(groups)
    packed = dealt.mapInArrow(pack, f"{kinds}, sequence_id bigint, offset bigint")
    return packed.drop(*order_cols)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, order_cols: Sequence[str] = (), **options
) -> DataFrame:
    """Tokenizes, cuts and packs documents; see ``token_pieces`` and ``pack_pieces``."""
    pieces = token_pieces(docs, tokenizer_path, capacity, order_cols=order_cols, **options)
    return pack_pieces(pieces, capacity, order_cols)
