"""Best-fit packing of documents into training sequences of a fixed length.

Documents are sorted by length and matched in bulk: one step places all
documents of a length, longest first, into the open sequences whose gap fits
most tightly, and then into new ones.  A step only needs to know how many
documents have that length and how many sequences have each gap, at most one
count per possible length.  Which document goes where follows from its rank
in the sorted order, so no two compete for a gap.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import ranked, saved
from .tokens import encoder

CAPACITY = 2048
END_ID = 0
#: Bytes of ids handed on at once.
BATCH_BYTES = 4 << 20


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, doc_id: str = "doc_id",
                 text: str = "text", with_ids: bool = False) -> DataFrame:
    """Token pieces of every text: its ids and a closing id 0, cut where longer than ``capacity``.

    ``start`` counts the ids of the document before the piece; ``ids`` holds
    the ids themselves when asked for.  A null text is empty.
    """
    rows = docs.select(doc_id, F.col(text).cast("binary").alias("text"))
    names = [doc_id, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    end, step = np.array([END_ID], dtype="<u4").tobytes(), 4 * capacity

    def packed(ids, found):
        row, piece, start, length, crc, parts = zip(*found) if found else [[]] * 6
        columns = [ids.take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                   *(pa.array(x, pa.int64()) for x in (start, length, crc))]
        if with_ids:
            flat = pa.array(np.frombuffer(b"".join(parts), dtype="<i4"))
            columns.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *length]), pa.int32()), flat))
        return pa.RecordBatch.from_arrays(columns, names=names)

    def run(batches):
        encode = encoder(tokenizer).ids
        for batch in batches:
            found, held = [], 0
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    found.append((row, piece, at // 4, len(part) // 4, crc32(part), part if with_ids else None))
                held += len(ids)
                if held > BATCH_BYTES:
                    yield packed(batch.column(0), found)
                    found, held = [], 0
            yield packed(batch.column(0), found)

    kinds = [F.lit(None).cast(k).alias(n) for n, k in zip(names[1:], ["int", "long", "long", "long", "array<int>"])]
    return rows.mapInArrow(run, rows.select(doc_id, *kinds).schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit-decreasing plan for ``counts`` documents of each length.

    Each entry (rank, length, sequence, per sequence, offset) places the
    documents from that rank on, in ascending order of length: so many in
    each sequence, one after the other from the offset.
    """
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, sequences), ascending
    plan, sequences, rank = [], 0, sum(counts.values())
    for length in sorted(counts, reverse=True):
        left = counts[length]
        rank -= left
        place = rank
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                gap, first, count = gaps.pop(at)
            else:
                per = capacity // length
                gap, first, count = capacity, sequences, -(-left // per)
                sequences += count
            per = gap // length
            full = min(count, left // per)
            taken = min(left, count * per)
            plan.append((place, length, first, per, capacity - gap))
            rest = taken - full * per
            for size, start, many in ((gap - per * length, first, full), (gap - rest * length, first + full, int(rest > 0)),
                                      (gap, first + full + (rest > 0), count - full - (rest > 0))):
                if many and size:
                    insort(gaps, (size, start, many))
            place += taken
            left -= taken
    return sorted(plan)


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each goes, without overlap or gap.

    Lengths must lie between 1 and ``capacity``.  ``order`` breaks ties of
    length and should identify a piece, for a repeatable result.
    """
    pieces = saved(pieces)
    counts = {r[length]: r["count"] for r in pieces.groupBy(length).count().collect()}
    entries = plan_sequences(counts, capacity) or [(0, 1, 0, 1, 0)]
    starts, sizes, firsts, per, offsets = np.array(entries, dtype=np.int64).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(rank):
        import pandas as pd
        ranks = rank.to_numpy()
        entry = np.searchsorted(starts, ranks, side="right") - 1
        nth = ranks - starts[entry]
        return pd.DataFrame({"sequence_id": firsts[entry] + nth // per[entry],
                             "offset": offsets[entry] + nth % per[entry] * sizes[entry]})

    return (ranked(pieces, [length, *order], "_rank").withColumn("_place", place("_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, doc_id: str = "doc_id",
                   text: str = "text", with_ids: bool = False) -> DataFrame:
    """Pack the tokens of all documents into as few sequences of ``capacity`` as best fit finds.

    Returns the columns of ``token_pieces`` with ``sequence_id`` and
    ``offset``.  Only documents longer than a sequence are cut.  Null and
    empty texts take one token; repeated rows and null ids are packed like
    any other; an empty table gives an empty result.
    """
    pieces = token_pieces(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), tokenizer, capacity,
                          with_ids=with_ids)
    return pack(pieces, ["doc_id", "piece"], capacity).withColumnRenamed("doc_id", doc_id)
