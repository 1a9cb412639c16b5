"""Packing documents into training sequences of a fixed number of tokens.

Texts are tokenised in one narrow pass and only longer ones are cut. What is
packed afterwards are small rows of lengths: they are dealt over partitions of
bounded size, and each partition is packed by best-fit decreasing. Lower
bounds from dual feasible functions (those of Martello and Toth, and of Fekete
and Schepers) certify how few sequences a partition could need. A partition at
its bound gives up only its emptiest sequence, one with a gap more of them, but
never more rows than its share of the next partition. The documents of those
sequences are exchanged between partitions and packed again, until one
partition of bounded size holds all that is left over.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.scratch import Scratch

SEQUENCE_TOKENS = 2048
END_ID = 0
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_GROUP_ROWS = 100_000  # rows packed in one task
_MERGE = 16  # partitions whose leftovers meet in one partition of the next round
_FRACTIONS = 32  # down to which part of a sequence lengths are rounded for the bound
_FLUSH_TOKENS = 2_000_000


@cache
def _encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as whole:
        special = {token["content"]: token["id"] for token in json.load(whole)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(text: str | None, ranks_path: str) -> np.ndarray:
    """Token ids of one text. Strings of special tokens, which the tokenizer's
    JSON file beside the ranks lists, get the ids of these tokens."""
    return np.asarray(_encoding(ranks_path).encode_to_numpy(text, allowed_special="all") if text else [], "<u4")


def tokenize_pieces(df: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(id_col, piece, start, length, ids)``: every text's token ids and an
    end mark, as little-endian 32-bit numbers in ``ids``.

    A text of up to ``size`` tokens stays whole. A longer one is cut into
    pieces of ``size``, the first of which may be shorter. A null text counts
    as empty and yields the end mark alone.
    """
    id_type = df.schema[id_col].dataType
    columns = f"`{id_col}` {id_type.simpleString()}, piece int, start long, length long, ids binary"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, int, bytes]] = []
            held = 0

            def flush() -> pa.RecordBatch:
                row, piece, start, length, ids = zip(*rows)
                return pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row, pa.int64())),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=[id_col, "piece", "start", "length", "ids"],
                )

            for row, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py(), ranks_path), np.uint32(END_ID)).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                rows += [(row, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                held += len(ids)
                if held > _FLUSH_TOKENS:
                    yield flush()
                    rows, held = [], 0
            if rows:
                yield flush()

    return df.select(id_col, text_col).mapInArrow(pieces, columns)


def lower_bound(lengths: np.ndarray, size: int) -> int:
    """Fewest sequences that ``lengths`` could fit in: the best bound over two
    families of dual feasible functions. One rounds lengths above ``size - cut``
    up to ``size`` and lengths below ``cut`` down to nothing. The other rounds
    to ``k``-ths of a sequence: of lengths over a quarter, only three fit."""
    counts = np.bincount(lengths, minlength=size + 1)[: size + 1].astype(np.int64)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(size + 1))
    cuts = np.arange(size // 2 + 1)
    large = number[-1] - number[size - cuts]
    middle = total[size - cuts] - np.where(cuts > 0, total[cuts - 1], 0)
    best = int((-(-(large * size + middle) // size)).max())
    for k in range(1, _FRACTIONS + 1):
        parts, over = np.divmod((k + 1) * np.arange(size + 1), size)
        weights = np.where(over == 0, k * np.arange(size + 1), parts * size)
        best = max(best, -int(-(counts @ weights) // (k * size)))
    return best


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the sequence and offset of each length, and how
    many tokens each sequence has left. Empty room is looked up in a bit set,
    so the work per document does not grow with the number of sequences."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    room_bits, left = 0, []
    for row in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[row])
        fitting = room_bits >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                room_bits ^= 1 << room
        else:
            room, chosen = size, len(left)
            left.append(size)
        sequence[row], offset[row] = chosen, size - room
        left[chosen] = room - need
        if room > need:
            with_room[room - need].append(chosen)
            room_bits |= 1 << (room - need)
    return sequence, offset, np.array(left, np.int64)


def _packer(size: int, level: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    def pack_part(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy().astype(np.int64)
        sequence, offset, left = best_fit(lengths, size)
        settled = np.ones(len(left), bool)
        if not last:
            gap = len(left) - lower_bound(lengths, size)
            emptiest = np.argsort(-left, kind="stable")[: 1 + _MERGE * gap]
            rows = np.cumsum(np.bincount(sequence, minlength=len(left))[emptiest])
            settled[emptiest[: max(1, np.searchsorted(rows, _GROUP_ROWS // _MERGE, "right"))]] = False
        part = table.column("__part")[0].as_py()
        table = table.drop_columns(["__part"])
        table = table.append_column("sequence_id", pa.array((level << 56) + (part << 28) + sequence))
        return table.append_column("offset", pa.array(offset)).append_column("__settled", pa.array(settled[sequence]))

    return pack_part


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of
    ``size`` tokens as the bounds and exchanges reach.

    Needs a column ``length`` from 1 to ``size``; every row is placed once,
    repeated rows too, and the places in a sequence leave no gap. Other
    columns are carried along, so pass small ones.
    """
    scratch = Scratch(pieces.sparkSession)
    rest = scratch.keep(pieces.drop("sequence_id", "offset").withColumn("__deal", F.monotonically_increasing_id()))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields)
    parts = max(1, -(-rest.count() // _GROUP_ROWS))
    done, level = [], 0
    while True:
        last = parts == 1
        dealt = rest.withColumn("__part", F.pmod(F.xxhash64("__deal"), F.lit(parts)))
        packed = scratch.keep(
            dealt.groupBy("__part").applyInArrow(_packer(size, level, last), f"{fields}, sequence_id long, offset long, __settled boolean")
        )
        done.append(packed.where("__settled"))
        if last:
            break
        rest = packed.where("not __settled").drop("sequence_id", "offset", "__settled")
        parts, level = -(-parts // _MERGE), level + 1
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.drop("__deal", "__settled")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def pack_texts(df: DataFrame, ranks_path: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    pieces = tokenize_pieces(df, ranks_path or default_ranks(), size=size)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), size)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
