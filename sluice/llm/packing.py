"""Documents packed into token sequences of one length, online, by the sum of squares.

Each task packs its documents as they come. It keeps how many open sequences there are at
each fill level and puts a document where the sum of those counts' squares ends up
smallest, which keeps all levels in use and so leaves partners for whatever comes next. A
document longer than a sequence first fills whole ones; only its rest is placed. When the
input ends, the emptiest open sequences are cut up to fill the fullest, so a task pads one
sequence at most.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.encoding import encode_all
from sluice.tables import ship_package

LENGTH = 2048
TOKENIZER = "word_bpe_49k.json"
END_TOKEN = 1

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Finished sequences that are handed on together.
FLUSH = 2_000


class Packer:
    """Open sequences by fill level. A piece is (document, start, ids), the ids in four bytes each."""

    def __init__(self, length: int):
        self.length = length
        self.open: list[list[list[tuple]]] = [[] for _ in range(length)]
        self.levels = np.zeros(length + 1, np.int64)  # twice the number of open sequences
        self.levels[length] = -1  # a full one counts no more, which saves its old level's share
        self.full: list[list[tuple]] = []

    def add(self, document: tuple, ids: bytes) -> None:
        size, whole = len(ids) // 4, len(ids) // 4 // self.length * self.length
        for at in range(0, whole, self.length):
            self.full.append([(document, at, ids[4 * at : 4 * (at + self.length)])])
        rest = size - whole
        if not rest:
            return
        piece = (document, whole, ids[4 * whole :])
        reachable = self.levels[1 : self.length - rest + 1]
        growth = np.where(reachable > 0, self.levels[rest + 1 :] - reachable + 2, self.levels[rest] + 2)
        best = len(growth) - int(growth[::-1].argmin()) if len(growth) else 0  # the fullest of the best
        if best and reachable[best - 1] > 0 and growth[best - 1] <= self.levels[rest] + 1:
            sequence = self.open[best].pop()
            self.levels[best] -= 2
        else:
            best, sequence = 0, []
        self._keep(best + rest, [*sequence, piece])

    def _keep(self, level: int, sequence: list[tuple]) -> None:
        if level == self.length:
            self.full.append(sequence)
        else:
            self.open[level].append(sequence)
            self.levels[level] += 2

    def finish(self) -> None:
        """Close all open sequences, cutting the emptiest to fill the fullest."""
        left = [s for level in self.open for s in level]
        pieces = [piece for s in left[: len(left) // 2] for piece in s] if len(left) > 1 else []
        self.open = [[] for _ in range(self.length)]
        targets = left[len(left) // 2 :] if len(left) > 1 else left
        while targets or pieces:
            sequence = targets.pop() if targets else []
            room = self.length - sum(len(p[2]) for p in sequence) // 4
            while room and (pieces or targets):
                if not pieces:
                    pieces = targets.pop(0)
                document, start, ids = pieces.pop()
                sequence.append((document, start, ids[: 4 * room]))
                if len(ids) > 4 * room:
                    pieces.append((document, start + room, ids[4 * room :]))
                room -= min(room, len(ids) // 4)
            self.full.append(sequence)


def pack(documents: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END_TOKEN) -> DataFrame:
    """Pack the tokens of all ``documents`` (``doc_id, text``) into sequences of ``length``.

    One row per piece: ``ids`` (four bytes each, little-endian), which are the ``length``
    ids from ``start`` on of a document with ``doc_tokens``, and where they lie:
    ``sequence_id`` and ``offset``. A null or empty text is its end token alone. Repeated
    rows are packed each for itself; an empty table gives no rows.
    """
    ship_package(documents.sparkSession)

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, number = Packer(length), TaskContext.get().partitionId() << 32

        def closed() -> pd.DataFrame:
            nonlocal number
            rows = []
            for sequence in packer.full:
                offset = 0
                for (doc_id, tokens), start, ids in sequence:
                    rows.append((doc_id, start, len(ids) // 4, ids, tokens, number, offset))
                    offset += len(ids) // 4
                number += 1
            packer.full = []
            return pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")]).astype({"doc_id": "Int64"})

        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at : at + 500]
                for doc_id, ids in zip(some["doc_id"], encode_all(tokenizer, False, some["text"], end)):
                    packer.add((None if pd.isna(doc_id) else int(doc_id), len(ids) // 4), ids)
                if len(packer.full) >= FLUSH:
                    yield closed()
        packer.finish()
        yield closed()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(sequences, SCHEMA)


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all packed documents with a checksum in place of their ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(documents, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences."""
    return packed_pieces(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
