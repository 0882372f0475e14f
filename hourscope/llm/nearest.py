"""Nearest neighbours by largest inner product, from one-bit codes with exact reranking.

All vectors are turned by one random rotation and keep one bit per dimension:
the sign.  With a correction scalar per vector the packed bits give an
unbiased estimate of any inner product, and a bound on its error.  A vector is
compared exactly only where its bound reaches the scores of the most promising
vectors.  Blocks of vectors are dealt over slots, and every block of queries
visits every slot; a slot gives each query's best among its vectors, and the
best of all slots are its neighbours.  So each vector moves once, and a task
holds no more than the blocks of one slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, Window

from hourscope.llm.storage import stored
from hourscope.session import ship_package

#: Vectors and queries in a block, and blocks of vectors in a slot on average.
BLOCK_VECTORS, BLOCK_QUERIES, SLOT_BLOCKS = 8192, 512, 8
#: Width of the error bound in standard deviations of the estimate.
BOUND = 3.0


def rotation(dim: int) -> np.ndarray:
    """The same random rotation on every machine."""
    q, r = np.linalg.qr(np.random.Generator(np.random.PCG64(dim)).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, and for each vector the scale and the error of estimates made from them."""
    dim = vectors.shape[1]
    size = np.linalg.norm(vectors, axis=1)
    turned = (vectors / size[:, None]) @ rotation(dim)
    match = np.abs(turned).sum(axis=1) / np.sqrt(dim)  # inner product of a vector with its own code
    error = np.sqrt(np.maximum(0, 1 - match**2)) / match / np.sqrt(max(1, dim - 1))
    return np.packbits(turned > 0, axis=1), size / match / np.sqrt(dim), size * error


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  codes: tuple[np.ndarray, np.ndarray, np.ndarray], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every query's ``k`` best vectors of one block: query id, ids, inner products."""
    dim = vectors.shape[1]
    bits, scale, error = codes
    signs = np.unpackbits(bits, axis=1, count=dim).astype(np.float32) * 2 - 1
    estimates = ((queries @ rotation(dim)).astype(np.float32) @ signs.T) * scale.astype(np.float32)
    for query, own, estimate, length in zip(queries, query_ids, estimates, np.linalg.norm(queries, axis=1)):
        chosen = np.arange(len(ids))
        if len(ids) > k + 1:  # one more than k: the query itself may be here
            likely = np.argpartition(estimate, len(ids) - k - 1)[len(ids) - k - 1:]
            likely = likely[ids[likely] != own]  # at least k others, so k vectors reach the lowest of their scores
            sure = (vectors[likely] * query).sum(axis=1).min()
            chosen = np.union1d(likely, np.flatnonzero(estimate + (BOUND * length) * error >= sure))
        chosen = chosen[ids[chosen] != own]
        scores = (vectors[chosen] * query).sum(axis=1)
        order = np.lexsort((ids[chosen], -scores))[:k]
        yield own, ids[chosen][order], scores[order]


def as_matrix(column: pa.Array, dim: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, dim)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row of ``vectors`` where ``is_query`` holds.

    Candidates are all rows but those with the query's id.  Returns query_id,
    rank (from 1), vec_id and score (in double precision), nearest first, ties
    to the smaller id; fewer than ``k`` rows if there are fewer candidates.
    Rows with a null id, and vectors that are null, empty, zero or hold null or
    non-finite components, take no part; vectors of different lengths are not
    compared; repeated rows are one; other columns are left out.
    """
    ship_package(vectors.sparkSession)
    value = F.col(vector_col).cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = (vectors.where(F.col(id_col).isNotNull() & F.coalesce(sound, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("id"), value.alias("value"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
            .dropDuplicates(["id"]))

    def blocks(size: int, encoded: bool):
        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting: dict[int, list] = {}

            def block(dim: int) -> pa.RecordBatch:
                held = waiting.pop(dim)
                matrix = np.array([x[1] for x in held], np.float64)
                row = {"dim": [dim], "ids": [np.array([x[0] for x in held], np.int64).tobytes()], "data": [matrix.tobytes()]}
                if encoded:
                    row |= {name: [part.tobytes()] for name, part in zip(("bits", "scale", "error"), encode(matrix))}
                return pa.RecordBatch.from_pydict(row)

            for batch in batches:
                for i, v in zip(batch.column(0).to_pylist(), batch.column(1)):
                    dim = len(v)
                    waiting.setdefault(dim, []).append((i, v.values.to_numpy()))
                    if len(waiting[dim]) >= size:
                        yield block(dim)
            for dim in list(waiting):
                yield block(dim)
        return build

    base = "dim bigint, ids binary, data binary"
    rows = stored(rows, "sound-vectors")
    index = stored(rows.select("id", "value").mapInArrow(blocks(BLOCK_VECTORS, True), f"{base}, bits binary, scale binary, error binary")
                   .withColumn("block", F.monotonically_increasing_id()), "one-bit-index")
    asked = stored(rows.where("is_query").select("id", "value").mapInArrow(blocks(BLOCK_QUERIES, False), base), "query-blocks")
    # Block ids count up within each task that built them; taking the tasks in turn numbers the blocks almost without gaps.
    task, within = F.shiftright("block", 33), F.col("block").bitwiseAND((1 << 33) - 1)
    count, tasks = index.agg(F.count(F.lit(1)), F.coalesce(F.max(task), F.lit(0)) + 1).first()
    slots = max(2 * vectors.sparkSession.sparkContext.defaultParallelism, -(-count // SLOT_BLOCKS))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every slot's vectors come first and wait for the queries."""
        slot, waiting = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["slot"] != slot:
                    slot, waiting = row["slot"], []
                dim, ids = row["dim"], np.frombuffer(row["ids"], np.int64)
                matrix = np.frombuffer(row["data"], np.float64).reshape(-1, dim)
                if not row["asks"]:
                    codes = (np.frombuffer(row["bits"], np.uint8).reshape(len(ids), -1), np.frombuffer(row["scale"]), np.frombuffer(row["error"]))
                    waiting.append((dim, matrix, ids, codes))
                    continue
                found = [x for size, *block in waiting if size == dim for x in best_of_block(matrix, ids, *block, k)]
                if found:
                    query = np.repeat([x[0] for x in found], [len(x[1]) for x in found])
                    near, score = np.concatenate([x[1] for x in found]), np.concatenate([x[2] for x in found])
                    order = np.lexsort((near, -score, query))
                    order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
                    yield pa.RecordBatch.from_pydict({"query_id": query[order], "vec_id": near[order], "score": score[order]})

    dealt = index.withColumns({"slot": ((within * tasks + task) % slots).cast("int"), "asks": F.lit(False)}).drop("block")
    visits = asked.withColumns({"slot": F.explode(F.sequence(F.lit(0), F.lit(slots - 1))), "asks": F.lit(True)})
    meetings = dealt.unionByName(visits, allowMissingColumns=True).repartitionById(slots, "slot").sortWithinPartitions("slot", "asks")
    best = meetings.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
