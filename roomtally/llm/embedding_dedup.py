"""Near-duplicate vectors: links by cosine within a label, found cell by cell.

Spherical k-means, fitted on a bounded sample, cuts the vectors of a large label into cells.  Every
vector has a home cell, and it also visits each cell that a partner could call home: those whose
border lies within the angle of the threshold.  So a pair is found in the home cell of each of the two,
and no pair is missed.  In a cell, blocks of vectors are multiplied with each other.  Equal vectors are
one row with a count, and a block returns counts and one link a vector, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.llm.components import connected_components
from roomtally.llm.tables import checkpointed, read_corpus

COSINE = 0.98
# Vectors in a cell, about, and in a block; a cell of more blocks multiplies each with each.
CELL_VECTORS, BLOCK_VECTORS = 4_000, 4_000
# Bounds on what the driver sees: sampled vectors, and cell centres over all labels.
SAMPLE_VECTORS, MAX_CELLS = 40_000, 2_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one; scaled first, so that no square is too large or too small."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column of equally long lists."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """``cells`` unit centres for unit ``vectors``."""
    centres = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)]
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        filled = np.linalg.norm(sums, axis=1) > 1e-9
        centres = np.where(filled[:, None], sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9), centres)
    return centres


def visited_cells(vectors: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's home cell, and a mask of the cells that a partner at ``cosine`` may live in."""
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    gaps = np.linalg.norm(centres[home][:, None] - centres[None], axis=2)
    reach = near.max(axis=1, keepdims=True) - near <= np.sqrt(1 - cosine**2) * gaps + 1e-9
    reach[np.arange(len(home)), home] = True
    return home, reach


def fit_cells(vectors: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Centres by (label, dimensions), for the labels that need more than one cell."""
    sizes = vectors.groupBy("label", "dims").count().where(F.col("count") > CELL_VECTORS)
    large = {(r[0], r[1]): r[2] for r in sizes.orderBy(F.desc("count"), "label", "dims").limit(MAX_CELLS // 2).collect()}
    total = sum(large.values())
    if not total:
        return {}
    share = min(1.0, SAMPLE_VECTORS / total)
    picked = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < round(share * 1_000_000))
    wanted = vectors.sparkSession.createDataFrame(list(large), "label long, dims int")
    sample = picked.join(F.broadcast(wanted), ["label", "dims"]).select("label", "dims", "vector").limit(2 * SAMPLE_VECTORS).toPandas()
    centres = {}
    for key, group in sample.groupby(["label", "dims"]):
        cells = min(-(-large[key] // CELL_VECTORS), max(2, MAX_CELLS * large[key] // (2 * total)), len(group))
        centres[key] = spherical_kmeans(_unit(np.stack(group.vector).astype(np.float64)), cells)
    return centres


def assign_cells(vectors: DataFrame, centres: dict[tuple[int, int], np.ndarray], cosine: float) -> DataFrame:
    """A row for each vector in each cell it visits; ``home`` marks its own cell."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.column_stack([batch.column("label").to_numpy(), batch.column("dims").to_numpy()])
            for key in np.unique(keys, axis=0):
                rows = np.flatnonzero((keys == key).all(axis=1))
                own = batch.take(pa.array(rows))
                at, cells, home = np.arange(len(rows)), np.zeros(len(rows), int), np.zeros(len(rows), int)
                if tuple(key) in centres:
                    home, reach = visited_cells(_unit(_matrix(own.column("vector"))), centres[tuple(key)], cosine)
                    at, cells = np.nonzero(reach)
                spread = own.take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [*spread.columns, pa.array(cells, pa.int32()), pa.array(home[at] == cells)], [*spread.schema.names, "cell", "home"]
                )

    return vectors.mapInArrow(assign, "label long, dims int, id long, copies long, vector array<double>, cell int, home boolean")


def _join_blocks(cosine: float):
    """Multiply the visitors of a block with the residents of another."""

    def join(block: pa.Table) -> pa.Table:
        side = block.column("side").to_numpy()
        ids, copies = block.column("id").to_numpy(), block.column("copies").to_numpy()
        vectors = _unit(_matrix(block.column("vector").combine_chunks()))
        visitors, residents = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if not len(visitors) or not len(residents):
            return pa.table({"id": pa.array([], pa.int64()), "n_links": pa.array([], pa.int64()), "hub": pa.array([], pa.int64())})
        same = ids[visitors][:, None] == ids[residents][None]
        linked = (vectors[visitors] @ vectors[residents].T >= cosine) & ~same
        counts = linked @ copies[residents]
        joined, left, right = linked | same, ids[visitors].copy(), ids[residents].copy()
        while True:  # the smallest id spreads along the links
            low = np.minimum(left, np.where(joined, right[None], left[:, None]).min(axis=1))
            high = np.minimum(right, np.where(joined, low[:, None], right[None]).min(axis=0))
            if (low == left).all() and (high == right).all():
                break
            left, right = low, high
        return pa.table(
            {
                "id": np.concatenate([ids[visitors], ids[residents]]),
                "n_links": np.concatenate([counts, np.zeros(len(residents), np.int64)]),
                "hub": np.concatenate([left, right]),
            }
        )

    return join


def near_duplicate_vectors(
    rows: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two vectors link when their labels are equal and not null and their cosine, in double precision,
    is at least ``cosine``.  Vectors that are null or all zero, or hold a null, NaN or infinite
    number, link with nothing, nor do vectors of different lengths.  Rows without an id are left
    unlinked, with a null component, and are kept.
    """
    vector = F.col(vector_col).cast("array<double>")
    strange = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull() & ~strange & F.exists(vector, lambda x: x != 0)
    keyed = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.when(usable, F.col(label_col).cast("long")).alias("label"),
        F.when(usable, vector).alias("vector"),
        F.when(usable, F.xxhash64(vector)).alias("key_a"),
        F.when(usable, F.hash(vector)).alias("key_b"),
    )
    keys = ["label", "key_a", "key_b"]
    classes = checkpointed(
        keyed.where("vector is not null")
        .groupBy(*keys)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    )
    vectors = classes.select("label", F.size("vector").alias("dims"), F.col("first_id").alias("id"), "copies", "vector")
    placed = checkpointed(assign_cells(vectors, fit_cells(vectors), cosine))

    cell = ["label", "dims", "cell"]
    blocks = placed.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("long").alias("blocks"))
    numbered = placed.join(blocks, cell).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = [*cell, "visitors", "residents", "id", "copies", "vector", "side"]
    visiting = numbered.withColumn("residents", every).withColumn("visitors", F.col("own")).withColumn("side", F.lit(0))
    resident = numbered.where("home").withColumn("visitors", every).withColumn("residents", F.col("own")).withColumn("side", F.lit(1))
    met = checkpointed(
        visiting.select(*columns)
        .union(resident.select(*columns))
        .groupBy(*cell, "visitors", "residents")
        .applyInArrow(_join_blocks(cosine), "id long, n_links long, hub long")
    )
    links = met.groupBy("id").agg(F.sum("n_links").alias("others"))
    components = connected_components(met.where("id != hub"), "id", "hub", "first_id", "component")
    described = (
        classes.drop("vector")
        .join(links.withColumnRenamed("id", "first_id"), "first_id", "left")
        .join(components, "first_id", "left")
        .select(*keys, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component"))
    )
    component = F.coalesce("component", "id")
    return keyed.drop("vector").join(described, keys, "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its links, its group, and whether it stands for the group."""
    return near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
