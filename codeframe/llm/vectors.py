"""Near-duplicate vectors by lattice hashing.

Random projections take a unit vector to two points of eight dimensions, whose nearest points of the E8
lattice name its cell.  A vector is filed in its own cell and looked up in its own and the nearest neighbouring
cells of several independent tables.  Every pair that meets is verified by cosine in double precision.

Cells get finer as the table grows, so a vector meets about as many others in a large table as in a small one,
and the number of tables follows from the recall wanted.  Only ids are shuffled to find the cells where anything
can meet; vectors travel to those alone.  Crowded cells are cut into blocks that are compared block by block, so
no task holds a whole cell.  A pair counts where it meets first, so links are counted without listing them.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from codeframe.llm.components import connected_components
from codeframe.llm.tables import materialize, read_table

PROBES = 4
MIN_RECALL = 0.985
MIN_COSINE = 0.95
CELL_ROWS = 2_000
SEED = 7


def nearest_points(y: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: whole or half-whole coordinates with an even sum."""

    def even(z):
        point = np.rint(z)
        off = z - point
        worst = np.abs(off).argmax(axis=1)
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        point[odd, worst[odd]] += np.where(off[odd, worst[odd]] >= 0, 1, -1)
        return point

    whole, half = even(y), even(y - 0.5) + 0.5
    closer = ((y - whole) ** 2).sum(axis=1) <= ((y - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def shortest_steps() -> np.ndarray:
    """The 240 steps from a lattice point to its nearest neighbours."""
    steps = [np.eye(8)[i] * s + np.eye(8)[j] * t for i, j in combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    steps += [np.array(s) for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(steps)


def cells(units: np.ndarray, tables: int, scale: float, probes: int = PROBES) -> np.ndarray:
    """Cell numbers of 32 bits, shape (rows, tables, 1 + probes); the first of each table is the vector's own cell."""
    steps, size = shortest_steps(), units.shape[1]
    out = np.empty((len(units), tables, 1 + probes), np.int32)
    for t in range(tables):
        random = np.random.default_rng([SEED, t, size])
        mix = random.integers(1, 1 << 62, size=(2, 8), dtype=np.int64) | 1
        number, far = np.full((len(units), 1), size, np.int64), np.zeros((len(units), 1))
        for half in range(2):
            y = units @ (random.normal(size=(size, 8)) * scale)
            own = nearest_points(y)
            gain = (y - own) @ steps.T
            near = np.argpartition(-gain, probes, axis=1)[:, :probes]
            points = np.concatenate([own[:, None], own[:, None] + steps[near]], axis=1)
            # How much farther than the nearest point a neighbour lies; its own cell comes first with nothing.
            further = np.concatenate([np.zeros((len(y), 1)), 2 - 2 * np.take_along_axis(gain, near, axis=1)], axis=1)
            with np.errstate(over="ignore"):
                named = ((points * 2).astype(np.int64) * mix[half]).sum(axis=2)
                number = (number[:, :, None] * mix[half, 0] + (named ^ (named >> 29))[:, None]).reshape(len(y), -1)
            far = (far[:, :, None] + further[:, None]).reshape(len(y), -1)
        best = 1 + np.argsort(far[:, 1:], axis=1, kind="stable")[:, :probes]
        number = np.concatenate([number[:, :1], np.take_along_axis(number, best, axis=1)], axis=1)
        out[:, t] = (number ^ (number >> 32)).astype(np.int32)
    return out


def _meet(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the own cell of each row of ``a`` is among the cells of the same row of ``b``."""
    return (a[:, :1] == b).any(axis=1)


def settings(rows: int, min_cosine: float = MIN_COSINE, min_recall: float = MIN_RECALL) -> tuple[int, float]:
    """Number of tables and scale of the projections for a table of ``rows`` vectors.

    A cell spans sixteen dimensions, so the scale grows with the sixteenth root of the rows.  Tables are added until
    ``min_recall`` of 4,000 made-up pairs at exactly ``min_cosine``, the hardest to find, meet.
    """
    apart = max(np.sqrt(max(2 - 2 * min_cosine, 0)), 0.05)
    scale = 0.55 * 0.316 / apart * (max(rows, 10_000) / 50_000) ** (1 / 16)
    random = np.random.default_rng(SEED)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in random.normal(size=(2, 4_000, 32)))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = min_cosine * a + np.sqrt(max(1 - min_cosine**2, 0)) * b / np.linalg.norm(b, axis=1, keepdims=True)
    tables = 8
    while True:
        at_a, at_b = cells(a, tables, scale), cells(b, tables, scale)
        met = np.stack([_meet(at_a[:, t], at_b[:, t]) | _meet(at_b[:, t], at_a[:, t]) for t in range(tables)])
        enough = np.flatnonzero(np.logical_or.accumulate(met).mean(axis=1) >= min_recall)
        if len(enough):
            return int(enough[0]) + 1, float(scale)
        tables *= 2


def _units(vectors: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors in double precision, one pair for each length of vector."""
    sizes, flat = np.diff(np.array(vectors.offsets)), np.array(vectors.flatten()).astype(np.float64)
    starts, out = np.cumsum(sizes) - sizes, []
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        x = flat[starts[at][:, None] + np.arange(size)]
        x /= np.abs(x).max(axis=1, keepdims=True)
        out.append((at, x / np.linalg.norm(x, axis=1, keepdims=True)))
    return out


def _spots(tables: int, scale: float):
    def rows(batches):
        for batch in batches:
            for lo in range(0, len(batch), 2_000):
                part = batch.slice(lo, 2_000)
                spots = np.empty((len(part), tables * (1 + PROBES)), np.int32)
                for at, units in _units(part.column("embedding")):
                    spots[at] = cells(units, tables, scale).reshape(len(at), -1)
                ends = np.arange(0, spots.size + 1, spots.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, spots.ravel())],
                                                 [*part.schema.names, "spots"])
    return rows


def _first_meeting(i: np.ndarray, j: np.ndarray, ids: np.ndarray, table: np.ndarray, spots: np.ndarray) -> np.ndarray:
    """Which pairs, of a filed row ``i`` and a row ``j`` that looks into its cell, meet here for the first time.

    Tables count in order, and within one the smaller id is filed first.
    """
    left = np.arange(len(i))
    for t in range(table.max() + 1):
        a, b = i[left], j[left]
        forth, back = _meet(spots[a, t], spots[b, t]), _meet(spots[b, t], spots[a, t])
        again = (table[a] > t) & (forth | back) | (table[a] == t) & (ids[a] > ids[b]) & back
        left = left[~again]
    return left


def _link_counts(min_cosine: float, together: int = 256, strip: int = 500):
    def linked(rows: pa.Table):
        """Links within some whole blocks: per id how many rows it is linked with, and the smallest id of its group here."""
        rows = rows.combine_chunks()
        cell, block, ids, copies, files, looks = (np.array(rows.column(c)) for c in (
            "cell", "block", "id", "copies", "files", "looks"))
        place = np.cumsum(np.r_[0, (cell[1:] != cell[:-1]) | (block[1:] != block[:-1])])
        table = (cell + (1 << 31)) >> 32
        spots = np.array(rows.column("spots").combine_chunks().flatten()).reshape(len(ids), -1, 1 + PROBES)
        for at, x in _units(rows.column("embedding").combine_chunks()):
            filed, looking = np.flatnonzero(files[at]), np.flatnonzero(looks[at])
            for lo in range(0, len(filed), strip):
                some = filed[lo:lo + strip]
                close = (x[some] @ x[looking].T >= min_cosine) & (place[at[some]][:, None] == place[at[looking]])
                i, j = np.nonzero(close)
                i, j = at[some[i]], at[looking[j]]
                other = ids[i] != ids[j]
                i, j = i[other], j[other]
                if len(i):
                    first = _first_meeting(i, j, ids, table, spots)
                    i, j = i[first], j[first]
                if len(i):
                    names, ends = np.unique(np.concatenate([ids[i], ids[j]]), return_inverse=True)
                    a, b = ends[:len(i)], ends[len(i):]
                    n = np.bincount(a, copies[j], len(names)) + np.bincount(b, copies[i], len(names))
                    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(n.astype(np.int64)),
                                                      pa.array(names[_groups(a, b, len(names))])], ["id", "n", "root"])

    def counts(batches):
        """Rows come sorted by cell and block, and a block's rows may span batches; small blocks are compared together."""
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            cell, block = np.array(rows.column("cell")), np.array(rows.column("block"))
            edges = np.flatnonzero((cell[1:] != cell[:-1]) | (block[1:] != block[:-1])) + 1
            lo = 0
            while len(edges) and edges[-1] > lo:
                hi = int(edges[min(np.searchsorted(edges, lo + together), len(edges) - 1)])
                yield from linked(rows.slice(lo, hi - lo))
                lo = hi
            rest = rows.slice(lo)
        if rest is not None and len(rest):
            yield from linked(rest)

    return counts


def _groups(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest number reachable from each of ``size`` numbers by the links ``a`` to ``b``."""
    group = np.arange(size)
    while True:
        low, lower = np.minimum(group[a], group[b]), group.copy()
        np.minimum.at(lower, a, low)
        np.minimum.at(lower, b, low)
        lower = lower[lower]
        if (lower == group).all():
            return group
        group = lower


def count_links(vectors: DataFrame, min_cosine: float = MIN_COSINE, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links of each vector, in parts: ``id``, ``n`` to be summed, and ``root``, an id of the same group.

    ``vectors`` is a written table of ``id``, ``copies`` and ``embedding``, whose vectors are finite and not zero.
    ``n`` adds up the copies of all vectors with a cosine of at least ``min_cosine``; the links ``id`` to ``root``
    join the same groups as the links themselves.  Vectors of different length are never close.
    """
    tables, scale = settings(vectors.count(), min_cosine)
    schema = f"id long, copies long, embedding {vectors.schema['embedding'].dataType.simpleString()}, spots array<int>"
    placed = materialize(vectors.select("id", "copies", "embedding").mapInArrow(_spots(tables, scale), schema), "spots")

    def filing(spot, i):
        table = F.floor(i / (1 + PROBES)).cast("int")
        return F.struct((table.cast("long") * (1 << 32) + spot).alias("cell"),
                        (spot == F.get("spots", table * (1 + PROBES))).alias("own"))

    filings = placed.select("id", F.explode(F.array_distinct(F.transform("spots", filing))).alias("f")).select("id", "f.*")
    # Something can meet only in a cell where one vector is filed and another looks.
    busy = filings.groupBy("cell").agg(F.count("*").alias("n"), F.max("own").alias("filed")).where("filed and n > 1")
    busy = materialize(busy.select("cell", F.ceil(F.col("n") / cell_rows).cast("int").alias("parts")), "busy_cells")
    visits = filings.join(busy, "cell").groupBy("id").agg(F.collect_list(F.struct("cell", "own", "parts")).alias("visits"))
    rows = placed.join(materialize(visits, "visits"), "id").select(
        "id", "copies", "embedding", "spots", F.explode("visits").alias("v")).select("*", "v.*").drop("v")

    # Filed rows fall into one of `parts` lines and looking rows into one of `parts` columns of a grid of blocks.
    parts = F.col("parts")
    line, every = F.pmod(F.xxhash64("id"), parts).cast("int"), F.sequence(F.lit(0), parts - 1)

    def part(block, files, looks):
        return F.struct(block.cast("long").alias("block"), files.alias("files"), looks.alias("looks"))

    yes, no = F.lit(True), F.lit(False)
    filed = F.filter(F.transform(every, lambda k: part(line.cast("long") * parts + k, yes, no)), lambda _: F.col("own"))
    looking = F.transform(every, lambda k: part(k.cast("long") * parts + line, no, yes))
    blocks = F.when(parts == 1, F.array(part(F.lit(0), F.col("own"), yes))).otherwise(F.concat(filed, looking))
    blocks = rows.select("cell", "id", "copies", "embedding", "spots", F.explode(blocks).alias("b")).select("*", "b.*").drop("b")
    return (blocks.repartition("cell", "block").sortWithinPartitions("cell", "block")
            .mapInArrow(_link_counts(min_cosine), "id long, n long, root long"))


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link counts and groups of all rows of ``vectors`` (vec_id, embedding).

    Equal vectors are compared as one and counted as many.  A vector that is null, zero, or holds a null or
    non-finite component has no links and is its own group.
    """
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))
    single = isinstance(vectors.schema["embedding"].dataType.elementType, FloatType)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          v.cast("array<float>" if single else "array<double>").alias("embedding"), usable.alias("usable"))
    alike = materialize(rows.where("usable").groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.countDistinct("vec_id").alias("copies")), "vectors")
    links = materialize(count_links(alike, min_cosine), "vector_links")
    degree = links.groupBy("id").agg(F.sum("n").alias("others"))
    groups = connected_components(links, "id", "root").select(F.col("id").alias("member"), "component")
    facts = materialize(
        alike.join(degree, "id", "left").join(groups, F.col("id") == F.col("member"), "left").select(
            F.col("embedding").alias("vector"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id")), "vector_facts")
    linked = rows.where("usable").join(facts, F.col("embedding") == F.col("vector")).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every vector with its number of links, its group, and whether it stands for the group."""
    return link_vectors(read_table(spark, base, "embeddings"))
