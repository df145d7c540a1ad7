"""Link documents whose word shingles overlap, by size-banded tiles and hashed bitmap signatures.

A document is the set of hashes of its runs of three words.  Two sets as alike as asked for share at least
one of their rarest shingles and have nearly the same size, so candidates meet in tiles: one for each rare
shingle and band of sizes.  Each set brings a bitmap of its hashes.  A bit that only one of two sets has
stands for at least one shingle that the other lacks, so counting such bits bounds the overlap from above.

A bitmap of fixed size says little about a large set.  So large sets are cut by hash into parts, the same way
for every set: if two sets are alike, some part of one is at least as alike to its counterpart.

A tile doesn't list the pairs that pass, whose number grows with the square of a group of similar texts.  It
only ties such sets together.  Sets tied by any tile form clusters, which hold every link.  Verifying a pair or
two for each set joins most of a cluster; sets that are still apart are compared in blocks, each block's exact
overlaps at once.  So every result is as short as its input, and no link is missed.

Documents with equal sets are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slaframe.llm.components import connected_components
from slaframe.llm.text_arrays import split_words, text_slices, window_hashes
from slaframe.session import materialize, settle

SIGNATURE_BITS = 1024
PART_SHINGLES = 512  # larger sets are cut into parts of about this size or less
BLOCK_SHINGLES = 1 << 18  # shingles of a block of sets that are compared exactly
CODES_AT_ONCE = 4096
FILTER_BITS = 1 << 26  # 8 MB, however many documents are candidates
TILE_ROWS = 4096  # larger tiles are cut into blocks, and every two blocks meet in a tile of their own


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a text of fewer words is one shingle, one without words none."""
    words = split_words(column, lower=True)
    hashes = window_hashes(words.hashes, size)
    sets = []
    for first, last in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        short = last - first < size
        sets.append(window_hashes(words.hashes[first:last], last - first) if short and last > first else np.unique(hashes[first : max(last - size + 1, first)]))
    return sets


def _longs(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64))


def common_shingles(docs: DataFrame, size: int, sample: int = 4000) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several documents of a sample share, sorted, and in how many.

    They only decide which shingles count as rare.  Any order gives the same links; a good one keeps
    shingles of common passages out of the tiles.
    """
    share = min(1.0, sample / max(docs.count(), 1))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes = np.concatenate(shingle_sets(part.column("text"), size))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["shingle"])

    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text")
    counts = chosen.mapInArrow(shingles, "shingle long").groupBy("shingle").count().where("count >= 4").toPandas()
    hashes = counts["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], counts["count"].to_numpy(np.int64)[order]


def part_counts(n: int, percent: int) -> list[int]:
    """Into how many parts a set of ``n`` shingles is cut: a power of two, and half of it if a smaller set that is alike needs that."""
    parts = 1
    while n > PART_SHINGLES * parts:
        parts *= 2
    return [parts, parts // 2] if parts > 1 and percent * n <= 50 * PART_SHINGLES * parts else [parts]


def set_parts(own: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a sorted set that aren't empty.  Part i of k has number k + i, so all numbers differ."""
    for parts in part_counts(len(own), percent):
        edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
        for i, part in enumerate(np.split(own, np.searchsorted(own, edges))):
            if len(part):
                yield parts + i, part


def outline(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: ``n`` shingles, a fingerprint of the set, and for each part its bitmap and the rare shingles that pick its tiles."""
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, times = shared.value
        for slice_ in text_slices(batches):
            sets = shingle_sets(slice_.column("text"), size)
            prints, bounds, numbers, sizes, bitmaps, rare = [], [0], [], [], [], []
            for own in sets:
                prints.append((np.add.reduce(own), np.bitwise_xor.reduce(own * np.uint64(0x9E3779B97F4A7C15) ^ own >> np.uint64(29))))
                for number, part in set_parts(own, percent):
                    bits = np.zeros(SIGNATURE_BITS, bool)
                    bits[part % np.uint64(SIGNATURE_BITS)] = True
                    order = part
                    if len(common):
                        at = np.minimum(np.searchsorted(common, part), len(common) - 1)
                        order = part[np.argsort(np.where(common[at] == part, times[at], 0), kind="stable")]
                    # Parts that are alike share this many shingles or more. So whatever the order, they have one in common here.
                    least = -(-percent * len(part) // 100)
                    numbers.append(number)
                    sizes.append(len(part))
                    bitmaps.append(np.packbits(bits).tobytes())
                    rare.append(order[: len(part) - least + 1])
                bounds.append(len(numbers))
            prints = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            parts = pa.StructArray.from_arrays([pa.array(numbers, pa.int32()), pa.array(sizes, pa.int64()), pa.array(bitmaps, pa.binary()), _longs(rare)], ["part", "n", "bitmap", "rare"])
            columns = [slice_.column("doc_id"), pa.array([len(own) for own in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "print1", "print2", "parts"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = "array<struct<part: int, n: long, bitmap: binary, rare: array<long>>>"
    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {id_type}, n long, print1 long, print2 long, parts {parts}")


def _compatible(n: np.ndarray, bits: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the bitmaps of rows ``a`` and ``b`` still allow the overlap asked for."""
    fits = 100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])
    a, b = a[fits], b[fits]
    lost_a = np.bitwise_count(bits[a] & ~bits[b]).sum(axis=1, dtype=np.int64)
    lost_b = np.bitwise_count(bits[b] & ~bits[a]).sum(axis=1, dtype=np.int64)
    most = np.minimum(n[a] - lost_a, n[b] - lost_b)
    fits[fits] = 100 * most >= percent * (n[a] + n[b] - most)
    return fits


def _ties(tiles: DataFrame, percent: int) -> DataFrame:
    """Pairs that tie all sets of a tile together that candidate pairs connect: ``a``, ``b``, fewer than rows in the tile.

    ``first`` is the smallest set that they are tied to in a tile, and ``times`` the number of tiles that found the pair.

    Rows of a tile arrive together.  Row i is held against row i + 1, then i + 2 and so on, for all rows of a
    batch at once, unless both are tied already.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            table = pa.Table.from_batches([*([left] if left is not None else []), batch]).combine_chunks()
            rows = table.to_batches()[0]
            tile = rows.column("tile").to_numpy()
            last = int(np.searchsorted(-(tile[::-1] == tile[-1]).astype(int), 0))  # rows of the last tile, which may go on
            left = rows.slice(len(tile) - last)
            yield pairs(rows.slice(0, len(tile) - last))
        if left is not None:
            yield pairs(left)

    def pairs(rows: pa.RecordBatch) -> pa.RecordBatch:
        tile, node, n, side = (rows.column(name).to_numpy(zero_copy_only=False) for name in ("tile", "node", "n", "side"))
        bits = np.frombuffer(b"".join(rows.column("bitmap").to_pylist()), np.uint64).reshape(len(tile), SIGNATURE_BITS // 64)
        tied, found = np.arange(len(tile)), []  # the first row that each row is tied to
        starts = np.searchsorted(tile, tile)
        for step in range(1, len(tile)):
            b = np.arange(step, len(tile))
            b = b[starts[b] == starts[b - step]]
            if not len(b):
                break
            b = b[(tied[b] != tied[b - step]) & (node[b] != node[b - step]) & (side[b] + side[b - step] < 2)]
            for row in b[_compatible(n, bits, b - step, b, percent)].tolist():
                one, other = sorted((tied[row - step], tied[row]))
                if one != other:
                    own = tied[starts[row] :]
                    own[own == other] = one
                    found.append((row - step, row))
        found = np.array(found, np.int64).reshape(-1, 2)
        ends = [node[found[:, 0]], node[found[:, 1]], node[tied[found[:, 1]]]]
        return pa.RecordBatch.from_arrays([pa.array(end.astype(np.int64)) for end in ends], ["a", "b", "first"])

    found = tiles.mapInArrow(search, "a long, b long, first long")
    return found.groupBy("a", "b").agg(F.count("*").alias("times"), F.min("first").alias("first"))


def _tiles(parts: DataFrame, percent: int) -> DataFrame:
    """Rows of each tile, side by side.  A part is at home in its own band of sizes and a guest in the next one.

    Tiles of a single set have nothing to compare and are dropped before the bitmaps are attached.
    """
    band = F.floor(F.log("n") / np.log(100.8 / percent)).cast("int")  # wider than the largest ratio of sizes that can link
    seats = [F.struct((band + side).alias("band"), F.lit(side).alias("side")) for side in (0, 1)]
    # Both seats of a row move as one: all bands of a shingle are in one place already when tiles are counted.
    rows = parts.select("node", "part", "n", F.explode("rare").alias("shingle")).repartition("part", "shingle")
    rows = rows.withColumn("times", F.count("*").over(Window.partitionBy("part", "shingle"))).where("times > 1")
    rows = rows.select("node", "part", "n", "shingle", F.explode(F.array(*seats)).alias("seat")).select("node", "part", "n", "shingle", "seat.*")
    tile = Window.partitionBy("part", "shingle", "band")
    rows = rows.select("*", F.count("*").over(tile).alias("rows"), F.min("node").over(tile).alias("least"), F.max("node").over(tile).alias("most"), F.min("side").over(tile).alias("home"))
    rows = rows.where("least < most and home = 0").select(F.xxhash64("part", "shingle", "band").alias("tile"), "node", "part", "n", "side", "rows")
    # With one block, the only cell is (0, 0). Otherwise a row goes to every cell in the row and column of its block.
    blocks = F.ceil(F.col("rows") / TILE_ROWS).cast("int")
    block = F.pmod(F.xxhash64("node"), blocks)
    cells = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(other, block), F.greatest(other, block)))
    rows = rows.select("tile", "node", "part", "n", "side", F.explode(cells).alias("cell")).join(parts.select("node", "part", "bitmap"), ["node", "part"])
    # One order of nodes for all tiles, so that tiles with the same sets find the same pairs.
    return rows.select(F.xxhash64("tile", "cell").alias("tile"), "node", "n", "side", "bitmap").repartition("tile").sortWithinPartitions("tile", "node", "side")


def _likely_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is in ``ids``, and a few others.

    The ids set bits of a bitmap of fixed size that every task holds, so no text is shuffled.  If very many
    ids fill the bitmap, more of the others pass.
    """
    spot = lambda name: F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(FILTER_BITS))
    page, position = lambda name: F.floor(spot(name) / 32768), lambda name: spot(name) % 32768
    pages = materialize(ids.groupBy(page("doc_id").alias("page")).agg(F.bitmap_construct_agg(position("doc_id")).alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", (position("doc_id") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    rows = docs.select("doc_id", "text").join(F.broadcast(pages), page("doc_id") == F.col("page"))
    return rows.where(F.getbit(byte, (position("doc_id") % 8).cast("int")) == 1).select("doc_id", "text")


def _sets_of(nodes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Shingles of every document in ``nodes``, and of a few others: ``node``, ``shingles``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), _longs(shingle_sets(part.column("text"), size))], ["node", "shingles"])

    return materialize(_likely_in(docs, nodes.select(F.col("node").alias("doc_id"))).mapInArrow(sets, "node long, shingles array<long>"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets overlap enough, counted exactly."""
    of = lambda side: sets.select(F.col("node").alias(side), F.col("shingles").alias(f"of_{side}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b")
    both = both.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return materialize(both.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b"))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values every two sets have in common: products of their membership in a few thousand values at a time."""
    owners = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    _, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[codes] > 1
    owners, codes = owners[shared], np.cumsum(times > 1)[codes[shared]] - 1
    order = np.argsort(codes, kind="stable")
    owners, codes = owners[order], codes[order]
    common = np.zeros((len(sets), len(sets)), np.float32)  # exact up to 2**24
    for first in range(0, int(codes[-1]) + 1 if len(codes) else 0, CODES_AT_ONCE):
        own = slice(*np.searchsorted(codes, [first, first + CODES_AT_ONCE]))
        members = np.zeros((len(sets), CODES_AT_ONCE), np.float32)
        members[owners[own], codes[own] - first] = 1
        common += members @ members.T
    common[np.diag_indices(len(sets))] = [len(own) for own in sets]
    return common


def _links_within(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components of the same cluster (``cluster``, ``node``, ``component``, ``n``): enough of them to join all that link.

    A large component has blocks of its own, which needn't be compared with each other; smaller ones share blocks.
    """
    room = F.greatest("n", F.lit(BLOCK_SHINGLES // 1024))  # so that a block has a thousand sets at most, about
    total = lambda *keys: F.sum(room).over(Window.partitionBy(*keys))
    rows = members.withColumns({"own": total("cluster", "component"), "all": total("cluster")}).where(F.col("own") < F.col("all"))
    many = lambda column: F.ceil(F.col(column) / BLOCK_SHINGLES)
    large = F.col("own") > BLOCK_SHINGLES
    block = F.when(large, F.xxhash64("component", F.pmod(F.xxhash64("node"), many("own")))).otherwise(F.xxhash64("cluster", F.pmod(F.xxhash64("component"), many("all"))))
    rows = materialize(rows.select("cluster", "node", block.alias("block"), F.when(large, F.col("component")).alias("whole")))
    blocks = rows.select("cluster", "block", "whole").distinct()
    other = blocks.select("cluster", F.col("block").alias("other"), F.col("whole").alias("other_whole"))
    cells = blocks.join(other, "cluster").where("block <= other and (whole is null or other_whole is null or whole <> other_whole)")
    sides = F.explode(F.array_distinct(F.array("block", "other"))).alias("block")
    cells = cells.select("cluster", F.xxhash64("cluster", "block", "other").alias("cell"), sides)

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        own = [np.asarray(values, np.int64) for values in table.column("shingles").to_numpy()]
        common, sizes = overlaps(own), np.array([len(values) for values in own])
        alike = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
        first, before = np.arange(len(own)), None
        while before is None or (first != before).any():
            before, first = first, np.where(alike, first, len(own)).min(axis=1)
        tied = first < np.arange(len(own))
        return pa.table({"a": nodes[first[tied]], "b": nodes[tied]})

    return rows.join(cells, ["cluster", "block"]).join(sets, "node").select("cell", "node", "shingles").groupBy("cell").applyInArrow(compare, "a long, b long")


def _groups(classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The component of each node that links with another: ``node``, ``component``."""
    ties = materialize(_ties(_tiles(classes.select("node", F.inline("parts")), percent), percent))
    # Ties of a tile may form a long chain. Ties to its first set say the same and are followed in a few rounds.
    edges = ties.select(F.explode(F.array("a", "first")).alias("a"), "b")
    clusters = materialize(connected_components(edges).withColumnRenamed("component", "cluster"))
    sets = _sets_of(clusters, docs, size)

    # One or two pairs of each set are verified first, with the set that most tiles tie it to and with the first one. They join most groups.
    few = ties.groupBy("b").agg(F.max_by("a", F.struct("times", "a")).alias("most"), F.min("first").alias("least"))
    links = _verified(few.select(F.explode(F.array_distinct(F.array("most", "least"))).alias("a"), "b"), sets, percent)
    groups = connected_components(links)
    members = clusters.join(groups, "node", "left").join(classes.select("node", "n"), "node").select("cluster", "node", "n", F.coalesce("component", "node").alias("component"))
    return connected_components(links.union(_links_within(members, sets, percent)))


def link_similar(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Group documents by links: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents link if the shingles they share are at least ``percent`` hundredths of all that either has;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the document itself included.

    A null or empty text has no shingles and links with nothing.  Equal texts always link.  Rows without an
    id keep a null component.  If an id occurs on several rows, each row is placed by its own text.
    """
    outlines = materialize(outline(docs, size, percent))
    known = outlines.where("n > 0 and doc_id is not null")
    alike = ["n", "print1", "print2"]
    classes = materialize(known.groupBy(*alike).agg(F.min("doc_id").cast("long").alias("node"), F.min_by("parts", "doc_id").alias("parts")))

    groups = settle(lambda: _groups(classes, docs, size, percent))
    placed = classes.join(groups, "node", "left").select(*alike, F.coalesce("component", "node").alias("component_id"))
    linked = known.select("doc_id", *alike).join(placed, alike).select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    alone = outlines.where("n = 0 or doc_id is null").select("doc_id", "n", F.col("doc_id").cast("long"))
    return linked.union(alone)
