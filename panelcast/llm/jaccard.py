"""Exact n-gram Jaccard join: documents that share most of their five-word shingles.

Equal shingle sets are joined first, by digest. Of the others, only documents can link
whose shingles mostly occur in other documents too. So the shingles are dealt out by
hash to count each one's documents, and a document with too many of its own is done.

The remaining documents meet by their rarest shingles: two similar sets share one
among the few rarest of each. Documents connected this way form tiles. A large group
is cut into bands of similar size, and a band into several tiles that all meet. In a
tile, the sizes and then hashed bitmaps bound the overlap of a pair from above; what
remains is decided by intersecting the sorted sets. A pair that is already connected
through other documents isn't compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import small_or_shuffled, stored
from panelcast.llm.components import components
from panelcast.sources.tables import read_table

WORDS = 5
#: Least similarity in percent.
PERCENT = 75
#: Shingles that one task compares, counts and deals out together, about.
TILE_SHINGLES = 2 << 20
_COUNTED_TOGETHER = 1 << 19
_DEALT_TOGETHER = 1 << 19
#: A tile with more than this many times its share of shingles is counted in parts.
_FULL_TILES = 4
_BITMAP_WORDS = 8
_DOC_BITS = 12
_SLICE_BYTES = 1 << 18
#: Ids that lie further apart than this on average are replaced by row numbers while the work lasts.
_SPARSE = 64


class _Hasher:
    """Fixed random numbers that turn words and runs of words into 64-bit hashes."""

    def __init__(self):
        rng = np.random.default_rng(20240229)
        self.byte = rng.integers(1, 1 << 63, 256, "uint64")
        upper = np.arange(65, 91)
        self.byte[upper] = self.byte[upper + 32]
        self.space = np.zeros(256, bool)
        self.space[[32, *range(9, 14)]] = True
        self.byte[self.space] = 0
        self.place = rng.integers(1, 1 << 63, WORDS, "uint64") | np.uint64(1)
        self.length = rng.integers(1, 1 << 63, WORDS + 1, "uint64")
        self.root = np.uint64(0x9E3779B97F4A7C17)
        self.powers = self.inverses = np.ones(1, "uint64")

    def reach(self, n: int) -> None:
        """Make powers of the root, and of its inverse modulo 2^64, for ``n`` places."""
        if len(self.powers) < n:
            inverse = np.uint64(pow(int(self.root), -1, 1 << 64))
            self.powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, self.root)]), dtype="uint64")
            self.inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, inverse)]), dtype="uint64")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_HASH = _Hasher()


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles.

    Words are runs without ASCII white space, A-Z in lower case. A text with fewer
    words than a shingle has all its words as one; a text without words has none.
    """
    group: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass") + b" "
        if group and size + len(raw) > _SLICE_BYTES:
            yield from _slice_sets(group)
            group, size = [], 0
        if len(raw) > _SLICE_BYTES:
            yield _long_set(raw)
            continue
        group.append(raw)
        size += len(raw)
    if group:
        yield from _slice_sets(group)


def _long_set(raw: bytes) -> np.ndarray:
    """The shingle set of a text that is too long to be hashed in one slice; words may be longer still."""
    _HASH.reach(_SLICE_BYTES)
    found, word, length = [], 0, 0  # the sum and length of a word that the last slice left open
    for at in range(0, len(raw), _SLICE_BYTES):
        data = np.frombuffer(raw, "uint8", min(_SLICE_BYTES, len(raw) - at), at)
        blank = _HASH.space[data]
        starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
        sums = np.empty(0, "uint64")
        if len(starts):
            sums = np.add.reduceat(_HASH.byte[data] * _HASH.powers[:len(data)], starts) * _HASH.inverses[starts]
        if length:
            if not blank[0]:
                word = (word + int(sums[0]) * pow(int(_HASH.root), length, 1 << 64)) % (1 << 64)
                length += int(blank.argmax()) if blank.any() else len(data)
                sums, starts = sums[1:], starts[1:]
            if blank.any():
                found.append(np.array([word], "uint64"))
                word = length = 0
        if len(starts) and not blank[-1]:
            word, length = int(sums[-1]), len(data) - int(starts[-1])
            sums = sums[:-1]
        found.append(sums)
    words = _mixed(np.concatenate(found))  # every text ends with a blank, so no word is left open
    runs = len(words) - WORDS + 1
    if runs < 1:
        return _mixed(_HASH.length[len(words)] + (words * _HASH.place[:len(words)]).sum(dtype="uint64", keepdims=True)) \
            if len(words) else words
    shingles = np.full(runs, _HASH.length[WORDS])
    for j in range(WORDS):
        shingles += words[j:runs + j] * _HASH.place[j]
    return np.unique(_mixed(shingles))


def _slice_sets(raws: list[bytes]) -> Iterator[np.ndarray]:
    data = np.frombuffer(b"".join(raws), "uint8")
    _HASH.reach(len(data))
    blank = _HASH.space[data]
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    if len(starts):
        values = _HASH.byte[data] * _HASH.powers[:len(data)]
        words = _mixed(np.add.reduceat(values, starts) * _HASH.inverses[starts])
        runs = len(words) - WORDS + 1
        shingles = _HASH.length[WORDS] + sum(
            words[j:runs + j] * _HASH.place[j] for j in range(WORDS)) if runs > 0 else words[:0]
        shingles = _mixed(shingles)
    first = np.searchsorted(starts, np.cumsum([0, *map(len, raws)]))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= WORDS:
            yield np.unique(shingles[a:b - WORDS + 1])
        elif b > a:
            yield _mixed(_HASH.length[b - a] + (words[a:b] * _HASH.place[:b - a]).sum(dtype="uint64", keepdims=True))
        else:
            yield np.empty(0, "uint64")


def _described(docs: DataFrame) -> DataFrame:
    """Each document's set size and set digest."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(len(s), hashlib.sha256(s.tobytes()).digest()[:16]) for s in shingle_sets(batch["text"].tolist())]
            yield pd.DataFrame({"id": batch["id"], "n": [r[0] for r in rows], "digest": [r[1] for r in rows]})

    return docs.mapInPandas(describe, "id long, n long, digest binary")


def _shared_shingles(docs: DataFrame, bits: int) -> DataFrame:
    """Shingles that occur in several documents, with their documents, packed by range of ids.

    A shingle is known by its first ``bits`` + 32 hash bits. The first ``bits``
    name the task that counts it.
    """
    def packed(docs: list[int], sets: list[np.ndarray]) -> pd.DataFrame:
        ids = np.repeat(np.array(docs, "int64"), [len(s) for s in sets])
        keys = np.concatenate(sets) >> np.uint64(32 - bits)
        tile, high = (keys >> np.uint64(32)).astype("int64"), ids >> 32
        # Sorting small numbers takes the least time and memory; ids mostly have one upper half.
        order = np.argsort(tile.astype("uint16") if bits <= 16 else tile, kind="stable")
        if high.min() != high.max():
            order = order[np.lexsort((high[order], tile[order]))]
        tile, high = tile[order], high[order]
        low, rest = ids[order].astype("uint32"), keys[order].astype("uint32")
        cuts = [0, *(np.flatnonzero((np.diff(tile) != 0) | (np.diff(high) != 0)) + 1).tolist(), len(order)]
        return pd.DataFrame([(tile[a], high[a], low[a:b].tobytes(), rest[a:b].tobytes())
                             for a, b in zip(cuts, cuts[1:])], columns=["tile", "high", "ids", "keys"])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, sets, held = [], [], 0
            for doc, found in zip(batch["id"].tolist(), shingle_sets(batch["text"].tolist())):
                ids.append(doc)
                sets.append(found)
                held += len(found)
                if held >= _DEALT_TOGETHER:
                    yield packed(ids, sets)
                    ids, sets, held = [], [], 0
            if held:
                yield packed(ids, sets)

    def packed_members(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        ids = np.concatenate([np.frombuffer(b, "uint32").astype("int64") + (h << 32)
                              for h, b in zip(group["high"], group["ids"])])
        return ids, np.concatenate([np.frombuffer(b, "uint32") for b in group["keys"]])

    def by_block(tile: int, ids: np.ndarray, keys: np.ndarray, times: np.ndarray) -> pd.DataFrame:
        shared = times > 1
        ids, keys, times = ids[shared], keys[shared], np.minimum(times[shared], 65535).astype("uint16")
        order = np.argsort(ids >> _DOC_BITS, kind="stable")
        ids, keys, times = ids[order], keys[order], times[order]
        blocks = ids >> _DOC_BITS
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(ids)] if len(ids) else [0]
        local = (ids & ((1 << _DOC_BITS) - 1)).astype("uint16")
        return pd.DataFrame([(blocks[a], tile, local[a:b].tobytes(), keys[a:b].tobytes(),
                              times[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])],
                            columns=["block", "tile", "ids", "keys", "times"])

    def count(group: pd.DataFrame) -> pd.DataFrame:
        ids, keys = packed_members(group)
        _, place, times = np.unique(keys, return_inverse=True, return_counts=True)
        return by_block(group["tile"].iloc[0], ids, keys, times[place])

    def count_part(group: pd.DataFrame) -> pd.DataFrame:
        keys, times = np.unique(packed_members(group)[1], return_counts=True)
        return pd.DataFrame({"tile": group["tile"].iloc[0], "key": keys.astype("int64"), "times": times})

    def look_up(group: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        if group.empty or totals.empty:
            return pd.DataFrame(columns=["block", "tile", "ids", "keys", "times"])
        ids, keys = packed_members(group)
        totals = totals.sort_values("key")
        known = totals["key"].to_numpy("uint32")
        place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        times = np.where(known[place] == keys, totals["times"].to_numpy("int64")[place], 1)
        return by_block(group["tile"].iloc[0], ids, keys, times)

    result = "block long, tile long, ids binary, keys binary, times binary"
    dealt = stored(docs.mapInPandas(deal, "tile long, high long, ids binary, keys binary"), "dealt-shingles")
    sizes = dealt.groupBy("tile").agg(F.sum(F.length("keys") / 4).alias("size"))
    large = stored(sizes.where(F.col("size") > _FULL_TILES * _COUNTED_TOGETHER).select(
        "tile", F.ceil(F.col("size") / _COUNTED_TOGETHER).cast("int").alias("parts")), "large-tiles")
    if large.isEmpty():
        return dealt.groupBy("tile").applyInPandas(count, result)
    # Hashing spreads different shingles evenly, so a large tile has one that very many documents
    # hold. Its documents are counted in parts, and every part gets the sums.
    large = small_or_shuffled(large, 32)
    split = dealt.join(large, "tile").withColumn("part", F.pmod(F.xxhash64("ids", "keys"), F.col("parts")).cast("int"))
    totals = (split.groupBy("tile", "part").applyInPandas(count_part, "tile long, key long, times long")
              .groupBy("tile", "key").agg(F.sum("times").alias("times")).where("times > 1")
              .join(large, "tile").select("tile", "key", "times", F.explode(F.expr("sequence(0, parts - 1)")).alias("part")))
    return (dealt.join(large, "tile", "left_anti").groupBy("tile").applyInPandas(count, result)
            .unionByName(split.groupBy("tile", "part").cogroup(totals.groupBy("tile", "part"))
                         .applyInPandas(look_up, result)))


def _candidates(shared: DataFrame, described: DataFrame) -> DataFrame:
    """Documents whose shared shingles could make up a similar set: ``id``, ``n``, ``keys`` and ``rarest``."""
    def choose(packed: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(packed) and len(docs):
            joined = lambda c, kind: np.concatenate([np.frombuffer(b, kind) for b in packed[c]])
            ids, times = joined("ids", "uint16"), joined("times", "uint16")
            keys = joined("keys", "uint32").astype("int64") + np.repeat(
                packed["tile"].to_numpy("int64") << 32, [len(b) // 4 for b in packed["keys"]])
            order = np.lexsort((keys, times, ids))
            ids, keys = ids[order], keys[order]
            # A document whose row is repeated has each shingle several times.
            new = np.concatenate([[True], (np.diff(keys) != 0) | (ids[1:] != ids[:-1])])
            ids, keys = ids[new], keys[new]
            local = (docs["id"].to_numpy("int64") & ((1 << _DOC_BITS) - 1)).astype("uint16")
            starts, ends = np.searchsorted(ids, local), np.searchsorted(ids, local, "right")
            for doc, n, a, b in zip(docs["id"].tolist(), docs["n"].tolist(), starts.tolist(), ends.tolist()):
                # Of n shingles, a partner has at least this many. One of the n - least + 1
                # rarest is shared, and those found nowhere else come first.
                least = -(-PERCENT * n // 100)
                if b - a >= least:
                    rows.append((doc, n, np.sort(keys[a:b]).tobytes(), keys[a:b - least + 1]))
        return pd.DataFrame(rows, columns=["id", "n", "keys", "rarest"])

    block = F.shiftright("id", _DOC_BITS).alias("block")
    return (shared.groupBy("block").cogroup(described.select(block, "id", "n").groupBy("block"))
            .applyInPandas(choose, "id long, n long, keys binary, rarest array<long>"))


def tile_links(ids: list[int], sizes: np.ndarray, sets: list[np.ndarray], sides: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the similar documents of a tile, without those that connect nothing new.

    ``sets`` are sorted and hold each member once. With two ``sides``, only documents of different sides are compared.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, sides = sizes[order], sides[order]
    sets, ids = [sets[i] for i in order], [ids[i] for i in order]
    bits = _BITMAP_WORDS * 64
    maps = np.zeros((len(ids), bits), bool)
    for i, s in enumerate(sets):
        # A bit says whether an odd number of members falls on it.
        maps[i] = np.bincount((_mixed(s.astype("uint64")) % np.uint64(bits)).astype("int64"), minlength=bits) & 1
    maps = np.packbits(maps, axis=1).view("uint64")
    two_sides = sides.min() != sides.max()
    group = np.arange(len(ids))
    links = []
    for i in range(len(ids) - 1):
        end = np.searchsorted(sizes, sizes[i] * 100 // PERCENT, "right")
        js = i + 1 + np.flatnonzero(group[i + 1:end] != group[i])
        if two_sides:
            js = js[sides[js] != sides[i]]
        both = sizes[i] + sizes[js]
        least = -(-PERCENT * both // (100 + PERCENT))
        most = (both - np.bitwise_count(maps[i] ^ maps[js]).sum(1, dtype="int64")) // 2
        for j, need in zip(js[most >= least].tolist(), least[most >= least].tolist()):
            if group[j] != group[i] and len(np.intersect1d(sets[i], sets[j], assume_unique=True)) >= need:
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return links


def _tiles(candidates: DataFrame) -> DataFrame:
    """Deal connected candidates to tiles: ``tile``, ``side``, ``id``, ``n`` and ``keys``."""
    keyed = candidates.select("id", F.explode("rarest").alias("key"))
    first = keyed.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    met = components(keyed.join(first, "key").select("a", F.col("id").alias("b")))
    grouped = (candidates.select("id", "n").join(met.withColumnRenamed("node", "id"), "id")
               .withColumn("band", F.floor(F.log("n") / F.log(F.lit(100 / PERCENT)) + 1e-9).cast("int")))
    grouped = stored(grouped, "tile-members")
    # How many tiles each band of a group needs; a group that fits is one tile.
    bands = grouped.groupBy("component", "band").agg(F.sum("n").alias("total"))
    cuts = bands.groupBy("component").agg(F.sum("total").alias("total"), F.map_from_entries(F.collect_list(F.struct(
        "band", F.ceil(F.col("total") / TILE_SHINGLES).cast("int")))).alias("cuts"))
    cell = F.struct(F.col("band"), F.pmod(F.xxhash64("id"), F.col("cuts")[F.col("band")]).cast("int").alias("part"))
    # A band that the group lacks has no parts; sequence(1, 0) would count down.
    parts = lambda b: F.filter(F.sequence(F.lit(0), F.coalesce(F.try_element_at("cuts", b), F.lit(0))),
                               lambda p: p < F.coalesce(F.try_element_at("cuts", b), F.lit(0)))
    near = F.flatten(F.transform(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1), lambda b: F.transform(
        parts(b), lambda p: F.struct(b.alias("band"), p.alias("part")))))
    whole = F.array(F.struct(F.col("cell").alias("low"), F.col("cell").alias("high"), F.lit(0).alias("side")))
    pairs = F.transform("near", lambda other: F.struct(
        F.least("cell", other).alias("low"), F.greatest("cell", other).alias("high"),
        F.when(F.col("cell") > other, 1).otherwise(0).alias("side")))
    one_tile = F.col("total") <= TILE_SHINGLES
    dealt = (grouped.join(cuts, "component")
             .select("id", "component", one_tile.alias("one_tile"), cell.alias("cell"), near.alias("near"))
             .select("id", "component", "one_tile", F.explode(F.when(F.col("one_tile"), whole).otherwise(pairs)).alias("t"))
             .select("id", F.when(F.col("one_tile"), F.xxhash64("component"))
                     .otherwise(F.xxhash64("component", "t.low", "t.high")).alias("tile"), "t.side"))
    return dealt.join(candidates.select("id", "n", "keys"), "id")


def _links(tiles: DataFrame, tasks: int) -> DataFrame:
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, tile in group.groupby("tile"):
            if len(tile) > 1:
                found += tile_links(tile["id"].tolist(), tile["n"].to_numpy("int64"),
                                    [np.frombuffer(b, "int64") for b in tile["keys"]], tile["side"].to_numpy())
        return pd.DataFrame(found, columns=["a", "b"])

    # Small tiles share a task.
    return (tiles.groupBy(F.pmod("tile", F.lit(tasks)).alias("task")).applyInPandas(compare, "a long, b long"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by a similarity of 0.75 or more, directly or through others.

    Returns ``id_col``, ``n_shingles`` (the size of its shingle set) and
    ``component_id`` (the smallest id of its group) for each row. Ids are whole
    numbers and not null. A null text counts as empty, and a text without words is
    linked with nothing. Rows that repeat an id and its text fall into one group.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    low, high, n = rows.agg(F.min("id"), F.max("id"), F.count("id")).first()
    if n and high - low > _SPARSE * n:
        # Work is packed by ranges of ids, which hashed ids would tear apart.
        numbered = stored(rows.select(F.monotonically_increasing_id().alias("row"), "id", "text"), "numbered-documents")
        found = stored(_groups(numbered.select(F.col("row").alias("id"), "text")).withColumnRenamed("id", "row")
                       .join(numbered.select("row", "id"), "row"), "numbered-groups")
        first = found.groupBy("component").agg(F.min("id").alias("first"))
        grouped = found.join(first, "component").select("id", "n", F.col("first").alias("component"))
    else:
        grouped = _groups(rows)
    return grouped.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def _groups(rows: DataFrame) -> DataFrame:
    """``id``, ``n`` and ``component`` for rows of ``id`` and ``text``."""
    described = stored(_described(rows), "shingle-sets")
    repeated = (described.where("n > 0").groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                .where("first < last").select("digest", "first"))
    repeated = small_or_shuffled(stored(repeated, "repeated-sets"), 64)
    described = described.join(repeated, "digest", "left").select("id", "n", F.coalesce("first", "id").alias("first"))
    total = described.agg(F.sum("n")).first()[0] or 0
    bits = min(31, (total // _COUNTED_TOGETHER).bit_length())
    alone = described.where("id = first and n > 0").select("id", "n").distinct()
    candidates = stored(_candidates(_shared_shingles(rows, bits), alone), "candidates")
    links = _links(_tiles(candidates), 1 << (bits + 1))
    grouped = components(links)
    return (described.join(grouped.withColumnRenamed("node", "first"), "first", "left")
            .select("id", "n", F.coalesce("component", "first").alias("component")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_groups(read_table(spark, root, "documents"))
