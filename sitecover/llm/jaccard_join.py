"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  The search never lists all pairs:

* Equal sets are one class, known by a fingerprint.
* Each set, in hash order, is cut into blocks by position.  Similar sets differ in
  fewer shingles than there are blocks, so at least one block is the same in both.
  An index list holds the sets that share a block; lists of one set are skipped.
* Each set has an outline, a bit string a twentieth of its size.  Only sets whose outline
  allows a link within their list are moved and compared in full.
* The first set of a list leads it.  Sets with the same leader are compared in one
  unit of work, where a set's answers follow from the answers of a highly similar
  set: distances to sets compared before bound the new ones, and sets already in
  one class are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitecover.llm.components import connected_components
from sitecover.llm.tables import write_step
from sitecover.llm.word_hashes import WHITE_SPACE, hash_ngrams, hash_words, mix, text_slices, whole_ngrams
from sitecover.session import materialize

SHINGLE_BITS = 52  # of a shingle's hash while sets are built; the bits above hold the row
CLASS_GROWTH = 1.5  # largest over smallest set size in a size class
SKETCH_BITS = 2048
OUTLINE_BITS = 256  # of the shortest outline; longer ones have at least a bit per shingle
UNIT_SETS = 3000  # sets of one leader that a task compares at a time
BROADCAST_SETS = 2_000_000  # ids of sets to compare, up to which they are broadcast

SETS = "row_id long, doc_id long, n_shingles long, set_id long, shingles binary, outline binary"
BLOCKS = "block long, set_id long"
EDGES = "a long, b long"


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each set begins.

    A text of fewer words than ``width`` has its whole word sequence as one shingle;
    a text without words has the empty set.
    """
    words, first = hash_words(column, WHITE_SPACE, fold_case=True)
    length = np.diff(first)
    at = whole_ngrams(first, width)
    grams, rows = [hash_ngrams(words, width)[at]], [np.searchsorted(first, at, "right") - 1]
    for n in range(1, width):
        short = np.flatnonzero(length == n)
        if len(short):
            grams.append(hash_ngrams(words, n)[first[short]] ^ np.uint64(n))
            rows.append(short)
    key = np.sort((np.concatenate(rows).astype(np.uint64) << np.uint64(SHINGLE_BITS))
                  | (np.concatenate(grams) >> np.uint64(64 - SHINGLE_BITS)))
    if len(key):
        key = key[np.append(True, key[1:] != key[:-1])]
    begin = np.searchsorted(key, np.arange(len(length) + 1, dtype=np.uint64) << np.uint64(SHINGLE_BITS))
    return key & np.uint64((1 << SHINGLE_BITS) - 1), begin


def _sums(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    total = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    return total[begin[1:]] - total[begin[:-1]]


def outlines(shingles: np.ndarray, size: np.ndarray) -> list[bytes]:
    """One bit string per set: the parity of its shingles at each place, at least one place per shingle.

    ``shingles`` holds the sets end to end.  Lengths are powers of two, so a string can be folded to half.
    """
    places = np.maximum(OUTLINE_BITS, 1 << np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64))
    begin = np.append(0, np.cumsum(places))
    at = np.repeat(begin[:-1], size) + (shingles.astype(np.int64) & np.repeat(places - 1, size))
    bits = np.packbits((np.bincount(at, minlength=begin[-1]) & 1).astype(np.uint8))
    return [bits[a:b].tobytes() for a, b in zip(begin[:-1] // 8, begin[1:] // 8)]


def may_link(size: np.ndarray, outline: list[bytes], percent: int) -> np.ndarray:
    """Whether each set has another one near enough by outlines, which differ in no more places than the sets."""
    found = np.zeros(len(size), bool)
    length = np.array([len(o) for o in outline])
    for own in np.unique(length):
        largest = size[length == own].max() * 100 // percent
        here = np.flatnonzero((length >= own) & (size <= largest))
        bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(outline[i], np.uint64).reshape(-1, own // 8))
                         for i in here])
        shortest = length[here] == own
        for k in range(len(here)):
            if found[here[k]]:  # whoever is near it and not found yet looks for itself
                continue
            differ = np.bitwise_count(bits ^ bits[k]).sum(axis=1, dtype=np.int64)
            near = differ <= most_differences(size[here], size[here[k]], percent)
            near &= shortest | shortest[k]  # two longer ones meet at their full length
            near[k] = False
            if near.any():
                found[here[near]] = found[here[k]] = True
    return found


def _build_sets(width: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            for low in range(0, part.num_rows, 4000):  # row numbers fit above SHINGLE_BITS
                rows = part.slice(low, 4000)
                key, begin = shingle_sets(rows.column("text"), width)
                size = np.diff(begin)
                set_id = mix(_sums(mix(key), begin) + size.astype(np.uint64)).view(np.int64)
                kept = (key >> np.uint64(SHINGLE_BITS - 32)).astype("<u4")
                shingles = [kept[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:])]
                outline = outlines(kept[begin[0]:begin[-1]], size)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row_id"), rows.column("doc_id"), pa.array(size, pa.int64()),
                     pa.array(set_id), pa.array(shingles, pa.binary()), pa.array(outline, pa.binary())],
                    names=["row_id", "doc_id", "n_shingles", "set_id", "shingles", "outline"])
    return build


def most_differences(a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles in which linked sets of sizes ``a`` and ``b`` can differ at most."""
    return (100 - percent) * (a + b) // (100 + percent)


def spare_blocks(differences: np.ndarray) -> np.ndarray:
    """Blocks beyond the number that guarantees one equal block.

    Similar sets then agree in more blocks than this.  A set with at most so many empty
    blocks needn't list them: one of the equal blocks has shingles.
    """
    return 3 + differences // 10


def _size_classes(largest: int = 1 << 40) -> np.ndarray:
    """Upper bounds of the size classes."""
    bounds = [1]
    while bounds[-1] < largest:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * CLASS_GROWTH)))
    return np.array(bounds)


def _blocks(percent: int):
    """Index entries of each set: one per block, for its own size class and the next if in reach."""
    upper = _size_classes()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                names = part.column("set_id").to_numpy(zero_copy_only=False)
                new = []
                for i, name in enumerate(names.tolist()):  # copies in one task are indexed once
                    if name not in seen:
                        if len(seen) > 1_000_000:
                            seen.clear()
                        seen.add(name)
                        new.append(i)
                sets = part.column("shingles").take(pa.array(new, pa.int64())).to_pylist()
                names = names[new]
                key = np.frombuffer(b"".join(sets), "<u4").astype(np.uint64)
                size = np.array([len(s) // 4 for s in sets], np.int64)
                own = np.searchsorted(upper, size)
                row = np.repeat(np.arange(len(sets)), size)
                for above in (0, 1):
                    level = own + above
                    differ = most_differences(upper[level], upper[level], percent)
                    use = (size > 0) & (differ > 0)
                    spare = spare_blocks(differ)
                    count = differ + 1 + spare
                    if above:
                        use &= 100 * size >= percent * (upper[own] + 1)
                    count = np.where(use, count, 0)
                    begin = np.append(0, np.cumsum(count))
                    if not begin[-1]:
                        continue
                    mine = use[row]
                    r, k = row[mine], key[mine]
                    block = begin[r] + ((k * count[r].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
                    edge = np.searchsorted(block, np.arange(begin[-1] + 1))
                    owner = np.repeat(np.arange(len(sets)), count)
                    empty = edge[1:] == edge[:-1]
                    many = np.bincount(owner[empty], minlength=len(sets)) > spare
                    listed = ~empty | many[owner]
                    place = np.arange(begin[-1]) - begin[owner]
                    content = _sums(mix(k + np.uint64(1)), edge)
                    name = mix(content ^ mix(level[owner].astype(np.uint64) << np.uint64(40)
                                             | place.astype(np.uint64)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(name[listed].view(np.int64)), pa.array(names[owner[listed]])],
                        names=["block", "set_id"])
    return index


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One bit string per set: the parity of its shingles at each of ``SKETCH_BITS`` places.

    Two strings differ in no more places than the sets differ in shingles.
    """
    out = np.empty((len(sets), SKETCH_BITS // 64), np.uint64)
    for low in range(0, len(sets), 256):
        part = sets[low:low + 256]
        row = np.repeat(np.arange(len(part)), [len(s) for s in part])
        place = row * SKETCH_BITS + (np.concatenate(part) % SKETCH_BITS)
        odd = (np.bincount(place, minlength=len(part) * SKETCH_BITS) & 1).astype(np.uint8)
        out[low:low + len(part)] = np.packbits(odd).view(np.uint64).reshape(len(part), -1)
    return out


def link_unit(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the classes of linked sets (a spanning forest, not all links)."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    size = np.array([len(s) for s in sets], np.int64)
    begin = np.append(0, np.cumsum(size))[:-1]
    vocabulary, token = np.unique(np.concatenate(sets), return_inverse=True)
    group = np.arange(len(sets))
    marked = np.zeros(len(vocabulary), bool)
    sketch = sketches(sets)
    distance = None  # of all sets to the first one that was compared
    links = []
    for i in range(len(sets) - 1):
        end = int(np.searchsorted(size, size[i] * 100 // percent, "right"))  # larger sets can't link
        limit = most_differences(size[i], size[i + 1:end], percent)
        few = np.flatnonzero(group[i + 1:end] != group[i])
        if distance is not None:
            few = few[np.abs(distance[i + 1 + few] - distance[i]) <= limit[few]]
        if not len(few):
            continue
        differ = np.bitwise_count(sketch[i + 1 + few] ^ sketch[i]).sum(axis=1, dtype=np.int64)
        few = few[differ <= limit[few]] + i + 1
        if not len(few):
            continue
        mine = token[begin[i]:begin[i] + size[i]]
        marked[mine] = True
        if distance is None:
            distance = size + size[i] - 2 * np.add.reduceat(marked[token], begin, dtype=np.int64)
        shared = np.array([np.count_nonzero(marked[token[begin[j]:begin[j] + size[j]]]) for j in few])
        marked[mine] = False
        for j in few[100 * shared >= percent * (size[few] + size[i] - shared)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((int(ids[i]), int(ids[j])))
    return links


def _units(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple[int, list[tuple]]]:
    """Leader and ``columns`` of each unit's rows, for units of two sets or more; rows come sorted by unit."""
    unit, rows = None, []
    for batch in batches:
        keys = zip(*(batch.column(c).to_pylist() for c in ("leader", "low", "high")))
        for key, row in zip(keys, zip(*(batch.column(c).to_pylist() for c in columns))):
            if key != unit:
                if len(rows) > 1:
                    yield unit[0], rows
                unit, rows = key, []
            rows.append(row)
    if len(rows) > 1:
        yield unit[0], rows


def _near_sets(percent: int):
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leader, rows in _units(batches, "set_id", "n_shingles", "outline"):
            ids, size, outline = zip(*rows)
            found = np.array(ids)[may_link(np.array(size), outline, percent)]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), leader)), pa.array(found)],
                                             names=["leader", "set_id"])
    return near


def _link_units(percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _units(batches, "set_id", "shingles"):
            ids, sets = zip(*rows)
            links = link_unit(np.array(ids), [np.frombuffer(s, "<u4") for s in sets], percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())],
                names=["a", "b"])
    return link


def _in_units(members: DataFrame, content: DataFrame) -> DataFrame:
    """The ``content`` of sets dealt by leader; large groups meet block by block."""
    parts = F.ceil(F.count("*") / UNIT_SETS).cast("int")
    many = members.groupBy("leader").agg(parts.alias("parts"))
    return (members.join(many, "leader")
            .withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("leader", "set_id", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high"))
            .join(content, "set_id")
            .repartition("leader", "low", "high").sortWithinPartitions("leader", "low", "high"))


def similar_classes(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Classes of documents connected by shingle similarity of ``percent`` or more.

    One row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable by links.  Texts are compared as words between white space with
    A-Z lower-cased.  Documents without words link with nothing and are their own class.
    Rows with a null ``doc_id`` get a null class unless a linked document has an id.
    Comparisons use 32 bits of each shingle's hash.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"),
                       F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    sets = write_step(rows.mapInArrow(_build_sets(width), SETS), "shingle-sets")

    by_block = Window.partitionBy("block").orderBy("set_id")
    led = (sets.select("set_id", "shingles").mapInArrow(_blocks(percent), BLOCKS)
           .withColumn("leader", F.first("set_id").over(by_block))
           .where("leader <> set_id").select("leader", "set_id").distinct())
    led = write_step(led, "shared-blocks")
    for _ in range(2):
        led = write_step(_merge_leaders(led), "shared-blocks")
    members = led.unionByName(led.select("leader", F.col("leader").alias("set_id")).distinct())

    # One stored copy of each set that shares a block, and in full only where its outline allows a link.
    wanted = members.select("set_id").distinct()
    one = write_step(sets.where("n_shingles > 0").join(wanted, "set_id", "left_semi")
                     .groupBy("set_id").agg(F.min("row_id").alias("row_id")), "set-copies")
    outline = (sets.select("row_id", "n_shingles", "outline").join(one, "row_id")
               .select("set_id", "n_shingles", "outline"))
    near = write_step(_in_units(members, outline).mapInArrow(_near_sets(percent), "leader long, set_id long")
                      .distinct(), "near-sets")
    one, count = materialize(one.join(near.select("set_id").distinct(), "set_id", "left_semi"), "set-copies")
    if count <= BROADCAST_SETS:
        one = F.broadcast(one)
    content = sets.select("row_id", "shingles").join(one, "row_id").select("set_id", "shingles")
    links = write_step(_in_units(near, content).mapInArrow(_link_units(percent), EDGES), "links")

    classes = connected_components(links)
    found = (sets.select("doc_id", "n_shingles", "set_id")
             .join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("class", F.coalesce("component", "set_id")))
    least = found.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("least"))
    return (found.join(least, "class", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def _merge_leaders(led: DataFrame) -> DataFrame:
    """Hand the sets of every leader that is itself led to its least leader.

    Sets that shared a leader still do, and a set of many near copies then has few leaders.
    """
    above = led.groupBy(F.col("set_id").alias("leader")).agg(F.min("leader").alias("above"))
    moved = led.join(above, "leader", "left")
    return (moved.select(F.coalesce("above", "leader").alias("leader"), "set_id")
            .unionByName(moved.where("above is not null")
                         .select(F.col("above").alias("leader"), F.col("leader").alias("set_id")))
            .where("leader <> set_id").distinct())


def keep_first_of_class(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each class of near copies: the one with the smallest ``doc_id``.

    Rows that repeat that ``doc_id`` are one document and stay; rows with a null id stay.
    """
    classes = similar_classes(docs, width, percent)
    copies = classes.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of ``documents`` that share nine tenths of their three-word shingles."""
    return similar_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
