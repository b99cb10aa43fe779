"""Groups of near-duplicate texts: an exact Jaccard join on five-word shingles.

Two texts are linked when the overlap of their sets of distinct five-word
shingles is at least 80% of the union.  The join keeps only a *prefix* of every
set, under one order of all shingles: two sets that similar must share a shingle
within their prefixes.

1. ``commonness`` counts all shingles of the corpus in a fixed-size table of
   counters; ordering sets from rare to common keeps frequent passages out of the
   prefixes.  The order only affects speed.
2. Texts with equal sets form a class; classes with the same prefix and set size
   form a group, and only groups enter the index of prefix shingles.
3. Every group is first compared with the smallest group sharing a shingle with
   it, so a large cluster of copies is joined by links in proportion to its size.
4. Pairs of groups that share a shingle and are still apart are then expanded to
   their members, and every remaining pair is verified on the whole sets.
5. The counters miss shingles that stand out too little.  Those that turn out to be
   shared by many classes still apart, by an exact count, move to the end of the
   order, and only the classes that had them in their prefixes are joined again.
   So a shingle brings together a bounded number of classes, however large the corpus.

No pair is skipped unless its texts already are in one component or the prefix,
size or position filters prove that it can't reach the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, discard, stored
from tillroll.llm.texthash import blocks, shingle_hashes, word_hashes

#: log2 of the number of counters for shingle frequencies.
COUNTER_BITS = 19
#: Bits that hold the parity of the number of shingles falling on each.
PARITY_BITS = 1024
#: Classes that may share a shingle before it moves to the end of the order.
CROWD = 64

_SIMILAR_SIZES = "5 * least(n, other_n) >= 4 * greatest(n, other_n)"
#: Even if all that follows the shared shingle in both orders were shared, the overlap must suffice.
_ENOUGH_LEFT = "9 * least(n - pos, other_n - other_pos) >= 4 * (n + other_n)"


def _text_shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, distinct shingle hashes in ascending order) of every text; null counts as empty."""
    raw = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    for first, buf, offsets in blocks(raw):
        words, bounds = word_hashes(buf, offsets)
        for i in range(len(offsets) - 1):
            yield first + i, np.unique(shingle_hashes(words[bounds[i] : bounds[i + 1]]))


def commonness(docs: DataFrame) -> np.ndarray:
    """A level (0: rare) for each of the ``2**COUNTER_BITS`` counters that shingles fall into.

    Every text is counted.  Counters hold many rare shingles each, so they scatter
    around their middle.  One frequent shingle lifts its counter within that scatter
    already, so levels tell low counters apart too: a prefix takes a small part of
    a set, and the lifted ones stay outside it long before they stand out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            for _, hashes in _text_shingles(batch.column(0)):
                totals[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)] += 1
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(totals[used])], ["counter", "n"])

    table = docs.select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(1 << COUNTER_BITS, dtype=np.float64)
    totals[table["counter"].to_numpy()] = table["n"].to_numpy()
    middle = float(np.median(totals))
    above = (totals - middle) / np.sqrt(middle + 1)  # in standard deviations of the scatter
    return np.where(above < 3, 2 * (above + 3), 12 + np.log2(np.maximum(above, 3) / 3)).clip(0, 31).astype(np.uint8)


def _order(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Shingles as numbers that sort from rare to common."""
    return levels[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.int64) << 58 | (hashes >> np.uint64(6)).astype(np.int64)


def shingle_profiles(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """(doc_id, n, same_set, same_prefix, prefix, parity) of every text.

    ``prefix`` lists the shingles, rare ones first, that a similar text must share
    at least one of; it is empty where only an equal set can be similar.
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, groups, prefixes, parities = [], [], [], [], []
            for _, hashes in _text_shingles(batch.column(1)):
                n = len(hashes)
                sizes.append(n)
                odd = np.bincount((hashes & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
                parities.append(np.packbits(odd.astype(bool)).view(np.int64).tolist())
                sets.append(blake2b(hashes.tobytes(), digest_size=16).digest())
                if n < 4:  # one shingle of difference is too much; four of five are just enough
                    prefixes.append(np.zeros(0, dtype=np.int64))
                    groups.append(sets[-1])
                    continue
                order = _order(hashes, shared.value)
                keep = n - (4 * n + 4) // 5 + 1
                prefix = np.sort(np.partition(order, keep - 1)[:keep])
                prefixes.append(prefix)
                groups.append(blake2b(prefix.tobytes() + n.to_bytes(8, "little"), digest_size=16).digest())
            offsets = np.zeros(len(prefixes) + 1, dtype=np.int32)
            np.cumsum([len(p) for p in prefixes], out=offsets[1:])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(sets, pa.binary()),
                    pa.array(groups, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(prefixes) if prefixes else [], pa.int64())),
                    pa.array(parities, pa.list_(pa.int64())),
                ],
                ["doc_id", "n", "same_set", "same_prefix", "prefix", "parity"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        profile, "doc_id long, n long, same_set binary, same_prefix binary, prefix array<long>, parity array<long>"
    )


def shingle_sets(docs: DataFrame, change: Callable[[np.ndarray], np.ndarray] = lambda hashes: hashes.view(np.int64)) -> DataFrame:
    """(doc_id, shingles) with all distinct shingle hashes of each text, after a change to them."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [change(hashes) for _, hashes in _text_shingles(batch.column(1))]
            offsets = np.zeros(len(rows) + 1, dtype=np.int32)
            np.cumsum([len(r) for r in rows], out=offsets[1:])
            values = pa.array(np.concatenate(rows) if rows else [], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collect, "doc_id long, shingles array<long>")


def ordered_shingles(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """(doc_id, shingles) with all distinct shingles of each text in the form that prefixes hold them."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)
    return shingle_sets(docs, lambda hashes: _order(hashes, shared.value))


def similar_pairs(pairs: DataFrame, profiles: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets overlap in at least 80% of their union.

    At least as many shingles are in only one of two sets as their parity bits
    differ in.  That rules out most pairs before any whole set is fetched.
    """
    side = lambda name: profiles.select(F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("parity").alias(f"parity_{name}"))
    differing = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    possible = pairs.join(side("a"), "a").join(side("b"), "b").where(9 * differing <= F.col("n_a") + F.col("n_b"))
    pairs = stored(possible.select("a", "b"), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(shingle_sets(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")), "shingle_sets")
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b"
    )
    overlap = F.size(F.array_intersect("left", "right"))
    links = stored(both.where(100 * overlap >= 80 * (F.size("left") + F.size("right") - overlap)).select("a", "b"), "similar")
    discard(sets)
    return links


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    similar texts, the text's own included.  Words are runs of characters other
    than space and the control characters 9-13, with A-Z lower-cased.  A text of
    fewer than five words has its whole word sequence as its only shingle.  Null
    or blank texts have no shingles and are linked with nothing.  ``doc_id`` must
    be unique; a null ``doc_id`` is left out.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    levels = commonness(docs)
    profiles = stored(shingle_profiles(docs, levels), "profiles")
    filled = profiles.where("n > 0")
    classes = filled.groupBy("same_set").agg(F.min("doc_id").alias("class_id"), F.first("n").alias("n"), F.first("same_prefix").alias("same_prefix"))
    groups = filled.where("n >= 4").groupBy("same_prefix").agg(F.min("doc_id").alias("group_id"), F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    members = stored(
        classes.where("n >= 4").join(groups.select("same_prefix", "group_id"), "same_prefix").select("class_id", "group_id", "n"), "members"
    )

    postings = groups.select("group_id", "n", F.posexplode("prefix").alias("pos", "shingle"))
    shared = postings.groupBy("shingle").agg(F.min(F.struct("group_id", "n", "pos")).alias("first"), F.max("group_id").alias("last"))
    postings = stored(postings.join(shared.where("first.group_id < last").select("shingle", "first"), "shingle"), "postings")

    to_first = (
        postings.select("group_id", "n", "pos", F.col("first.group_id").alias("other_id"), F.col("first.n").alias("other_n"), F.col("first.pos").alias("other_pos"))
        .where("group_id <> other_id")
        .where(_SIMILAR_SIZES)
        .where(_ENOUGH_LEFT)
        .select(F.col("group_id").alias("a"), F.col("other_id").alias("b"))
    )
    within = members.where("class_id <> group_id").select(F.col("class_id").alias("a"), F.col("group_id").alias("b"))
    links = similar_pairs(to_first.unionByName(within).distinct(), profiles, docs)
    found = connected_components(links)

    apart = similar_pairs(_pairs_apart(postings.drop("first"), members, found, docs, levels), profiles, docs)
    discard(postings)
    components = connected_components(links.unionByName(apart))
    label = classes.join(components, F.col("class_id") == F.col("node"), "left").select(
        "same_set", F.coalesce("component", "class_id").alias("component_id")
    )
    return (
        profiles.select("doc_id", "n", F.when(F.col("n") > 0, F.col("same_set")).alias("same_set"))
        .join(label, "same_set", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def _pairs_apart(postings: DataFrame, members: DataFrame, components: DataFrame, docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """Pairs of classes (a, b) in different components that pass the filters of the join."""
    placed = stored(
        members.join(components, F.col("class_id") == F.col("node"), "left").select(
            "class_id", "group_id", "n", F.coalesce("component", "class_id").alias("component")
        ),
        "placed",
    )
    sizes = placed.groupBy("group_id").agg(F.count("*").alias("classes"), F.min("component").alias("low"), F.max("component").alias("high"))
    seen = postings.join(sizes, "group_id")
    # Shingles whose groups all lie in one component are done.
    shingles = seen.groupBy("shingle").agg(F.sum("classes").alias("sharing"), F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    shingles = shingles.select("shingle", (F.col("sharing") > CROWD).alias("crowded"))
    seen = stored(seen.select("shingle", "group_id", "n", "pos").join(shingles, "shingle"), "open_postings")

    few = seen.where("not crowded").join(placed.select("group_id", "component").distinct(), "group_id")
    other = few.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("group_id", "n", "pos", "component")])
    group_pairs = (
        few.join(other, "shingle")
        .where("group_id < other_group_id and component <> other_component")
        .where(_SIMILAR_SIZES)
        .where(_ENOUGH_LEFT)
        .select("group_id", "other_group_id")
        .distinct()
    )
    left = placed.select("group_id", F.col("class_id").alias("a"), F.col("component").alias("component_a"))
    right = placed.select(F.col("group_id").alias("other_group_id"), F.col("class_id").alias("b"), F.col("component").alias("component_b"))
    across = group_pairs.join(left, "group_id").join(right, "other_group_id")
    mixed = sizes.where("low < high").where(F.col("classes") <= CROWD).select("group_id")
    inside = left.join(mixed, "group_id", "left_semi").join(right.withColumnRenamed("other_group_id", "group_id"), "group_id").where("a < b")
    columns = ["a", "b", "component_a", "component_b"]
    crowded = placed.join(seen.where("crowded").select("group_id").distinct(), "group_id", "left_semi")
    pairs = across.select(*columns).unionByName(inside.select(*columns)).unionByName(_crowded_pairs(crowded, docs, levels))
    return pairs.where("component_a <> component_b").select("a", "b").distinct()


def _crowded_pairs(classes: DataFrame, docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """Pairs among classes whose prefixes hold a shingle that many classes share.

    All their shingles are counted exactly, and those that many of them share move
    to the end of the order, which gives the classes other prefixes.  Pairs with a
    class outside need no other prefix: the shingle that brings those together is in
    its prefix too, and so is shared by few.
    """
    classes = stored(classes.select("class_id", "n", "component"), "crowded_classes")
    wanted = docs.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    every = stored(ordered_shingles(wanted, levels).select(F.col("doc_id").alias("class_id"), F.explode("shingles").alias("shingle")), "crowded_sets")
    late = every.groupBy("shingle").agg(F.count("*").alias("sharing")).where(F.col("sharing") > CROWD)
    order = F.struct(F.coalesce("sharing", F.lit(0)).alias("sharing"), "shingle")
    ranked = every.join(late, "shingle", "left").groupBy("class_id").agg(F.sort_array(F.collect_list(order)).alias("order"))
    kept = F.size("order") - F.floor((4 * F.size("order") + 4) / 5).cast("int") + 1
    prefix = ranked.select("class_id", F.posexplode(F.slice("order", F.lit(1), kept)).alias("pos", "at"))
    prefix = stored(prefix.select("class_id", "pos", "at.shingle").join(classes, "class_id"), "crowded_prefixes")
    discard(every)
    other = prefix.select("shingle", F.col("class_id").alias("b"), *[F.col(c).alias(f"other_{c}") for c in ("n", "pos", "component")])
    return (
        prefix.withColumnRenamed("class_id", "a")
        .join(other, "shingle")
        .where("a < b and component <> other_component")
        .where(_SIMILAR_SIZES)
        .where(_ENOUGH_LEFT)
        .select("a", "b", F.col("component").alias("component_a"), F.col("other_component").alias("component_b"))
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without those that are near duplicates of a document with a smaller id."""
    first = near_duplicate_groups(docs).where("doc_id = component_id").select(F.col("doc_id").alias("kept_id"))
    return docs.join(first, docs["doc_id"] == F.col("kept_id"), "left_semi")
