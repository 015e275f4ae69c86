"""Near-duplicate documents by a grouped prefix join on word shingles.

A document's set is its distinct five-word shingles.  Two sets of Jaccard
similarity t can only reach it if they share one of their first
``n - ceil(t n) + 1`` shingles in some fixed order (the prefix).  Documents
with the same prefix and set size form one group; groups that share a
prefix shingle and fit in size are candidates, and their members' whole
sets are verified.

Copies link in long runs, so listing all pairs of a large group is never
needed: a document is compared with hubs first, and only pairs whose
documents still lie in different components are compared after that.  No
link between components can be missed, because the last step compares every
such pair that shares a prefix shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import (
    ID, bounded_broadcast, materialise, read_corpus, text_bytes, unused_name, window_hashes, word_hashes)

_SPREAD = np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_sets(texts: list[bytes], size: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of the word shingles of each text.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  Fewer than ``size`` words make one shingle; none make none.
    """
    hashes, bounds = word_hashes([text.lower() for text in texts])

    everywhere, sets = window_hashes(hashes, size), []
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        found = everywhere[start:end - size + 1] if end - start >= size else \
            window_hashes(hashes[start:end], end - start)[:end - start]
        found = np.sort(found)
        sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found)
    return sets


def prefix_length(n: int, percent: int) -> int:
    """Shingles of a set of ``n`` of which a set at least that similar has one."""
    return n - -(-percent * n // 100) + 1


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where(F.col(ID).isNotNull()).select(F.col(ID).cast("long"), text_bytes().alias("data"))


def common_shingles(docs: DataFrame, bound: int = 1 << 18) -> np.ndarray:
    """Hashes of the ``bound`` most repeated shingles, rarest first.

    They come last in the order of prefixes, so that a passage which many
    documents quote does not make them all candidates.  The list changes
    only how many candidates there are, never which links are found.  Only
    shingles repeated within a batch of texts are counted.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["data"].to_pylist())
            values, counts = np.unique(np.concatenate(sets or [np.zeros(0, np.int64)]), return_counts=True)
            yield pa.record_batch({"shingle": values[counts > 1], "n": counts[counts > 1]})

    ranked = (_texts(docs).select("data").mapInArrow(repeated, "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 3")
              .orderBy(F.desc("n"), "shingle").limit(bound).toPandas())
    return ranked["shingle"].to_numpy(np.int64)[::-1].copy()


def prefixes(docs: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """Set size, a 128-bit hash of the set, and the prefix of every document."""
    order = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[order], order))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        for batch in batches:
            sizes, keys, firsts = [], [], []
            for values in shingle_sets(batch["data"].to_pylist()):
                take = prefix_length(len(values), percent) if len(values) else 0
                if len(known) and len(values):
                    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                    is_common = known[at] == values
                    rare = values[~is_common]
                    first = np.concatenate([rare, values[is_common][np.argsort(rank[at[is_common]])]])[:take] \
                        if len(rare) < take else rare[:take]
                else:
                    first = values[:take]
                sizes.append(len(values))
                mixed = values.view(np.uint64) * _SPREAD
                keys.append([int(values.sum()), int((mixed ^ (mixed >> np.uint64(31))).view(np.int64).sum())])
                firsts.append(first)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n": pa.array(sizes, pa.int64()),
                "set_key": pa.array(keys, pa.list_(pa.int64())), "prefix": pa.array(firsts, pa.list_(pa.int64()))})

    return _texts(docs).mapInArrow(sketch, "doc_id long, n long, set_key array<long>, prefix array<long>")


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join every node of a partition's edges to the smallest node it reaches there."""
    held = list(batches)
    if not held:
        return
    ends = [np.concatenate([batch[side].to_numpy() for batch in held]) for side in ("a", "b")]
    nodes, at = np.unique(np.concatenate(ends), return_inverse=True)
    left, right = at[:len(ends[0])], at[len(ends[0]):]
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(root, np.maximum(root[left], root[right]), np.minimum(root[left], root[right]))
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.record_batch({"a": nodes[moved], "b": nodes[root[moved]]})


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over ``links`` (a, b).

    Each round first contracts the edges within partitions of even size.
    While that leaves nodes with two targets or chains, every node's larger
    neighbours and then its smaller ones are joined to the smallest node
    around it, so that a path shrinks to a star in a logarithmic number of
    rounds.  Each round is written to the shared folder.
    """

    def lowest(edges: DataFrame) -> DataFrame:
        return edges.join(edges.groupBy("a").agg(F.min("b").alias("m")), "a")

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        edges = materialise(edges.hint("rebalance").mapInArrow(_contracted, "a long, b long"), "components")
        ends = edges.select("a", F.col("b").alias("to")).union(edges.select("b", F.lit(None).cast("long")))
        unsettled = (ends.groupBy("a").agg(F.min("to").alias("low"), F.max("to").alias("high"),
                                           F.max(F.col("to").isNull()).alias("target"))
                     .where("low < high or (target and high is not null)"))
        if unsettled.isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b")).distinct()
        both = edges.union(edges.select("b", "a")).distinct()
        larger = (lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
                  .distinct())
        smaller = lowest(larger)
        edges = (smaller.select("a", F.col("m").alias("b"))
                 .union(smaller.where("b > m").select("b", "m")).distinct())


def verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of document ids whose whole sets reach the similarity.

    Both joins use the one shuffle that leaves a set per id.
    """
    sets = _shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias(ID)))
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return materialise(pairs.join(left, "a").join(right, "b").where(
        100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b"), "links")


def _shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents named in ``ids`` (column doc_id)."""
    named = bounded_broadcast(ids.distinct())

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["data"].to_pylist())
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": pa.array(sets, pa.list_(pa.int64()))})

    chosen = _texts(docs).join(named, ID, "left_semi").mapInArrow(whole, "doc_id long, shingles array<long>")
    return chosen.dropDuplicates([ID])


def near_duplicate_classes(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document with an id.

    ``component_id`` is the smallest id reachable over links, a link being
    a Jaccard similarity of at least ``percent`` / 100.  Texts without words
    link with nothing, equal sets always link, repeated rows give one row each.
    """
    sketches = materialise(
        prefixes(docs, common_shingles(docs), percent)
        .withColumn("group_key", F.xxhash64("n", "prefix")), "prefixes")
    # A class is all documents with one set; a group, all classes with equal
    # prefix and size.  Each is known by its smallest id.
    classes = materialise(sketches.where("n > 0").groupBy("group_key", "n", "set_key")
                          .agg(F.min(ID).alias("class_id")), "classes")
    leaders = bounded_broadcast(classes.groupBy("group_key").agg(F.min("class_id").alias("leader")))
    members = classes.join(leaders, "group_key").select("leader", "n", "class_id")

    # The leader alone posts the shingles of its group.  Postings of one
    # shingle stand in order of set size; a shingle of one group leaves no
    # row, since only changes from one group to the next remain.
    # The centre is the group of about that size with the fewest rarer shingles:
    # of many edited copies, the one closest to them all.
    heads = sketches.join(leaders.select(F.col("group_key").alias("g"), "leader"),
                          (F.col("group_key") == F.col("g")) & (F.col(ID) == F.col("leader")), "left_semi")
    # Moved as three numbers; all else is worked out on the other side.
    postings = (heads.select(F.col("n").cast("int"), ID, F.posexplode("prefix").alias("at", "shingle"))
                .select("shingle", (F.shiftleft(F.col("n").cast("long"), 32) + F.col("at")).alias("place"),
                        F.col(ID).alias("leader")).repartition("shingle")
                .select("shingle", F.shiftright("place", 32).alias("n"), "leader",
                        F.col("place").bitwiseAND(0xFFFFFFFF).cast("int").alias("at"))
                .select("shingle", "at", F.struct("n", "leader").alias("item"), F.floor(4 * F.log("n")).alias("scale")))
    run = Window.partitionBy("shingle").orderBy("item")
    first = F.first(F.struct("item", "at")).over(run)
    centre = F.min(F.struct("at", "item")).over(Window.partitionBy("shingle", "scale"))
    steps = materialise(
        postings.select("shingle", "item", "at", F.lag("item").over(run).alias("before"), first.alias("hub"),
                        centre["item"].alias("centre")).where("item <> before"), "postings")

    # First compare each class with the leader of its group, and each group
    # with the ones it meets most often as neighbour in size and as centre.
    # That joins most of a large group of copies in two comparisons each.
    partner = F.explode(F.array(F.struct(F.lit(0).alias("kind"), F.col("before").alias("other")),
                                F.struct(F.lit(1).alias("kind"), F.col("centre").alias("other"))))
    met = (steps.select("item", partner.alias("p")).select("item", "p.*").where("item <> other")
           .groupBy("item", "kind", "other").agg(F.count(F.lit(1)).alias("times"))
           .where(100 * F.least("other.n", "item.n") >= percent * F.greatest("other.n", "item.n"))
           .groupBy("item", "kind").agg(F.max_by("other", F.struct("times", "other")).alias("other"),
                                        F.max("times").alias("times"))
           .where("20 * times >= item.n"))
    near = met.select(F.least("item.leader", "other.leader").alias("a"), F.greatest("item.leader", "other.leader").alias("b"))
    within = members.where("class_id <> leader").select(F.col("leader").alias("a"), F.col("class_id").alias("b"))
    links = verified(materialise(near.union(within).distinct(), "pairs"), docs, percent)
    labels = connected_components(links)

    # Every class that shares a prefix shingle with another, or a whole prefix.
    crowded = members.groupBy("leader").agg(F.count(F.lit(1)).alias("m")).where("m > 1")
    shared = (steps.select("shingle", "item.leader", "at").union(steps.select("shingle", "hub.item.leader", "hub.at"))
              .select("shingle", "leader", F.lit(False).alias("whole"), "at").distinct()
              .union(crowded.select("leader", "leader", F.lit(True), F.lit(0)))
              .join(members, "leader").select("shingle", "whole", "at", "n", "class_id"))

    # Compare what is still apart: pairs of components first, then members.
    # Sets of m and n shingles need p (m + n) / (100 + p) in common, so the
    # first of those has at most m (or n) minus that many before it.  Copies
    # with many edits of their own begin with these and meet nowhere.
    placed = materialise(
        shared.join(labels, shared["class_id"] == labels["node"], "left")
        .select("shingle", "whole", "n", "class_id", F.coalesce("component", "class_id").alias("component"),
                (F.col("at") * (100 + percent) - 100 * F.col("n")).alias("room")), "placed")
    key = ["shingle", "whole"]
    ends = placed.groupBy(*key, "component").agg(F.min("n").alias("n"), F.min("room").alias("room"))

    def side(rows: DataFrame, suffix: str) -> DataFrame:
        return rows.select(*key, *[F.col(c).alias(c + suffix) for c in rows.columns if c not in key])

    fits = (F.col("room_a") + percent * F.col("n_b") <= 0) & (F.col("room_b") + percent * F.col("n_a") <= 0)
    apart = (side(ends, "_a").join(side(ends, "_b"), key).where((F.col("component_a") < F.col("component_b")) & fits)
             .select(*key, "component_a", "component_b"))
    rest = (apart.join(side(placed, "_a"), [*key, "component_a"])
            .join(side(placed, "_b"), [*key, "component_b"]).where(fits)
            .select(F.col("class_id_a").alias("a"), F.col("class_id_b").alias("b")).distinct())
    more = verified(materialise(rest, "pairs"), docs, percent)
    if more.limit(1).count():
        labels = connected_components(links.union(more))
    known = (classes.join(labels, classes["class_id"] == labels["node"], "left")
             .select("group_key", "set_key", F.coalesce("component", "class_id").alias("component")))
    return (sketches.join(known, ["group_key", "set_key"], "left")
            .select(ID, F.col("n").alias("n_shingles"), F.coalesce("component", ID).alias("component_id")))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Set size and near-duplicate class of every document."""
    return near_duplicate_classes(read_corpus(spark, folder))


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without near-duplicates: the smallest id of a class stays.

    Rows without an id stay; rows that share an id share their fate.
    """
    name = unused_name(docs, "copy")
    copies = (near_duplicate_classes(docs).where(F.col("component_id") != F.col(ID))
              .select(F.col(ID).alias(name)).distinct())
    return docs.join(bounded_broadcast(copies), F.col(ID).cast("long") == F.col(name), "left_anti")
