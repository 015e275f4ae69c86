"""Shards of nearly equal bytes by Karmarkar-Karp differencing.

Documents with equal texts stay together.  Texts whose copies are large
together are items of their own; the others are dealt by hash into a fixed
number of items.  Spark adds up the bytes of each item.  Differencing
then repeatedly takes the two partial partitions with the largest spread
and combines them in opposite order, large sums on small ones.  Its input
has the same bounded size for any corpus.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import ID, TEXT, materialise, read_corpus


def differencing(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of each item so that the shards' sums are nearly equal.

    A partial partition holds ``shards`` sums, largest first, each with a
    binary tree of its items.  Ties go to the lower item, so the result
    depends on nothing but the arguments.
    """
    heap = [(-size, item, [(size, item)] + [(0, None)] * (shards - 1)) for item, size in sizes.items()]
    heapify(heap)
    while len(heap) > 1:
        (_, first, large), (_, second, small) = heappop(heap), heappop(heap)
        merged = sorted(((a + b, (x, y) if x is not None and y is not None else y if x is None else x)
                         for (a, x), (b, y) in zip(large, reversed(small))), key=lambda bin: -bin[0])
        heappush(heap, (merged[-1][0] - merged[0][0], min(first, second), merged))
    placed = {}
    for shard, (_, tree) in enumerate(heap[0][2] if heap else []):
        stack = [tree]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node)
            elif node is not None:
                placed[node] = shard
    return placed


def balanced_shards(docs: DataFrame, shards: int = 8, items: int = 16_384, cell_rows: int = 20_000) -> DataFrame:
    """Place every document: (doc_id, size, text_crc32, shard, slot).

    ``size`` is the text's UTF-8 bytes plus 1; NULL counts as the empty text
    and is equal to it.  ``slot`` numbers the documents of a shard from 0
    without gaps.  Repeated rows, and rows without id, are placed like any
    other.  A text whose copies hold more than 1 / ``items`` of all bytes is
    placed by itself, the rest in ``items`` buckets; so at most twice
    ``items`` rows are differenced and sent to all tasks.
    """
    text = F.coalesce(F.col(TEXT), F.lit(""))
    rows = materialise(docs.select(
        ID, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key")), "sizes").withColumn(
            "item", F.pmod("text_key", F.lit(items)).cast("int"))
    sums = {row.item: row.bytes for row in rows.groupBy("item").agg(F.sum("size").alias("bytes")).collect()}
    large = (rows.groupBy("text_key", "item").agg(F.sum("size").alias("bytes"))
             .where(F.col("bytes") * items > sum(sums.values())).orderBy("text_key").collect())
    for own, row in enumerate(large, items):
        sums[row.item] -= row.bytes
        sums[own] = row.bytes
    spark = docs.sparkSession
    owners = spark.createDataFrame([(row.text_key, own) for own, row in enumerate(large, items)], "text_key long, own int")
    placed = spark.createDataFrame(list(differencing(sums, shards).items()), "item int, shard int")
    rows = (rows.join(F.broadcast(owners), "text_key", "left").withColumn("item", F.coalesce("own", "item"))
            .join(F.broadcast(placed), "item").drop("own", "text_key"))

    # Slots: number small cells of a shard, and start each after the cells before it.
    cells = 64 + rows.count() // cell_rows
    rows = rows.withColumn("cell", F.pmod(F.xxhash64(ID, "size", F.lit("cell")), F.lit(cells)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy(ID, "size", "text_crc32"))
    return (rows.withColumn("within", within).join(starts, ["shard", "cell"])
            .select(ID, "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot")))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes over all documents."""
    return balanced_shards(read_corpus(spark, folder)).select(
        ID, "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
