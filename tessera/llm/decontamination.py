"""Benchmark passages in documents, found with spaced seeds.

A spaced seed hashes some words of a short window and ignores the others,
so a passage still hits when words at ignored positions were replaced.
Hits align a benchmark item with places in a document; the item is then
compared with them word by word, and long enough stretches count.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import ID, TEXT, bounded_broadcast, read_corpus, unused_name

# Word positions that each seed hashes, of a window of seven.
MASKS = ((0, 1, 2, 4, 6), (0, 2, 3, 5, 6))
# Shorter items hold too few windows; runs of words find them.
LONG = 15


def _words(column: str = TEXT) -> Column:
    text = F.btrim(F.coalesce(F.col(column), F.lit("")), F.lit(" \t\n\x0B\f\r"))
    return F.split(F.lower(text), r"[ \t\n\x0B\f\r]+")


def _run_length(n: Column, percent: int) -> Column:
    """Length of the run of words that stays whole wherever up to 100 - ``percent`` % of ``n`` words differ."""
    differ = F.floor(n * (100 - percent) / 100)
    return F.ceil((n - differ) / (differ + 1)).cast("int")


def _hash(mask: tuple[int, ...]) -> Column:
    """Hash of the words of a window from ``at`` that the mask names."""
    return F.xxhash64(F.lit(sum(1 << k for k in mask)), *[F.get("words", F.col("at") + k) for k in mask])


def _seeds(table: DataFrame, key: str, seeds: list[Column]) -> DataFrame:
    """(key, at, seed) for every word of a text and every seed that is not NULL there."""
    # The outer forms keep the optimizer from splitting each text a second
    # time in a filter on the number of words.
    return (table.select(key, _words().alias("words"))
            .select(key, "words", F.explode_outer(F.sequence(F.lit(0), F.size("words") - 1)).alias("at"))
            .select(key, "at", F.explode_outer(F.array(*seeds)).alias("seed")).where("seed is not null"))


def _best_place(places: Column, percent: int, least: int) -> Column:
    """The place of an item with most words, or NULL if no stretch is long enough.

    ``places`` holds (shift, equal) in order of ``shift``: which words of the
    item stand in the document when it begins there.  Words added to or
    missing from a passage continue it at another shift.  So a place also
    counts words found at the shifts up to one item's length before it,
    except single ones, which chance explains.
    """
    n = F.size(places[0]["equal"])
    length = F.least(n, F.lit(least))

    def long_enough(found: Column) -> Column:
        # Some stretch of at least ``length`` words has its share of found
        # ones if the running balance ends no lower than it began.
        def balance(k: Column) -> Column:
            return F.when(F.get(found, k), 100 - percent).otherwise(-percent)

        def step(state: Column, k: Column) -> Column:
            total = state["total"] + balance(k)
            start = state["start"] + F.when(k >= length, balance(k - length)).otherwise(0)
            low = F.least(state["low"], start)
            return F.struct(total.alias("total"), start.alias("start"), low.alias("low"),
                            (state["good"] | ((k + 1 >= length) & (total >= low))).alias("good"))

        zero = F.struct(F.lit(0).alias("total"), F.lit(0).alias("start"), F.lit(0).alias("low"),
                        F.lit(False).alias("good"))
        return F.aggregate(F.sequence(F.lit(0), n - 1), zero, step, lambda state: state["good"])

    def visit(state: Column, place: Column) -> Column:
        equal, shift = place["equal"], place["shift"]
        found = F.transform(equal, lambda e, k: e | F.coalesce(F.get(state["last"], k) >= shift - n, F.lit(False)))
        last = F.transform(equal, lambda e, k: F.when(
            e & (F.coalesce(F.get(equal, k - 1), F.lit(False)) | F.coalesce(F.get(equal, k + 1), F.lit(False))),
            shift).otherwise(F.get(state["last"], k)))
        return F.struct(last.alias("last"), F.concat(state["found"], F.array(
            F.struct(shift.alias("shift"), found.alias("found")))).alias("found"))

    zero = F.struct(F.expr("cast(array() as array<int>)").alias("last"),
                    F.expr("cast(array() as array<struct<shift: int, found: array<boolean>>>)").alias("found"))
    merged = F.aggregate(places, zero, visit, lambda state: state["found"])
    good = F.filter(merged, lambda place: long_enough(place["found"]))
    return F.array_max(F.transform(good, lambda place: F.struct(
        F.size(F.filter(place["found"], lambda f: f)).alias("n_matched"), (-place["shift"]).alias("before"))))


def _row_key(table_id: str) -> Column:
    """Key of a row that may lack an id or share it with other texts."""
    return F.xxhash64(table_id, TEXT)


def _passages(docs: DataFrame, benchmark: DataFrame, percent: int, least: int) -> DataFrame:
    """The rows of ``benchmark_passages`` with the key of the document's row."""
    benchmark = (benchmark.where(F.col(TEXT).rlike(r"[^ \t\n\x0B\f\r]"))
                 .select(_row_key("item_id").alias("item"), "item_id", TEXT))
    docs = docs.select(_row_key(ID).alias("row"), ID, TEXT)
    items = benchmark.select("item", "item_id", _words().alias("item_words")).distinct()
    n = F.size("words")
    run = F.when(n < LONG, _run_length(n, percent))
    runs = [tuple(range(row.run)) for row in
            benchmark.select(_words().alias("words")).select(run.alias("run")).where("run is not null").distinct().collect()]
    seeds = _seeds(benchmark, "item", [
        *[F.when((n >= LONG) & (F.col("at") + mask[-1] < n), _hash(mask)) for mask in MASKS],
        *[F.when((run == len(mask)) & (F.col("at") + mask[-1] < n), _hash(mask)) for mask in runs],
    ]).withColumnRenamed("at", "item_at")
    hits = (_seeds(docs, "row", [_hash(mask) for mask in (*MASKS, *runs)])
            .join(bounded_broadcast(seeds.distinct()), "seed")
            .select("row", F.struct("item", (F.col("at") - F.col("item_at")).alias("shift")).alias("hit"))
            .groupBy("row").agg(F.collect_set("hit").alias("hits")))
    # A hit takes 32 bytes; a word 16 and its letters.
    hits = bounded_broadcast(hits, size=16 + 32 * F.size("hits"))
    items = bounded_broadcast(items, size=16 * F.size("item_words") + F.octet_length(F.array_join("item_words", "")))
    places = (docs.join(hits, "row")
              .select("row", ID, _words().alias("words"), F.explode("hits").alias("hit"))
              .select("row", ID, "words", "hit.item", "hit.shift")
              .join(items, "item"))
    equal = F.transform("item_words", lambda word, k: word.eqNullSafe(F.get("words", F.col("shift") + k)))
    return (places.select("row", ID, "item", "item_id", F.struct("shift", equal.alias("equal")).alias("place"))
            .groupBy("row", ID, "item", "item_id").agg(F.sort_array(F.collect_set("place")).alias("places"))
            .select("row", ID, "item_id", F.size(F.col("places")[0]["equal"]).alias("n_words"),
                    _best_place(F.col("places"), percent, least).alias("best"))
            .where("best is not null")
            .select("row", ID, "item_id", (-F.col("best.before")).alias("first_word"), "best.n_matched", "n_words"))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, percent: int = 75,
                       least: int = 13) -> DataFrame:
    """Benchmark items that documents contain, whole or in part.

    One row per document and item where a stretch of at least ``least`` of
    the item's words, or the whole item if it is shorter, stands in the
    document with at least ``percent`` of its words, ignoring case.  Words
    may be replaced, added or missing.  ``first_word`` is where the item
    begins at the best such place (negative if the document starts inside
    the item); ``n_matched`` of its ``n_words`` are there.  Items of fewer
    than ``LONG`` words are found wherever that many words stand in place;
    of longer ones, places without a window that fits a seed are missed,
    about one in a hundred with a quarter of the words replaced.  Rows
    without id are searched like any other; rows equal in id and text count
    as one.  Texts without words give no rows.
    """
    return _passages(docs, benchmark, percent, least).drop("row")


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_passages(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, percent: int = 75, least: int = 13) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item or a long part of one."""
    name = unused_name(docs, "leaked")
    leaked = _passages(docs, benchmark, percent, least).select(F.col("row").alias(name)).distinct()
    return docs.join(bounded_broadcast(leaked), _row_key(ID) == F.col(name), "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without benchmark passages, the benchmark being a table of ``folder``."""
    return drop_leaked(docs, read_corpus(spark, folder, "benchmark"))
