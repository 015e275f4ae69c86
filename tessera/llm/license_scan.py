"""Finds license names and notices in texts by voting on diagonals.

Every run of k words of a text is joined to the same run in the templates.
Matches of one copy of a template share the difference of their positions,
its diagonal.  Diagonals are counted, neighbouring ones merged where words
were added or lost, and each span is then verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import ID, bounded_broadcast, read_corpus, text_bytes, window_hashes, word_hashes

# Names of licenses, which must stand word by word.
NAMES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}
# Versions and usual notices.  Those of twelve words or more may differ a little.
NOTICES = {
    "gpl-2.0": "gnu general public license version 2",
    "gpl-3.0": "gnu general public license version 3",
    "apache-2.0": "apache license version 2 0",
    "cc-by-4.0": "cc by 4 0",
    "cc-by-nc": "cc by nc",
    "cc-by-sa": "cc by sa",
    "cc-by-nd": "cc by nd",
    "mpl-2.0": "mozilla public license version 2 0",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software "
                  "and associated documentation files to deal in the software without restriction",
    "bsd-notice": "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met",
    "isc-notice": "permission to use copy modify and or distribute this software for any purpose with or without "
                  "fee is hereby granted",
    "gpl-notice": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                  "published by the free software foundation",
    "apache-notice": "unless required by applicable law or agreed to in writing software distributed under the "
                     "license is distributed on an as is basis without warranties or conditions of any kind",
    "unlicense-notice": "this is free and unencumbered software released into the public domain",
}

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_SPANS = "array<struct<label:string,start:long,end:long,score:double>>"


def _spaced(text: bytes) -> bytes:
    """The text with A-Z in lower case and only spaces between words."""
    return text.lower().translate(_WORD_BYTES)


def _needed(words: int, share: float) -> int:
    """How many words of a template a span must have in place."""
    return words if words < 12 else int(np.ceil(share * words))


def template_runs(spark: SparkSession, templates: dict[str, str], width: int) -> DataFrame:
    """(hash, label, place) of every run of ``width`` words, or of a shorter template whole."""
    rows = []
    for label, text in templates.items():
        words, _ = word_hashes([_spaced(text.encode())])
        runs = window_hashes(words, min(width, len(words)))
        rows += [(int(run), label, place) for place, run in enumerate(runs)]
    return spark.createDataFrame(rows, "hash long, label string, place int")


def word_runs(docs: DataFrame, widths: list[int]) -> DataFrame:
    """(text_key, runs): hashes of a text's word runs, one row per width."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_hashes([_spaced(text) for text in batch["data"].to_pylist()])
            for width in widths:
                runs = window_hashes(words, width)
                ends = np.maximum(bounds[1:] - width + 1, bounds[:-1])
                # Runs that would reach into the next text are left out.
                inside = np.zeros(len(words) + 1, np.int64)
                np.add.at(inside, bounds[:-1], 1)
                np.add.at(inside, ends, -1)
                kept = runs[np.cumsum(inside)[:len(runs)] > 0]
                offsets = np.concatenate([[0], np.cumsum(ends - bounds[:-1])]).astype(np.int32)
                yield pa.record_batch({"text_key": batch["text_key"],
                                       "runs": pa.ListArray.from_arrays(pa.array(offsets), pa.array(kept))})

    return docs.select("text_key", "data").mapInArrow(hashed, "text_key long, runs array<long>")


def candidate_spans(runs: DataFrame, templates: DataFrame, slack: int = 3) -> DataFrame:
    """(text_key, spans): per text, labels with the diagonals that may form one span.

    A diagonal joins the one before it if it lies at most ``slack`` words
    aside and holds another part of the template.
    """
    hits = runs.select("text_key", F.posexplode("runs").alias("at", "hash")).join(F.broadcast(templates), "hash")
    diagonals = (hits.groupBy("text_key", "label", (F.col("at") - F.col("place")).alias("diagonal"))
                 .agg(F.min("place").alias("first"), F.max("place").alias("last")))
    order = Window.partitionBy("text_key", "label").orderBy("diagonal")
    apart = ((F.col("diagonal") - F.lag("diagonal").over(order) > slack)
             | ((F.col("first") <= F.lag("last").over(order)) & (F.col("last") >= F.lag("first").over(order))))
    spans = (diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("new").over(order))
             .groupBy("text_key", "label", "span").agg(F.sort_array(F.collect_list("diagonal")).alias("diagonals")))
    return spans.groupBy("text_key").agg(F.collect_list(F.struct("label", "diagonals")).alias("spans"))


def license_spans(docs: DataFrame, templates: dict[str, str] | None = None, *, width: int = 4,
                  share: float = 0.75) -> DataFrame:
    """(doc_id, n_words, spans) of every row of ``docs``.

    Each span has the template's ``label``, its first word and the one
    after its last (counted from 0), and as ``score`` the share of the
    template's words found in place: all of a short template's, ``share``
    or more of one of twelve words and up.

    Texts are read whole; NULL is the empty text, which has no words and no
    spans.  Repeated rows are returned each; rows without id are searched
    too; other columns of ``docs`` are ignored.
    """
    spark, templates = docs.sparkSession, NAMES | NOTICES if templates is None else templates
    words_of = {label: _spaced(text.encode()).split() for label, text in templates.items()}
    if not all(words_of.values()):
        raise ValueError("a template has no words")
    texts = docs.select(F.col(ID), text_bytes().alias("data")).withColumn("text_key", F.xxhash64("data"))
    widths = sorted({min(width, len(words)) for words in words_of.values()})
    found = candidate_spans(word_runs(texts, widths), template_runs(spark, templates, width))
    size = F.lit(16) + F.aggregate("spans", F.lit(0), lambda n, s: n + 24 + 4 * F.size(s["diagonals"]))
    found = bounded_broadcast(found, size=size)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans = [], []
            for data, candidates in zip(batch["data"].to_pylist(), batch["spans"].to_pylist()):
                words, good = _spaced(data).split(), []
                for candidate in candidates or ():
                    template = words_of[candidate["label"]]
                    places = {place: at for diagonal in candidate["diagonals"] for place, word in enumerate(template)
                              if 0 <= (at := place + diagonal) < len(words) and words[at] == word}
                    if len(places) >= _needed(len(template), share):
                        good.append({"label": candidate["label"], "start": min(places.values()),
                                     "end": max(places.values()) + 1, "score": len(places) / len(template)})
                counts.append(len(words))
                spans.append(sorted(good, key=lambda s: (s["start"], s["label"])))
            kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                       ("score", pa.float64())]))
            yield pa.record_batch({ID: batch[ID], "n_words": pa.array(counts, pa.int64()), "spans": pa.array(spans, kind)})

    kind = docs.schema[ID].dataType.simpleString()
    return (texts.join(found, "text_key", "left").select(ID, "data", "spans")
            .mapInArrow(verify, f"{ID} {kind}, n_words long, spans {_SPANS}"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License names and labels found in every document."""
    names = F.filter("spans", lambda s: s["label"].isin(*NAMES))
    starts = F.transform("names", lambda s: s["start"])

    def labels(spans: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return (license_spans(read_corpus(spark, folder)).withColumn("names", names)
            .select(ID, "n_words", F.size("names").cast("long").alias("n_base"),
                    F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                    labels("names").alias("base_labels"), labels("spans").alias("labels"),
                    F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score")))
