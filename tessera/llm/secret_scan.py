"""Secrets in documents, told apart from widely copied examples.

Candidates are found by pattern in every text.  Their values are hashed
and counted over the whole corpus by owner: a value that many owners hold
is an example from some manual, one that a single owner holds looks live.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import ID, TEXT, bounded_broadcast, materialise, read_corpus

# Kind, pattern, group that holds the value, shortest value.  ``key`` finds
# long mixed tokens without a telltale name beside them.
KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("key", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{20,}", 0, 20),
]


def _spans(order: int, kind: str, group: int, shortest: int) -> Column:
    """Spans of a kind's matches: the texts between matches give the offsets."""
    matches, gaps = F.col(f"{kind}_matches"), F.col(f"{kind}_gaps")

    def length(parts: Column, count: Column) -> Column:
        return F.aggregate(F.slice(parts, 1, count), F.lit(0), lambda total, part: total + F.length(part))

    def span(match: Column, i: Column) -> Column:
        start = length(gaps, i + 1) + length(matches, i)
        value = F.get(f"{kind}_values", i)
        return F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
                        (start + F.length(match)).alias("end"),
                        F.length(value).alias("length"), F.sha2(value, 256).alias("value"))

    return F.filter(F.transform(matches, span), lambda found: found["length"] >= shortest)


def candidates(docs: DataFrame, owner: str = "source") -> DataFrame:
    """Every document (row, doc_id, owner) with the spans of its candidates."""
    text = F.coalesce(F.col(TEXT), F.lit(""))
    hit = docs.select(F.monotonically_increasing_id().alias("row"), ID, F.col(owner).cast("string").alias("owner"),
                      text.alias(TEXT))
    found = hit.select("row", ID, "owner", TEXT, *[
        F.regexp_extract_all(TEXT, F.lit(pattern), F.lit(0)).alias(f"{kind}_matches") for kind, pattern, _, _ in KINDS])
    some = {kind: F.size(f"{kind}_matches") > 0 for kind, *_ in KINDS}
    found = found.select("*", *[
        F.when(some[kind], F.split(TEXT, pattern, -1)).alias(f"{kind}_gaps") for kind, pattern, _, _ in KINDS], *[
        (F.when(some[kind], F.regexp_extract_all(TEXT, F.lit(pattern), F.lit(group))) if group
         else F.col(f"{kind}_matches")).alias(f"{kind}_values") for kind, pattern, group, _ in KINDS])
    spans = [F.when(some[kind], _spans(i, kind, group, shortest)) for i, (kind, _, group, shortest) in enumerate(KINDS)]
    empty = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,length:int,value:string>>")
    return found.select("row", ID, "owner", F.concat(*[F.coalesce(s, empty) for s in spans]).alias("spans"))


def scan_secrets(docs: DataFrame, owner: str = "source", example_owners: int = 3) -> DataFrame:
    """(doc_id, findings) for every document, findings ordered by place.

    A finding has start and end in code points, kind, the number of owners
    of its value and whether it is ``live``: held by fewer than
    ``example_owners`` owners.  Findings of kind ``key`` are reported only
    if one owner alone holds the value and no named finding covers the
    place.  NULL texts have no findings; a NULL owner counts as one owner.
    """
    found = materialise(candidates(docs, owner), "secret-candidates")
    single = (found.where(F.size("spans") > 0)
              .select("row", ID, F.coalesce("owner", F.lit("")).alias("owner"), F.explode("spans").alias("span")))
    owners = (single.groupBy(F.col("span.value").alias("value"), "owner").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("value").agg(F.count(F.lit(1)).alias("owners")).where("owners > 1"))
    judged = (single.withColumn("value", F.col("span.value")).join(bounded_broadcast(owners), "value", "left")
              .withColumn("owners", F.coalesce("owners", F.lit(1))))
    finding = F.struct("span.start", "span.order", "span.kind", "span.end", "owners",
                       (F.col("owners") < example_owners).alias("live"))
    with_findings = judged.groupBy("row").agg(
        F.first(ID).alias(ID), F.sort_array(F.collect_list(finding)).alias("all"))
    named = F.filter("all", lambda f: f["kind"] != "key")
    kept = F.filter("all", lambda f: (f["kind"] != "key") | (
        (f["owners"] == 1) & ~F.exists("named", lambda g: (g["start"] < f["end"]) & (f["start"] < g["end"]))))
    with_findings = with_findings.withColumn("named", named).select(ID, kept.alias("findings"))
    none = found.where(F.size("spans") == 0).select(ID, F.array().cast(with_findings.schema["findings"].dataType)
                                                    .alias("findings"))
    return reduce(DataFrame.unionByName, [none, with_findings])


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of every document as counts and as lists of spans."""
    rows = scan_secrets(read_corpus(spark, folder))

    def written(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return rows.select(
        ID, count("assign"), count("access"), count("hex"),
        F.sha2(written(F.filter("findings", lambda f: f["kind"] != "key")), 256).alias("base_sha256"),
        written(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda f: f["live"])).cast("long").alias("n_live"))
