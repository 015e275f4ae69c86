"""Immune-receptor repertoires: V-J gene pair usage and clonal diversity.

Calls are compared exactly as written: an ambiguous call ``'A,B'`` is its
own value and alleles differ.  One repertoire holds about 30% of sequences;
every output here is a hash aggregate, combined on the map side before the
shuffle, so that repertoire is reduced in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.grouping import attach_share
from tessera.sources.tables import read_table


def _called(spark: SparkSession, root: str) -> DataFrame:
    calls = read_table(spark, root, "gene_calls")
    return calls.filter(F.col("v_call").isNotNull() & F.col("j_call").isNotNull())


def pair_frequency(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (v_call, j_call) pairs; ties by the pair text."""
    pairs = _called(spark, root).groupBy("v_call", "j_call").agg(F.count(F.lit(1)).alias("sequences"))
    order = [F.col("sequences").desc(), F.col("v_call").asc(), F.col("j_call").asc()]
    top = pairs.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "v_call", "j_call", "sequences")


def pair_by_repertoire(spark: SparkSession, root: str) -> DataFrame:
    """Sequences per pair in each repertoire and their share of the repertoire."""
    counts = (_called(spark, root).groupBy("repertoire_id", "v_call", "j_call")
              .agg(F.count(F.lit(1)).alias("sequences")))
    return attach_share(counts, "sequences", "share", partition=["repertoire_id"])


def junction_diversity(spark: SparkSession, root: str, rsd: float = 0.015) -> DataFrame:
    """Sequences, productive sequences and distinct productive junctions per repertoire."""
    calls = read_table(spark, root, "gene_calls")
    productive = F.coalesce(F.col("productive"), F.lit(False))
    return (calls.groupBy("repertoire_id")
            .agg(F.count(F.lit(1)).alias("sequences"),
                 F.count_if(productive).alias("productive"),
                 F.approx_count_distinct(F.when(productive, F.col("junction_aa")), rsd)
                 .alias("junctions_estimate")))


# Reference SQL (DuckDB, over views named after the tables) stating what the
# queries above return; the tests compare each query with it.
PAIR_FREQUENCY_SQL = """
WITH p AS (
  SELECT v_call, j_call, count(*)::BIGINT AS sequences FROM gene_calls
  WHERE v_call IS NOT NULL AND j_call IS NOT NULL GROUP BY 1, 2)
SELECT (row_number() OVER (ORDER BY sequences DESC, v_call, j_call))::INTEGER AS rank, v_call, j_call, sequences
FROM p ORDER BY sequences DESC, v_call, j_call LIMIT 10
"""

PAIR_COUNTS_SQL = """
SELECT repertoire_id, v_call, j_call, count(*)::BIGINT AS sequences FROM gene_calls
WHERE v_call IS NOT NULL AND j_call IS NOT NULL GROUP BY 1, 2, 3
"""

PAIR_BY_REPERTOIRE_SQL = """
WITH p AS (""" + PAIR_COUNTS_SQL + """)
SELECT repertoire_id, v_call, j_call, sequences,
       sequences / sum(sequences) OVER (PARTITION BY repertoire_id) AS share
FROM p
"""


def gene_usage_by_locus(spark: SparkSession, root: str) -> DataFrame:
    """Per locus: sequences, productive share, distinct V and J calls, mean junction length."""
    calls = read_table(spark, root, "gene_calls")
    productive = F.coalesce(F.col("productive"), F.lit(False))
    return (calls.groupBy("locus")
            .agg(F.count(F.lit(1)).alias("sequences"),
                 F.avg(productive.cast("double")).alias("productive_share"),
                 F.count_distinct("v_call").alias("v_calls"),
                 F.count_distinct("j_call").alias("j_calls"),
                 F.avg(F.length("junction_aa")).alias("avg_junction_length")))


GENE_USAGE_BY_LOCUS_SQL = """
SELECT locus, count(*)::BIGINT AS sequences,
       avg(CASE WHEN coalesce(productive, false) THEN 1.0 ELSE 0.0 END) AS productive_share,
       count(DISTINCT v_call)::BIGINT AS v_calls, count(DISTINCT j_call)::BIGINT AS j_calls,
       avg(length(junction_aa)) AS avg_junction_length
FROM gene_calls GROUP BY locus
"""


def pair_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of each V-J pair against the number its two genes' usage explains.

    ``z`` measures the difference in standard deviations under independence;
    it is NULL where one gene makes up its whole locus.
    """
    counts = _called(spark, root).groupBy("locus", "v_call", "j_call").agg(F.count(F.lit(1)).alias("sequences"))

    def total(*columns: str) -> F.Column:
        # One row per pair here, not per sequence.
        return F.sum("sequences").over(Window.partitionBy(*columns)).cast("double")

    rest = (1 - F.col("n_v") / F.col("n")) * (1 - F.col("n_j") / F.col("n"))
    sized = (counts.withColumns({"n": total("locus"), "n_v": total("locus", "v_call"), "n_j": total("locus", "j_call")})
             .withColumn("expected", F.col("n_v") * F.col("n_j") / F.col("n")))
    whole = (F.col("n_v") == F.col("n")) | (F.col("n_j") == F.col("n"))
    z = F.when(~whole, (F.col("sequences") - F.col("expected")) / F.sqrt(F.col("expected") * rest))
    return sized.select("locus", "v_call", "j_call", "sequences", "expected",
                        (F.col("sequences") / F.col("expected")).alias("enrichment"), z.alias("z"))


def _repertoire_report(calls: DataFrame) -> DataFrame:
    """Pair usage and its diversity per repertoire; see ``repertoire_report``."""
    called = F.col("v_call").isNotNull() & F.col("j_call").isNotNull()
    pairs = (calls.groupBy("repertoire_id", F.when(called, F.col("v_call")).alias("v"),
                           F.when(called, F.col("j_call")).alias("j"))
             .agg(F.count(F.lit(1)).alias("n")))
    paired = F.when(F.col("v").isNotNull(), F.col("n"))
    top = F.min(F.when(F.col("v").isNotNull(), F.struct((-F.col("n")).alias("n"), "v", "j")))
    sums = pairs.groupBy("repertoire_id").agg(
        F.sum("n").alias("sequences"), F.coalesce(F.sum(paired), F.lit(0)).alias("paired"), F.count("v").alias("distinct_pairs"),
        top.alias("top"), F.sum(paired * F.log(paired)).alias("spread"))
    # exp of the entropy of p = n / paired.
    effective = F.when(F.col("paired") > 0, F.exp(F.log("paired") - F.col("spread") / F.col("paired")))
    return sums.select("repertoire_id", "sequences", "paired", "distinct_pairs", F.col("top.v").alias("top_v_call"),
                       F.col("top.j").alias("top_j_call"), (-F.col("top.n") / F.col("paired")).alias("top_share"),
                       effective.alias("effective_pairs"))


def repertoire_report(spark: SparkSession, root: str) -> DataFrame:
    """Per repertoire: its sequences, its V-J pairs, the most frequent one and the effective number of pairs.

    The effective number is that of equally frequent pairs with the same entropy.
    """
    return _repertoire_report(read_table(spark, root, "gene_calls"))


def run_genes_job(spark: SparkSession, input_root: str, output_dir: str) -> DataFrame:
    """Write the pair tables, the rows without a V or J call and the report; returns the report.

    Earlier outputs under ``output_dir`` are replaced.
    """
    out, calls = output_dir.rstrip("/"), read_table(spark, input_root, "gene_calls")
    tables = {
        "quarantine": calls.where(F.col("v_call").isNull() | F.col("j_call").isNull()),
        "vj_pair_frequency": pair_frequency(spark, input_root),
        "vj_pair_by_repertoire": pair_by_repertoire(spark, input_root),
        "report": _repertoire_report(calls),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/report")


PAIR_ENRICHMENT_SQL = """
WITH p AS (SELECT locus, v_call, j_call, count(*) AS n FROM gene_calls
           WHERE v_call IS NOT NULL AND j_call IS NOT NULL GROUP BY ALL),
t AS (SELECT locus, sum(n)::DOUBLE AS total FROM p GROUP BY 1),
v AS (SELECT locus, v_call, sum(n)::DOUBLE AS n_v FROM p GROUP BY 1, 2),
j AS (SELECT locus, j_call, sum(n)::DOUBLE AS n_j FROM p GROUP BY 1, 2)
SELECT locus, v_call, j_call, n::BIGINT AS sequences, n_v * n_j / total AS expected, n * total / (n_v * n_j) AS enrichment,
       CASE WHEN n_v < total AND n_j < total
            THEN (n - n_v * n_j / total) / sqrt(n_v * n_j / total * (1 - n_v / total) * (1 - n_j / total)) END AS z
FROM p JOIN t USING (locus) JOIN v USING (locus, v_call) JOIN j USING (locus, j_call)
"""

REPERTOIRE_REPORT_SQL = """
WITH p AS (""" + PAIR_COUNTS_SQL + """),
s AS (SELECT repertoire_id, count(*)::BIGINT AS sequences, count(v_call || j_call)::BIGINT AS paired FROM gene_calls GROUP BY 1),
d AS (SELECT p.repertoire_id, count(*) AS pairs, exp(-sum(sequences / n * ln(sequences / n))) AS effective
      FROM p JOIN (SELECT repertoire_id, sum(sequences) AS n FROM p GROUP BY 1) USING (repertoire_id) GROUP BY 1),
t AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY repertoire_id ORDER BY sequences DESC, v_call, j_call) = 1)
SELECT s.repertoire_id, s.sequences, s.paired, coalesce(d.pairs, 0)::BIGINT AS distinct_pairs, t.v_call AS top_v_call,
       t.j_call AS top_j_call, t.sequences / s.paired AS top_share, d.effective AS effective_pairs
FROM s LEFT JOIN d ON d.repertoire_id = s.repertoire_id LEFT JOIN t ON t.repertoire_id = s.repertoire_id
"""
