"""Flight-delay lines: header removal, file-order ids, pinned placement.

The raw export is a set of CSV lines (``date,delay,distance,origin,
destination``) held as a one-column table in file order.  The job drops
every copy of the header line, numbers the remaining lines in storage
order, pins the hot origin ``ATL`` to partition 0 and spreads every other
line over partitions 1-3 by row id, then audits the physical placement.

Fields are found by splitting on every comma, without quote handling or
trimming, so ``' ATL'``, ``'atl'`` and ``'"ATL"'`` are not the pinned key.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import field
from tessera.operators.grouping import Key, group_first
from tessera.operators.placement import partition_audit, place_by_id, round_robin_or_pinned
from tessera.operators.sequence import number_in_storage_order
from tessera.sources.files import read_positioned_lines
from tessera.sources.tables import read_table, table_path

PINNED_ORIGIN = "ATL"
PARTITIONS = 4
# The header line of the export, as the stream job recognises it.
HEADER_LINE = "date,delay,distance,origin,destination"


def first_line(spark: SparkSession, root: str, text: bool = False) -> str | None:
    """The input's first line: line 0 of the first file by name that has rows.

    ``text`` reads ``root`` as raw text files instead of the Parquet table.
    Files are opened one after another until one has a row, of which only
    that row is read.
    """
    read, location = (spark.read.text, root) if text else (spark.read.parquet, table_path(root, "departure_lines"))
    for path in map(unquote, sorted(read(location).inputFiles())):
        row = read(path).first()
        if row is not None:
            return row["value"]
    return None


def raw_lines(spark: SparkSession, root: str, text: bool = False) -> DataFrame:
    """The raw lines: the Parquet table under ``root``, or text files at ``root``
    with their line numbers."""
    return read_positioned_lines(spark, root) if text else read_table(spark, root, "departure_lines")


def not_header(header: str | None) -> F.Column:
    return F.lit(True) if header is None else (F.col("value") != F.lit(header))


def kept_lines(spark: SparkSession, root: str, text: bool = False) -> DataFrame:
    """Lines other than the header, with their gap-free file-order ``row_id``
    and ``origin`` (fourth field, NULL when a line has fewer than four)."""
    header = first_line(spark, root, text)
    numbered = number_in_storage_order(raw_lines(spark, root, text), not_header(header))
    return numbered.select("row_id", "value", field("value", 3).alias("origin"))


def line_placement(spark: SparkSession, root: str, partitions: int = PARTITIONS, text: bool = False) -> DataFrame:
    """Every kept line with its row id, origin and target partition.

    The pinned origin goes to partition 0 and the other lines round-robin
    over partitions 1..``partitions - 1`` by row id.
    """
    lines = kept_lines(spark, root, text)
    return lines.withColumn(
        "partition", round_robin_or_pinned(F.col("origin"), PINNED_ORIGIN, F.col("row_id"), partitions))


def placed_lines(spark: SparkSession, root: str, partitions: int = PARTITIONS, text: bool = False) -> DataFrame:
    """Kept lines physically moved into their partitions 0..``partitions - 1``."""
    return place_by_id(line_placement(spark, root, partitions, text), "partition", partitions)


def partition_placement(spark: SparkSession, root: str, partitions: int = PARTITIONS) -> DataFrame:
    """Rows and pinned-origin rows in each physical partition, empty ones included.

    With the default four partitions every line passes through one of four
    tasks, as the placement asks; a larger ``partitions`` keeps the pinned
    origin alone in partition 0 while spreading the rest more widely.
    """
    placed = placed_lines(spark, root, partitions)
    return partition_audit(placed, partitions, F.col("origin") == F.lit(PINNED_ORIGIN))


def placement_preview(placed: DataFrame, rows: int = 5) -> DataFrame:
    """The first lines of the placed table, partition 0 first."""
    return (placed.withColumn("_pid", F.spark_partition_id())
            .orderBy("_pid", "row_id").limit(rows).drop("_pid"))


def _checked(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into (rows with typed fields, rows with a reason).

    A line must have exactly five fields: an eight-digit date, integer delay
    and distance (optional leading minus) and two three-letter upper-case
    airport codes.  The first broken rule is the reason.  Columns other than
    ``value`` stay.
    """
    parts = F.col("_f")
    code = r"^[A-Z]{3}\z"
    number = r"^-?[0-9]+\z"
    reason = (F.when(F.size(parts) != 5, "field_count")
              .when(~parts[0].rlike(r"^[0-9]{8}\z"), "date")
              .when(~(parts[1].rlike(number) & parts[2].rlike(number)), "number")
              .when(~parts[3].rlike(code), "origin")
              .when(~parts[4].rlike(code), "destination"))
    checked = lines.withColumn("_f", F.split("value", ",", -1)).withColumn("reason", reason)
    others = [c for c in lines.columns if c not in ("value", "origin")]
    bad = checked.filter(F.col("reason").isNotNull()).select(*others, "value", "reason")
    # A number too long for 64 bits is well formed, but has no value here: NULL.
    good = checked.filter(F.col("reason").isNull()).select(
        *others,
        parts[0].alias("date"),
        parts[1].try_cast("long").alias("delay"),
        parts[2].try_cast("long").alias("distance"),
        parts[3].alias("origin"),
        parts[4].alias("destination"))
    return good, bad


def line_quarantine(spark: SparkSession, root: str, text: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split kept lines into (good typed rows, bad rows with a reason), each with its ``row_id``."""
    return _checked(kept_lines(spark, root, text))


def bad_lines(spark: SparkSession, root: str) -> DataFrame:
    return line_quarantine(spark, root)[1]


def origin_share(spark: SparkSession, root: str) -> DataFrame:
    """Lines per origin and each origin's share of all kept lines (6 places).

    One pass: a rollup over origin gives the per-origin counts and, in its
    grand-total row, the count of all kept lines.
    """
    header = first_line(spark, root)
    lines = read_table(spark, root, "departure_lines").filter(not_header(header))
    rolled = (lines.select(field("value", 3).alias("origin")).rollup("origin")
              .agg(F.count(F.lit(1)).alias("lines"), F.grouping_id().alias("_gid")))
    # One row per origin plus the grand total.
    total = F.max(F.when(F.col("_gid") == 1, F.col("lines"))).over(Window.partitionBy())
    return (rolled.withColumn("share", F.round(F.col("lines") / total, 6)).filter(F.col("_gid") == 0)
            .select("origin", "lines", "share"))


def distinct_routes(spark: SparkSession, root: str, rsd: float = 0.015) -> DataFrame:
    """Lines and an estimate of distinct destinations per origin.

    Uses HyperLogLog++ with relative standard deviation ``rsd``: one small
    sketch per origin per task, merged after the shuffle, so a hot origin
    costs no more than any other.
    """
    header = first_line(spark, root)
    lines = read_table(spark, root, "departure_lines").filter(not_header(header))
    fields = lines.select(F.split("value", ",", -1).alias("_f")).filter(F.size("_f") >= 5)
    return (fields.groupBy(F.get("_f", 3).alias("origin"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct(F.get("_f", 4), rsd).alias("routes_estimate")))


def run_flights_job(spark: SparkSession, input_root: str, output_dir: str, text: bool = False) -> DataFrame:
    """Whole flights job; writes its outputs under ``output_dir``, replacing them.

    Reads the Parquet line table under ``input_root``, or with ``text`` the
    raw CSV text files at ``input_root``.  Outputs: ``placement_counts``
    (rows and pinned rows per partition), ``preview`` (first 5 placed
    lines), ``good_lines`` and ``quarantine``.  Returns the placement counts.
    """
    placed = placed_lines(spark, input_root, text=text)
    counts = partition_audit(placed, PARTITIONS, F.col("origin") == F.lit(PINNED_ORIGIN))
    out = output_dir.rstrip("/")
    counts.write.mode("overwrite").parquet(f"{out}/placement_counts")
    placement_preview(placed).write.mode("overwrite").parquet(f"{out}/preview")
    good, bad = line_quarantine(spark, input_root, text)
    good.write.mode("overwrite").parquet(f"{out}/good_lines")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/placement_counts")


# Reference SQL (DuckDB, over views named after the tables) stating what the
# queries above return; the tests compare each query with it.
_NUMBERED_LINES_SQL = """
WITH l AS (SELECT value, row_number() OVER () AS pos FROM departure_lines),
h AS (SELECT value FROM l WHERE pos = 1),
k AS (SELECT value, (row_number() OVER (ORDER BY pos) - 1)::BIGINT AS row_id,
             string_split(value, ',') AS f
      FROM l WHERE value <> (SELECT value FROM h)),
p AS (SELECT row_id, value, CASE WHEN len(f) >= 4 THEN f[4] END AS origin, f FROM k)
"""

LINE_PLACEMENT_SQL = _NUMBERED_LINES_SQL + """
SELECT row_id, value, origin,
       (CASE WHEN coalesce(origin = 'ATL', false) THEN 0 ELSE row_id % 3 + 1 END)::INTEGER AS partition
FROM p
"""

PARTITION_PLACEMENT_SQL = _NUMBERED_LINES_SQL + """,
placed AS (SELECT (CASE WHEN coalesce(origin = 'ATL', false) THEN 0 ELSE row_id % 3 + 1 END)::INTEGER AS partition,
                  coalesce(origin = 'ATL', false) AS pinned FROM p),
parts AS (SELECT range::INTEGER AS partition FROM range(4))
SELECT parts.partition, count(placed.partition)::BIGINT AS rows,
       coalesce(sum(CASE WHEN placed.pinned THEN 1 ELSE 0 END), 0)::BIGINT AS pinned_rows
FROM parts LEFT JOIN placed ON parts.partition = placed.partition
GROUP BY parts.partition
"""

LINE_QUARANTINE_SQL = _NUMBERED_LINES_SQL + """,
r AS (SELECT row_id, value,
  CASE WHEN len(f) <> 5 THEN 'field_count'
       WHEN NOT regexp_full_match(f[1], '[0-9]{8}') THEN 'date'
       WHEN NOT (regexp_full_match(f[2], '-?[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+')) THEN 'number'
       WHEN NOT regexp_full_match(f[4], '[A-Z]{3}') THEN 'origin'
       WHEN NOT regexp_full_match(f[5], '[A-Z]{3}') THEN 'destination' END AS reason
  FROM p)
SELECT row_id, value, reason FROM r WHERE reason IS NOT NULL
"""

ORIGIN_SHARE_SQL = """
WITH h AS (SELECT value FROM departure_lines LIMIT 1),
k AS (SELECT string_split(value, ',') AS f FROM departure_lines WHERE value <> (SELECT value FROM h))
SELECT CASE WHEN len(f) >= 4 THEN f[4] END AS origin, count(*)::BIGINT AS lines,
       round(count(*) / (SELECT count(*) FROM k), 6) AS share
FROM k GROUP BY 1
"""

ORIGIN_COUNTS_SQL = """
SELECT string_split(value, ',')[4] AS origin, count(*)::BIGINT AS lines
FROM departure_lines
WHERE value <> 'date,delay,distance,origin,destination' AND len(string_split(value, ',')) >= 4
GROUP BY 1
"""


def delay_by_origin(spark: SparkSession, root: str, late_minutes: int = 15) -> DataFrame:
    """Delay profile per origin over well-formed lines.

    Lines, mean and largest delay, mean distance, and the share of lines
    delayed by more than ``late_minutes`` minutes.
    """
    header = first_line(spark, root)
    good, _ = _checked(raw_lines(spark, root).filter(not_header(header)))
    return (good.groupBy("origin")
            .agg(F.count(F.lit(1)).alias("lines"), F.avg("delay").alias("avg_delay"),
                 F.max("delay").alias("max_delay"), F.avg("distance").alias("avg_distance"),
                 F.avg((F.col("delay") > late_minutes).cast("double")).alias("late_share")))


DELAY_BY_ORIGIN_SQL = LINE_QUARANTINE_SQL.replace(
    "SELECT row_id, value, reason FROM r WHERE reason IS NOT NULL",
    """SELECT f[4] AS origin, count(*)::BIGINT AS lines, avg(CAST(f[2] AS BIGINT)) AS avg_delay,
       max(CAST(f[2] AS BIGINT)) AS max_delay, avg(CAST(f[3] AS BIGINT)) AS avg_distance,
       avg(CASE WHEN CAST(f[2] AS BIGINT) > 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM r JOIN p USING (row_id) WHERE reason IS NULL GROUP BY f[4]""")


def airport_peak_hour(spark: SparkSession, root: str, minutes: int = 60) -> DataFrame:
    """The busiest ``minutes`` of each origin, and how late flights left in them.

    Lines are first counted per minute, so a day of one airport is a sliding
    sum over at most 1,440 rows.  Every minute with a departure opens a
    period, which ends at midnight at the latest; the earliest of equally
    busy ones counts.
    """
    good, _ = _checked(raw_lines(spark, root).filter(not_header(first_line(spark, root))))
    hour, minute = F.substring("date", 5, 2).cast("int"), F.substring("date", 7, 2).cast("int")
    counts = (good.where((hour < 24) & (minute < 60)).groupBy("origin", "date")
              .agg(F.count(F.lit(1)).alias("n"), F.count("delay").alias("known"), F.sum("delay").alias("delay")))
    ahead = (Window.partitionBy("origin", F.substring("date", 1, 4)).orderBy(hour * 60 + minute)
             .rangeBetween(0, minutes - 1))
    periods = counts.select("origin", "date", *[F.sum(c).over(ahead).alias(c) for c in ("n", "known", "delay")])
    peak = group_first(periods, ["origin"], [Key(F.col("n"), descending=True), Key(F.col("date"))],
                       {c: F.col(c) for c in ("date", "n", "known", "delay")})
    return peak.select("origin", F.col("date").alias("peak_start"), F.col("n").alias("departures"),
                       F.try_divide("delay", "known").alias("mean_delay"))


AIRPORT_PEAK_HOUR_SQL = LINE_QUARANTINE_SQL.replace("SELECT row_id, value, reason FROM r WHERE reason IS NOT NULL", """,
g AS (SELECT f[4] AS origin, f[1] AS start, f[1][1:4] AS day, CAST(f[1][5:6] AS INT) * 60 + CAST(f[1][7:8] AS INT) AS minute_of_day,
             CAST(f[2] AS BIGINT) AS delay
      FROM r JOIN p USING (row_id) WHERE reason IS NULL AND f[1][5:6] < '24' AND f[1][7:8] < '60'),
w AS (SELECT DISTINCT origin, start, count(*) OVER h AS n, avg(delay) OVER h AS mean_delay FROM g
      WINDOW h AS (PARTITION BY origin, day ORDER BY minute_of_day RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING))
SELECT origin, start AS peak_start, n::BIGINT AS departures, mean_delay FROM w
QUALIFY row_number() OVER (PARTITION BY origin ORDER BY n DESC, start) = 1""")
