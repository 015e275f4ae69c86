"""Gap-free row numbering without funnelling rows through one task.

``number_in_storage_order`` numbers the rows of a Parquet scan that pass a
predicate 0, 1, 2, ... in storage order (files by name, rows in file order),
like an RDD ``zipWithIndex`` after a ``filter``.  Every row carries its file
and its position in it (``_metadata.row_index``), and positions are cut into
blocks.  One small aggregate finds each block's kept rows and the positions
of its dropped ones; a running sum over the blocks gives their first ids.  A
kept row's id is then its block's first id, plus its position in the block,
less the dropped rows before it (a binary search in the JVM): two scans,
however many rows are dropped, and no shuffle of rows as long as the table of
blocks is small enough to send to every task.

``number_in_order`` gives 1-based positions in a total order.  Small inputs
use one window; large ones are sorted once (range partitioned), written with
their partition and in-partition index to the checkpoint folder so both
passes see the same placement, and numbered with per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.lookup import measured_side
from tessera.session import checkpoint_root

BLOCK_ROWS = 1 << 20


def with_storage_position(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_pos``: the source file and the row's index in it.

    A DataFrame that already carries both (text lines from
    ``sources.files.read_positioned_lines``) is returned as it is.
    """
    if "_file" in df.columns and "_pos" in df.columns:
        return df
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_pos"))


def count_below(sorted_values: str, value: str) -> F.Column:
    """How many entries of the ascending array column are below ``value``.

    A binary search written as a JVM-side ``aggregate``: about log2(n) steps
    per row, whatever the array length.
    """
    arr = f"coalesce({sorted_values}, array())"
    steps = f"CAST(ceil(log2(size({arr}) + 1)) AS INT) + 1"
    mid = "(acc.lo + acc.hi) DIV 2"
    return F.expr(
        f"aggregate(sequence(1, {steps}), named_struct('lo', 0L, 'hi', CAST(size({arr}) AS BIGINT)), "
        f"(acc, i) -> IF(acc.lo < acc.hi, IF(element_at({arr}, CAST({mid} AS INT) + 1) < {value}, "
        f"named_struct('lo', {mid} + 1, 'hi', acc.hi), named_struct('lo', acc.lo, 'hi', {mid})), acc), "
        f"acc -> acc.lo)")


def number_in_storage_order(df: DataFrame, keep: Column, id_col: str = "row_id",
                            block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Keep rows where ``keep`` is true and number them in storage order.

    ``df`` must come straight from a Parquet scan so that each row still
    knows its file and position, or carry ``_file`` and ``_pos`` itself.
    The result has ``df``'s columns plus ``id_col`` (bigint, 0-based, no
    gaps).
    """
    cols = [c for c in df.columns if c not in ("_file", "_pos")]
    base = (with_storage_position(df).withColumn("_keep", F.coalesce(keep, F.lit(False)))
            .withColumn("_block", F.expr(f"_pos DIV {block_rows}")))
    blocks = (base.groupBy("_file", "_block")
              .agg(F.count_if("_keep").alias("_kept"),
                   F.sort_array(F.collect_list(F.when(~F.col("_keep"), F.col("_pos")))).alias("_gaps")))
    # One row per block: the table that this window sorts is the data size
    # divided by the block size.
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_file", "_block", "_gaps",
                            F.coalesce(F.sum("_kept").over(before), F.lit(0)).alias("_offset"))
    offsets = measured_side(offsets, 64 + F.length("_file") + 8 * F.size("_gaps"))
    kept = base.filter("_keep").join(offsets, ["_file", "_block"])
    gaps = F.when(F.size("_gaps") == 0, 0).otherwise(count_below("_gaps", "_pos"))
    row_id = F.col("_offset") + F.col("_pos") - F.col("_block") * F.lit(block_rows) - gaps
    return kept.select(*cols, row_id.cast("long").alias(id_col))


def number_in_order(df: DataFrame, order: list[Column], position_col: str = "position",
                    single_task_rows: int = 1_000_000) -> DataFrame:
    """Add a 1-based ``position_col`` following the total order ``order``.

    Rows equal in every order key take consecutive positions.  The rows are
    counted first: up to ``single_task_rows`` rows are numbered by one
    window in one task.  Larger inputs are sorted (range partitioned) and
    written once to the checkpoint folder (``DataFrame.checkpoint``) with
    their partition and in-partition index, so that the per-partition counts
    and the final numbering read the same placement even if an executor is
    lost in between; offsets per partition then give the positions.
    """
    if df.count() <= single_task_rows:
        return df.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    checkpoint_root(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per sorted partition.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    first_id = F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = (sorted_rows.join(F.broadcast(offsets), "_pid")
                .withColumn(position_col,
                            (F.col("_offset") + F.col("_mid") - first_id + 1).cast("int")))
    return numbered.drop("_pid", "_mid", "_offset")
