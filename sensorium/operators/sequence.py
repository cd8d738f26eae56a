"""Order-dependent operators on per-key sequences that stay balanced under skew.

A plain ``Window.partitionBy(key).orderBy(time)`` sends all rows of a key to one
task, so a sensor holding a third of the readings would be sorted by a single
task. Instead:

* ``number_rows`` numbers rows inside (key, time slice) partitions and adds each
  slice's offset, a running count over the small per-slice table; the value of the
  row before comes along, from the same sort or from that table;
* ``rolling_previous`` evaluates a frame of the N preceding rows inside fixed-size
  chunks of the sequence, each chunk carrying the N rows before it;
* ``run_ids`` numbers runs (islands) with the same two-level running count.

The partition size of every window is then bounded by the slice or chunk size,
never by the size of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 1 << 20


def number_rows(df: DataFrame, keys: list[str], order: list[str], slice_expr: Column, seq: str = "_seq",
                previous: list[str] | None = None) -> DataFrame:
    """Add ``seq``: the 1-based position of each row within its key in ``order``, and ``prev_<column>`` for each column
    in ``previous``: its value in the row before, within the key.

    ``slice_expr`` cuts a key's rows into ordered slices (for example the hour of
    the reading time); it must be monotone in ``order``. The row before a slice's first
    row is the last one of the slice before, which the small per-slice table holds.
    """
    previous = previous or []
    sliced = df.withColumn("_slice", slice_expr)
    w = Window.partitionBy(*keys, "_slice").orderBy(*order)
    numbered = sliced.select("*", F.row_number().over(w).alias("_rn"),
                             *[F.lag(c).over(w).alias(f"prev_{c}") for c in previous])
    last = [F.max_by(F.struct(*previous), "_rn").alias("_last")] if previous else []
    slices = numbered.groupBy(*keys, "_slice").agg(F.max("_rn").alias("_c"), *last)
    in_order = Window.partitionBy(*keys).orderBy("_slice")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(*keys, "_slice", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
                            *([F.lag("_last").over(in_order).alias("_before")] if previous else []))
    joined = numbered.join(offsets, keys + ["_slice"]).withColumn(seq, (F.col("_off") + F.col("_rn")).cast("long"))
    for c in previous:
        joined = joined.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col("_before")[c]).otherwise(F.col(f"prev_{c}")))
    return joined.drop("_off", "_rn", "_slice", "_before")


def _chunked(df: DataFrame, seq: str, chunk_rows: int) -> DataFrame:
    return df.withColumn("_chunk", F.floor((F.col(seq) - 1) / F.lit(chunk_rows)))


def rolling_previous(df: DataFrame, keys: list[str], value: str, n: int, seq: str = "_seq",
                     chunk_rows: int | None = None) -> DataFrame:
    """Count, mean and sample stddev of ``value`` over the ``n`` rows before each row.

    Adds ``hist_n``, ``hist_mean`` and ``hist_sd``. Every row is also copied, as
    context, into each later chunk whose first ``n`` predecessors include it
    (the next chunk only, when chunks are longer than ``n``); context rows are
    dropped after the window.
    """
    chunk_rows = chunk_rows or CHUNK_ROWS
    reach = -(-n // chunk_rows)
    base = _chunked(df, seq, chunk_rows).withColumn("_ctx", F.lit(False))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(reach)))
    tail = (base.where((F.col(seq) - 1) % F.lit(chunk_rows) >= F.lit(max(chunk_rows - n, 0)))
            .withColumn("_ahead", ahead)
            .withColumn("_chunk", F.col("_chunk") + F.col("_ahead"))
            .where(F.col(seq) >= F.col("_chunk") * F.lit(chunk_rows) + 1 - F.lit(n))
            .drop("_ahead").withColumn("_ctx", F.lit(True)))
    both = base.unionByName(tail)
    w = Window.partitionBy(*keys, "_chunk").orderBy(seq).rowsBetween(-n, -1)
    stats = (both.withColumn("hist_n", F.count(value).over(w))
             .withColumn("hist_mean", F.avg(value).over(w))
             .withColumn("hist_sd", F.stddev_samp(value).over(w)))
    return stats.where(~F.col("_ctx")).drop("_ctx", "_chunk")


def run_ids(df: DataFrame, keys: list[str], starts: Column, seq: str = "_seq", run: str = "_run",
            chunk_rows: int | None = None) -> DataFrame:
    """Add ``run``: the number of run starts up to and including each row, within the key.

    Rows with equal ``run`` form one run (an island); aggregate them by
    (keys, run), which combines map-side however long a run is.
    """
    base = _chunked(df, seq, chunk_rows or CHUNK_ROWS).withColumn("_start", starts.cast("long"))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(seq).rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    base = base.withColumn("_cum", F.sum("_start").over(inside))
    sums = base.groupBy(*keys, "_chunk").agg(F.sum("_start").alias("_cs"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("_coff", F.coalesce(F.sum("_cs").over(before), F.lit(0))).drop("_cs")
    return (base.join(offsets, keys + ["_chunk"])
            .withColumn(run, F.col("_coff") + F.col("_cum"))
            .drop("_coff", "_cum", "_start", "_chunk"))


def hour_slice(ts: str = "reading_time") -> Column:
    return F.date_trunc("hour", F.col(ts))


def cumulative_sums(df: DataFrame, keys: list[str], cols: list[str], seq: str = "_seq",
                    chunk_rows: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Add ``prefix + c``: the sum of ``c`` over all rows before each row within the key.

    Same two-level scheme as ``run_ids``: a running sum inside each chunk plus the
    sums of the earlier chunks from a small per-chunk table.
    """
    base = _chunked(df, seq, chunk_rows or CHUNK_ROWS)
    inside = Window.partitionBy(*keys, "_chunk").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    for c in cols:
        base = base.withColumn(f"_in_{c}", F.coalesce(F.sum(c).over(inside), F.lit(0.0)))
    sums = base.groupBy(*keys, "_chunk").agg(*[F.sum(c).alias(f"_cs_{c}") for c in cols])
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    for c in cols:
        sums = sums.withColumn(f"_co_{c}", F.coalesce(F.sum(f"_cs_{c}").over(before), F.lit(0.0)))
    offs = sums.select(*keys, "_chunk", *[f"_co_{c}" for c in cols])
    out = base.join(offs, keys + ["_chunk"])
    for c in cols:
        out = out.withColumn(prefix + c, F.col(f"_co_{c}") + F.col(f"_in_{c}")).drop(f"_co_{c}", f"_in_{c}")
    return out.drop("_chunk")


def previous_maximum(df: DataFrame, keys: list[str], value: str, seq: str = "_seq", chunk_rows: int | None = None,
                     name: str = "max_before") -> DataFrame:
    """Add ``name``: the greatest ``value`` over all rows before each row within the key, null for the first row.

    Same two-level scheme as ``run_ids``, with maxima in place of sums.
    """
    base = _chunked(df, seq, chunk_rows or CHUNK_ROWS)
    inside = Window.partitionBy(*keys, "_chunk").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    base = base.withColumn("_own", F.max(value).over(inside))
    tops = base.groupBy(*keys, "_chunk").agg(F.max(value).alias("_top"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select(*keys, "_chunk", F.max("_top").over(before).alias("_before"))
    return base.join(tops, [*keys, "_chunk"]).withColumn(name, F.greatest("_own", "_before")).drop("_own", "_before", "_chunk")
