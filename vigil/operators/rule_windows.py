"""Per-second partials and the rule windows built on them.

Matches are first folded into one row per (rule, group key, second): the partial
count, sum, minimum, maximum and the same over the second's distinct values. A key holds
at most one row per second of history. Windows are then range frames over those rows (see
``operators.frames``). Matches can also be folded where their frames are computed, which
saves a shuffle; a busy key is then spread by runs of blocks instead of seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.reads import VALUE_TYPE
from vigil.operators.frames import bounded_frame

RULE_KEY = ["ruleId", "groupKey"]
RULE_KEY_SCHEMA = "ruleId string, groupKey array<string>"


def epoch_second(ts: Column) -> Column:
    return F.unix_seconds(F.date_trunc("second", ts))


def second_partials(matches: DataFrame, extra_keys: list[str] | None = None,
                    flags: dict[str, Column] | None = None) -> DataFrame:
    """One row per (rule, key, second): n, sum, min, max, nDistinct, sumDistinct.

    ``extra_keys`` are carried as further grouping columns; ``flags`` are boolean columns
    OR-ed over the second (for example whether any match was under an active rule).
    """
    keys = RULE_KEY + (extra_keys or [])
    flags = flags or {}
    with_sec = matches.withColumn("sec", epoch_second(F.col("startTime")))
    flag_cols = {name: F.coalesce(col, F.lit(False)).alias(name) for name, col in flags.items()}
    # the bare values are shuffled once, by second: a distinct aggregate would shuffle its wider rows twice
    by_second = with_sec.select(*keys, "sec", "value", *flag_cols.values()).repartition(*keys, "sec")
    return folded_seconds(by_second, keys, list(flags))


def folded_seconds(matches: DataFrame, keys: list[str], flags: list[str] | None = None) -> DataFrame:
    """The partials of matches that lie together already, by ``keys`` and ``sec``."""
    return matches.groupBy(*keys, "sec").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").cast(VALUE_TYPE).alias("sum"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count_distinct("value").alias("nDistinct"),
        F.sum_distinct("value").cast(VALUE_TYPE).alias("sumDistinct"),
        *[F.bool_or(n).alias(n) for n in flags or []],
    )


def window_cells(partials: DataFrame, distinct: bool = False) -> DataFrame:
    """What each second contributes to a window: its count, total, minimum and maximum.

    For counting rules the function runs over per-second counts; otherwise over values.
    With ``distinct`` equal values within a second count once.
    """
    one = F.lit(1).cast(VALUE_TYPE)
    count_rule = F.col("countRule")
    if distinct:
        cn = F.when(count_rule, F.lit(1)).otherwise(F.col("nDistinct"))
        cs = F.when(count_rule, one).otherwise(F.col("sumDistinct"))
        cmin = F.when(count_rule, one).otherwise(F.col("min"))
        cmax = F.when(count_rule, one).otherwise(F.col("max"))
    else:
        n_dec = F.col("n").cast(VALUE_TYPE)
        cn = F.when(count_rule, F.lit(1)).otherwise(F.col("n"))
        cs = F.when(count_rule, n_dec).otherwise(F.col("sum"))
        cmin = F.when(count_rule, n_dec).otherwise(F.col("min"))
        cmax = F.when(count_rule, n_dec).otherwise(F.col("max"))
    return (partials.withColumn("cellN", cn.cast("long"))
            .withColumn("cellSum", cs.cast(VALUE_TYPE))
            .withColumn("cellMin", cmin.cast(VALUE_TYPE))
            .withColumn("cellMax", cmax.cast(VALUE_TYPE)))


WINDOW_AGGREGATES = [("wN", "sum", "cellN"), ("wSum", "sum", "cellSum"),
                     ("wMin", "min", "cellMin"), ("wMax", "max", "cellMax")]


FRAME_KEY = "_frameKey"


def with_frame_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add one string per (rule, group key) to partition frames by.

    JSON text encodes the key exactly, and a string sorts by prefix, where an array of
    strings would be compared element by element in every sort comparison.
    """
    return df.withColumn(FRAME_KEY, F.to_json(F.struct(*[F.col(k) for k in keys])))


def framed_by_key(rows: DataFrame, keys: list[str], *frame, **options) -> DataFrame:
    """``bounded_frame`` by rule and group key. Rows are shuffled with their frame key alone, which gives the keys back."""
    framed = bounded_frame(with_frame_key(rows, keys).drop(*keys), [FRAME_KEY], *frame, **options)
    return with_keys(framed, rows.select(*keys).schema)


def with_keys(rows: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Replace the frame key by the keys it was made of."""
    # a generator parses the text once for all keys
    return rows.select("*", F.inline(F.array(F.from_json(FRAME_KEY, schema)))).drop(FRAME_KEY)


def forward_windows(cells: DataFrame, keys: list[str] | None = None, **options) -> DataFrame:
    """Every second with a match opens the window [s, s + W] over its key's seconds."""
    return framed_by_key(cells, keys or RULE_KEY, "sec", "windowSeconds", WINDOW_AGGREGATES, direction="forward", **options)


def consume_once_windows(cells: DataFrame, keys: list[str] | None = None, **options) -> DataFrame:
    """Windows where each second counts only in the earliest window that covers it.

    The anchor of a second t is the earliest second with matches in [t - W, t]; each
    anchor gives one window holding the seconds anchored to it.
    """
    keys = keys or RULE_KEY
    keyed = with_frame_key(cells, keys).drop(*keys)
    anchored = bounded_frame(keyed, [FRAME_KEY], "sec", "windowSeconds", [("anchor", "min", "sec")], direction="backward", **options)
    # an anchor's seconds can lie in two runs of blocks, so they are shuffled again, still by the text of their key
    windows = (anchored.groupBy(FRAME_KEY, "anchor")
               .agg(F.sum("cellN").alias("wN"), F.sum("cellSum").cast(VALUE_TYPE).alias("wSum"),
                    F.min("cellMin").alias("wMin"), F.max("cellMax").alias("wMax"))
               .withColumnRenamed("anchor", "sec"))
    return with_keys(windows, cells.select(*keys).schema)


def window_value() -> Column:
    """The rule's function over a window; AVG is sum / n rounded half up to 6 places."""
    fn = F.col("function")
    avg = (F.col("wSum") / F.col("wN").cast("decimal(20,0)")).cast(VALUE_TYPE)
    return (F.when(fn == "SUM", F.col("wSum"))
            .when(fn == "MIN", F.col("wMin"))
            .when(fn == "MAX", F.col("wMax"))
            .when(fn == "AVG", avg)).cast(VALUE_TYPE)


def compare_by_name(op: Column, left: Column, right: Column) -> Column:
    return (F.when(op == "EQUAL", left == right)
            .when(op == "NOT_EQUAL", left != right)
            .when(op == "GREATER", left > right)
            .when(op == "LESS", left < right)
            .when(op == "GREATER_EQUAL", left >= right)
            .when(op == "LESS_EQUAL", left <= right))


def passes_threshold() -> Column:
    """Value against limit; for AVG the exact test sum op limit x n."""
    op, limit = F.col("comparator"), F.col("limit")
    avg_test = compare_by_name(op, F.col("wSum"), limit * F.col("wN").cast("decimal(20,0)"))
    plain = compare_by_name(op, F.col("value"), limit)
    return F.coalesce(F.when(F.col("function") == "AVG", avg_test).otherwise(plain), F.lit(False))
