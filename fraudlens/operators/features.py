"""Per-card behaviour features: calendar, distance, recency, velocity and spend history.

Every feature is a window over one card's own rows ordered by transaction
time. All windows are partitioned by ``cc_num`` first (the category and
merchant windows add a second key), so Catalyst plans a single exchange on
``cc_num`` and evaluates the windows on locally sorted partitions.

Frames follow these rules:

* trailing spans (24 hours, 7 days, the merchant hour) are RANGE frames over
  whole seconds, both ends inclusive, so same-second rows and copies are peers;
* the previous-row gap, the historical mean and the category count use the
  strict order (time, ``trans_num``) and exclude the current row.

Cards much larger than the rest are split into time slices (see
:func:`sliced_window_features`), so one card never has to fit in one task. Their
trailing spans are running totals of what enters a span minus what leaves it,
so the work grows with the rows and not with rows times span.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import scalars
from fraudlens.schema import FEATURE_TABLE_COLUMNS, TRANSACTION_COLUMNS
from fraudlens.session import materialize

DAY = 86_400
WEEK = 7 * DAY
HOUR = 3_600

SEC = "__sec"
TAG = "__row_tag"


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``trans_ts``, the internal whole-second key and a per-row tag.

    The tag orders exact copies (same second and ``trans_num``) the same way in
    every window, so each copy gets the features of one consistent position.
    """
    return df.withColumns({
        "trans_ts": scalars.trans_ts(),
        TAG: F.monotonically_increasing_id(),
    }).withColumn(SEC, scalars.epoch_seconds("trans_ts"))


def row_features(df: DataFrame) -> DataFrame:
    """Columns that depend on one row only: age, hour, weekday and distance from home."""
    return df.withColumns({
        "age_at_tx": scalars.age_at("trans_ts", "dob"),
        "hour_of_day": scalars.hour_of_day("trans_ts"),
        "day_of_week": scalars.day_of_week("trans_ts"),
        "distance_from_home_km": scalars.distance_km(),
    })


def _trailing(keys: Sequence[str], span: int) -> Window:
    return Window.partitionBy(*keys).orderBy(SEC).rangeBetween(-span, 0)


def _strict(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(SEC, "trans_num", TAG)


def _history(keys: Sequence[str]) -> Window:
    return _strict(keys).rowsBetween(Window.unboundedPreceding, -1)


def window_features(df: DataFrame, card: str = "cc_num") -> DataFrame:
    """Add the eleven window features to rows carrying ``trans_ts`` and the second key."""
    day_w = _trailing([card], DAY)
    week_w = _trailing([card], WEEK)
    avg24 = F.avg("amt").over(day_w)
    avg7 = F.avg("amt").over(week_w)
    hist = F.avg("amt").over(_history([card]))
    prev_sec = F.lag(SEC).over(_strict([card]))
    # In this order the trailing spans find the rows sorted already by the strict order.
    out = df.withColumns({
        "time_since_last_tx_sec": (F.col(SEC) - prev_sec).cast("long"),
        "avg_amt_historical": hist,
    }).withColumns({
        "tx_in_last_24h": F.count(F.lit(1)).over(day_w),
        "tx_in_last_7d": F.count(F.lit(1)).over(week_w),
        "avg_amt_in_last_24h": avg24,
        "avg_amt_in_last_7d": avg7,
    }).withColumn("category_tx_count", F.count(F.lit(1)).over(_history([card, "category"]))) \
        .withColumn("tx_with_same_merch_in_last_1h", F.count(F.lit(1)).over(_trailing([card, "merchant"], HOUR)))
    return out.withColumns({
        "ratio_to_avg_amt_in_last_7d": F.try_divide(F.col("amt"), F.col("avg_amt_in_last_7d")),
        "ratio_to_avg_amt_in_last_24h": F.try_divide(F.col("amt"), F.col("avg_amt_in_last_24h")),
        "amt_ratio_to_avg": F.try_divide(F.col("amt"), F.col("avg_amt_historical")),
    })


# A card with more rows than this is split into time slices, so no task holds a whole hot card. It also bounds the work of the
# sliding frames, which add up each row's whole span: a card's frames never exceed this number of rows.
HOT_CARD_ROWS = 20_000
# Length of those slices; at least the longest trailing span (seven days).
SLICE_SECONDS = 28 * DAY

SLICE = "__slice"
ROLE = "__role"
CARRY_TOTALS, CARRY_CATEGORY, HALO, REAL = 0, 1, 2, 3
# Amounts are added up in these units, as integers, so that taking one out again leaves no rounding error.
UNITS = 10_000


def hot_cards(rows: DataFrame, threshold: int) -> DataFrame:
    """``__hot``, the cards with more than ``threshold`` rows, counted in every task first.

    Rows without a card number count as one card, NULL. Written once, since two joins read it.
    """
    counts = rows.groupBy(F.col("cc_num").alias("__hot")).agg(F.count(F.lit(1)).alias("__n"))
    return materialize(counts.where(F.col("__n") > F.lit(int(threshold))).select("__hot"))


def by_card_size(rows: DataFrame, plain: Callable[[DataFrame], DataFrame], sliced: Callable[[DataFrame], DataFrame],
                 hot_card_rows: int | None) -> DataFrame:
    """``sliced`` of the cards with more than ``hot_card_rows`` rows and ``plain`` of the others; None skips the check."""
    hot = hot_cards(rows, hot_card_rows) if hot_card_rows else None
    if hot is None or hot.isEmpty():
        return plain(rows)
    same = F.col("cc_num").eqNullSafe(F.col("__hot"))
    return plain(rows.join(hot, same, "left_anti")).unionByName(sliced(rows.join(hot, same, "left_semi")))


def time_slices(df: DataFrame, slice_seconds: int, longest_span: int) -> DataFrame:
    """Rows by time slice (``ROLE`` REAL), and halo copies of each slice's last ``longest_span`` seconds in the next one.

    A trailing frame of at most that span is then complete within its slice.
    """
    if slice_seconds < longest_span:
        raise ValueError("slices must be at least as long as the longest trailing span")
    width = F.lit(int(slice_seconds))
    real = df.withColumns({SLICE: F.floor(F.col(SEC) / width).cast("long"), ROLE: F.lit(REAL)})
    halo = real.where(F.col(SEC) >= (F.col(SLICE) + 1) * width - F.lit(int(longest_span))) \
        .withColumns({SLICE: F.col(SLICE) + 1, ROLE: F.lit(HALO)})
    return real.unionByName(halo)


def sliced_window_features(df: DataFrame, slice_seconds: int = SLICE_SECONDS, card: str = "cc_num",
                           since: Column | None = None) -> DataFrame:
    """The window features computed per (card, time slice) instead of per card.

    Each slice is one window partition, so a card with a third of all rows is
    spread over as many tasks as it has slices. A slice sees:

    * its own rows;
    * halo copies of the previous slice's last seven days, so every trailing
      frame (at most seven days) is complete; halo rows are counted in frames
      but never output;
    * carry-in rows with the totals of all earlier slices: the amount sum and
      count and the last time for the card, and the row count per category.
      They sort first (NULL time) and feed the cumulative features, which thus
      never need the card's full history in one place.

    With ``since``, a second per row, slices that end before it are only added up and not returned.
    """
    rows = time_slices(df, slice_seconds, WEEK)
    per_category = rows.where(F.col(ROLE) == REAL).groupBy(card, SLICE, "category").agg(
        F.count(F.lit(1)).alias("__n"), F.sum(F.coalesce(F.col("amt"), F.lit(0.0))).alias("__amt"),
        F.count("amt").alias("__nn"), F.max(SEC).alias("__last"))
    per_slice = per_category.groupBy(card, SLICE).agg(
        F.sum("__amt").alias("__amt"), F.sum("__nn").alias("__nn"), F.max("__last").alias("__last"))
    earlier = Window.partitionBy(card).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    totals = per_slice.select(
        card, SLICE, F.lit(CARRY_TOTALS).alias(ROLE),
        F.sum("__amt").over(earlier).alias("__c_amt"), F.sum("__nn").over(earlier).alias("__c_nn"),
        F.max("__last").over(earlier).alias("__c_last"))
    earlier_cat = Window.partitionBy(card, "category").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    categories = per_category.select(card, SLICE, "category", F.lit(CARRY_CATEGORY).alias(ROLE),
                                     F.sum("__n").over(earlier_cat).alias("__c_cat"))
    if since is not None:
        rows = rows.where(F.coalesce(F.col(SLICE) >= F.floor(since / F.lit(int(slice_seconds))), F.lit(True)))
    return windows_with_carry(rows, totals, categories, [card, SLICE])


def windows_with_carry(rows: DataFrame, totals: DataFrame, categories: DataFrame, keys: list[str]) -> DataFrame:
    """Window features over ``rows`` (``ROLE`` REAL or HALO) with carry-in totals of earlier rows.

    ``totals`` holds per ``keys`` the amount sum, non-NULL amount count and last
    second of rows that are not present (``__c_amt``, ``__c_nn``, ``__c_last``);
    ``categories`` the row count per ``keys`` and category (``__c_cat``). Only
    REAL rows are returned.
    """
    rows = rows.unionByName(totals, allowMissingColumns=True).unionByName(categories, allowMissingColumns=True)
    role = F.col(ROLE)
    counted = role >= F.lit(HALO)
    units = F.round(F.col("amt") * UNITS).cast("long")

    def trailing(value: Column, span: int, by: Sequence[str] = keys) -> Column:
        """Running total up to now minus the one up to just before the span: one step a row, however long the span."""
        def upto(end: int) -> Column:
            frame = Window.partitionBy(*by).orderBy(SEC).rangeBetween(Window.unboundedPreceding, end)
            return F.coalesce(F.sum(F.when(counted, value).otherwise(F.lit(0))).over(frame), F.lit(0))
        return upto(0) - upto(-span - 1)

    def trailing_mean(span: int) -> Column:
        known = F.col("amt").isNotNull().cast("long")
        return F.try_divide(trailing(F.coalesce(units, F.lit(0)), span), trailing(known, span) * UNITS)

    amt_weight = F.when(role == REAL, F.coalesce(F.col("amt"), F.lit(0.0))) \
        .when(role == CARRY_TOTALS, F.coalesce(F.col("__c_amt"), F.lit(0.0))).otherwise(F.lit(0.0))
    nn_weight = F.when(role == REAL, F.col("amt").isNotNull().cast("long")) \
        .when(role == CARRY_TOTALS, F.coalesce(F.col("__c_nn"), F.lit(0))).otherwise(F.lit(0))
    cat_weight = F.when(role == REAL, F.lit(1)) \
        .when(role == CARRY_CATEGORY, F.coalesce(F.col("__c_cat"), F.lit(0))).otherwise(F.lit(0))
    history = _history(keys)
    hist_sum = F.sum(amt_weight).over(history)
    hist_n = F.sum(nn_weight).over(history)
    last_sec = F.last(F.when(counted, F.col(SEC)), ignorenulls=True).over(history)
    prev_sec = F.coalesce(last_sec, F.max("__c_last").over(history))
    # In this order the trailing spans find the rows sorted already by the strict order.
    out = rows.withColumns({
        "time_since_last_tx_sec": (F.col(SEC) - prev_sec).cast("long"),
        "avg_amt_historical": F.when(hist_n > 0, hist_sum / hist_n),
    }).withColumns({
        "tx_in_last_24h": trailing(F.lit(1), DAY),
        "tx_in_last_7d": trailing(F.lit(1), WEEK),
        "avg_amt_in_last_24h": trailing_mean(DAY),
        "avg_amt_in_last_7d": trailing_mean(WEEK),
    }).withColumn("category_tx_count", F.sum(cat_weight).over(_history([*keys, "category"])).cast("long")) \
        .withColumn("tx_with_same_merch_in_last_1h", trailing(F.lit(1), HOUR, [*keys, "merchant"])) \
        .where(role == REAL).drop("__c_amt", "__c_nn", "__c_last", "__c_cat")
    out = out.withColumn("category_tx_count", F.coalesce(F.col("category_tx_count"), F.lit(0).cast("long")))
    return out.withColumns({
        "ratio_to_avg_amt_in_last_7d": F.try_divide(F.col("amt"), F.col("avg_amt_in_last_7d")),
        "ratio_to_avg_amt_in_last_24h": F.try_divide(F.col("amt"), F.col("avg_amt_in_last_24h")),
        "amt_ratio_to_avg": F.try_divide(F.col("amt"), F.col("avg_amt_historical")),
    })


def build_features(transactions: DataFrame, carry: Sequence[str] = (), hot_card_rows: int | None = HOT_CARD_ROWS,
                   slice_seconds: int = SLICE_SECONDS, keep_all: bool = False) -> DataFrame:
    """The feature table: the 26 transaction columns plus 16 derived ones, one row per input row.

    ``carry`` names extra input columns passed through unchanged after the
    feature columns. Cards with more than ``hot_card_rows`` rows are computed
    by :func:`sliced_window_features`; all other cards by plain per-card windows
    (one exchange on ``cc_num``). ``hot_card_rows=None`` skips the check.
    With ``keep_all``, for callers that keep every column, those that depend on
    one row only are added last, so that they are neither shuffled nor sorted.
    Other callers shuffle less if they come first, in place of their inputs.
    """
    base = with_event_time(transactions.select(*TRANSACTION_COLUMNS, *carry))
    columns = [*FEATURE_TABLE_COLUMNS, *carry]

    def finished(rows: DataFrame) -> DataFrame:
        return (row_features(rows) if keep_all else rows).select(*columns)

    return by_card_size(base if keep_all else row_features(base), lambda rows: finished(window_features(rows)),
                        lambda rows: finished(sliced_window_features(rows, slice_seconds)), hot_card_rows)


def same_card() -> Column:
    """Join condition between ``cc_num`` and ``__card``; rows without a card number belong together."""
    return F.col("cc_num").eqNullSafe(F.col("__card"))


def new_row_cutoffs(new_rows: DataFrame) -> DataFrame:
    """Per card with new rows: the earliest new ``trans_ts`` (``__cutoff``)."""
    return new_rows.select("cc_num", scalars.trans_ts().alias("__ts")) \
        .groupBy("cc_num").agg(F.min("__ts").alias("__cutoff"))


def restate_features(history: DataFrame, new_rows: DataFrame, carry: Sequence[str] = (),
                     hot_card_rows: int | None = HOT_CARD_ROWS, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Features of the new rows and of the history rows they change, as a full build over both would give.

    Windows only look back, so a card's rows before its earliest new row (its
    cutoff) keep their features. Rows from the cutoff on are recomputed from:
    the card's rows of the seven days before the cutoff (every trailing frame
    of a restated row ends there), the new rows, and carry-in totals of all
    older rows (amount sum and count, last time, per-category counts), which
    are a partial aggregation rather than a window over the card's history.
    History rows come first in the combined input, so ties between a stored row
    and a resent copy are ordered as in a full build over history then new rows.
    ``carry`` names columns of both inputs that are passed through. Cards with more than ``hot_card_rows`` rows are
    split into time slices as in :func:`build_features`.
    """
    columns = [*TRANSACTION_COLUMNS, *carry]
    new = new_rows.select(*columns)
    cutoffs = new_row_cutoffs(new)
    card_cuts = cutoffs.select("cc_num", "__cutoff", scalars.epoch_seconds("__cutoff").alias("__cut"))
    touched = history.select(*columns).join(
        cutoffs.select(F.col("cc_num").alias("__card")), same_card(), "left_semi").select(*columns)
    both = touched.withColumn("__is_new", F.lit(False)).unionByName(new.withColumn("__is_new", F.lit(True)))
    based = with_event_time(both) \
        .join(card_cuts.withColumnRenamed("cc_num", "__card"), same_card()).drop("__card")
    keep = F.col("__is_new") | (F.col("trans_ts") >= F.col("__cutoff"))

    def finished(rebuilt: DataFrame) -> DataFrame:
        return row_features(rebuilt.where(keep)).select(*FEATURE_TABLE_COLUMNS, *carry)

    return by_card_size(based, lambda rows: finished(_after_cutoff(rows)),
                        lambda rows: finished(sliced_window_features(rows, slice_seconds, since=F.col("__cut"))), hot_card_rows)


def _after_cutoff(based: DataFrame) -> DataFrame:
    """Window features of each card's new rows and of those from a week before its cutoff on, one partition a card."""
    recent = F.col("__is_new") | (F.col(SEC) >= F.col("__cut") - F.lit(WEEK))
    real = based.where(recent).withColumns({SLICE: F.lit(0).cast("long"), ROLE: F.lit(REAL)})
    old = based.where(~recent)
    per_category = old.groupBy("cc_num", "category").agg(
        F.count(F.lit(1)).alias("__n"), F.sum(F.coalesce(F.col("amt"), F.lit(0.0))).alias("__amt"),
        F.count("amt").alias("__nn"), F.max(SEC).alias("__last"))
    totals = per_category.groupBy("cc_num").agg(
        F.sum("__amt").alias("__c_amt"), F.sum("__nn").alias("__c_nn"), F.max("__last").alias("__c_last")) \
        .withColumns({SLICE: F.lit(0).cast("long"), ROLE: F.lit(CARRY_TOTALS)})
    categories = per_category.select("cc_num", "category", F.col("__n").alias("__c_cat")) \
        .withColumns({SLICE: F.lit(0).cast("long"), ROLE: F.lit(CARRY_CATEGORY)})
    return windows_with_carry(real, totals, categories, ["cc_num", SLICE])


def merge_restated(stored: DataFrame, restated: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The stored feature table with each touched card's rows from its cutoff on replaced by ``restated``; both have the same columns."""
    kept = stored.join(cutoffs.withColumnRenamed("cc_num", "__card"), same_card(), "left") \
        .where(F.col("__cutoff").isNull() | (F.col("trans_ts") < F.col("__cutoff")))
    return kept.select(*restated.columns).unionByName(restated)


def card_history_deviation(transactions: DataFrame, hot_card_rows: int | None = HOT_CARD_ROWS,
                           slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Gap since the card's previous transaction, its 24-hour count and amount against its earlier mean.

    Hot cards are split into time slices as in :func:`build_features`.
    """
    columns = ["trans_num", "cc_num", "trans_ts", "amt", "time_since_last_tx_sec", "tx_in_last_24h",
               "avg_amt_historical", "amt_ratio_to_avg"]
    base = with_event_time(transactions.select("trans_num", "cc_num", "trans_date", "trans_time", "amt",
                                               "category", "merchant"))
    return by_card_size(base, lambda rows: window_features(rows).select(*columns),
                        lambda rows: sliced_window_features(rows, slice_seconds).select(*columns), hot_card_rows)


def span_name(span: int) -> str:
    """Column name for a trailing count: ``tx_in_last_6h``, ``tx_in_last_7d``, ``tx_in_last_90s``."""
    if span % DAY == 0:
        return f"tx_in_last_{span // DAY}d"
    if span % HOUR == 0:
        return f"tx_in_last_{span // HOUR}h"
    if span % 60 == 0:
        return f"tx_in_last_{span // 60}m"
    return f"tx_in_last_{span}s"


def tx_in_last_span(transactions: DataFrame, spans: Sequence[int] = (6 * HOUR, HOUR),
                    hot_card_rows: int | None = HOT_CARD_ROWS, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Trailing per-card counts for each span in seconds, both ends inclusive, peers counted.

    Hot cards are split into time slices, which are at least as long as the longest span.
    """
    named = {span_name(s): int(s) for s in spans}
    columns = ["trans_num", "cc_num", "trans_ts", *named]
    longest = max(named.values(), default=0)

    def counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return rows.withColumns({n: F.count(F.lit(1)).over(_trailing(keys, span)) for n, span in named.items()})

    def sliced(rows: DataFrame) -> DataFrame:
        return counts(time_slices(rows, max(slice_seconds, longest), longest), ["cc_num", SLICE]) \
            .where(F.col(ROLE) == REAL).select(*columns)

    base = with_event_time(transactions.select("trans_num", "cc_num", "trans_date", "trans_time"))
    return by_card_size(base, lambda rows: counts(rows, ["cc_num"]).select(*columns), sliced, hot_card_rows)


def log_scaled_features(features: DataFrame) -> DataFrame:
    """``ln(1 + x)`` of the amount-to-history ratio and of the time gap, NULL counted as 0."""
    return features.select(
        "trans_num", "is_fraud",
        scalars.log1p_or_zero("amt_ratio_to_avg").alias("log_amt_ratio"),
        scalars.log1p_or_zero("time_since_last_tx_sec").alias("log_time_since_last"),
    )
