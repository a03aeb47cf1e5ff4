"""Per-subscriber usage profiles and the session clean-up they rely on.

All profiles are one ``groupBy(subscriber_id)`` over the session table: a
partial aggregate on each input partition, one shuffle of at most one row
per subscriber and partition, and a final aggregate. Hot keys (shared
gateway accounts) therefore never move more than one partial row per task.

Sums that the product rounds are taken as whole numbers of 1e-4 MB
(``BIGINT``), so they do not depend on the order rows are added in; byte
sums are taken as ``BIGINT`` bytes and converted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.functions.parsing import utc_time
from tallyrisk.functions.rounding import from_ticks4, r4
from tallyrisk.functions.usage import INPUT, OUTPUT, mb, serving_ticks

KEY = "subscriber_id"

# Every session column except the record id: rows equal in all of these are repeats.
CONTENT_COLUMNS = (
    "subscriber_id", "record_opening_time", "record_closing_time",
    "cc_total_octets_bytes", "cc_input_octets_bytes", "cc_output_octets_bytes",
    "load_date", "mac_address", "ymd",
)


def usable_key(col: str = KEY) -> Column:
    """A subscriber id that is neither null nor empty."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def serving_profiles(sessions: DataFrame) -> DataFrame:
    """Serving profile per subscriber (null and empty ids dropped, ids exact).

    Per session and with null counters as 0: download ``r4(MB(input))``,
    upload ``r4(MB(output))``, usage ``r4(MB(max(total, input + output)))``.
    Totals are ``r4`` sums, ``Number_of_sessions`` counts rows (repeats and
    null times included), average is ``r4(total / sessions)`` and maximum is
    the largest session usage.
    """
    return profiles_from_partials(serving_partials(sessions))


def serving_ticks_frame(sessions: DataFrame) -> DataFrame:
    """Usable-key sessions with their serving download, upload and usage in 1e-4 MB units."""
    ticks = serving_ticks()
    return sessions.where(usable_key()).select(KEY, *[c.alias(n) for n, c in ticks.items()])


def serving_partials(sessions: DataFrame) -> DataFrame:
    """The additive state of a serving profile: tick sums, max and row count.

    Used where profiles are maintained incrementally (streams, merges): the
    state of a union of session sets is the sum (max) of the states.
    """
    return (
        serving_ticks_frame(sessions)
        .groupBy(KEY)
        .agg(
            F.sum("dl_t").alias("dl_t"),
            F.sum("ul_t").alias("ul_t"),
            F.sum("us_t").alias("us_t"),
            F.max("us_t").alias("mx_t"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def serving_partials_with_window(sessions: DataFrame, start, end, time_col: str = "record_opening_time") -> DataFrame:
    """Serving-profile state over all sessions and over those opening in
    [start, end], from one scan and one aggregate.

    Columns: the state of all rows (``dl_t``, ``ul_t``, ``us_t``, ``mx_t``,
    ``n``) and the state of the window rows with a ``w_`` prefix (``w_n`` is 0
    for subscribers without sessions in the window).
    """
    inside = F.coalesce(F.col(time_col).between(utc_time(start), utc_time(end)), F.lit(False))
    ticks = serving_ticks()
    rows = sessions.where(usable_key()).select(KEY, inside.alias("_in"), *[c.alias(n) for n, c in ticks.items()])
    return rows.groupBy(KEY).agg(
        F.sum("dl_t").alias("dl_t"), F.sum("ul_t").alias("ul_t"), F.sum("us_t").alias("us_t"),
        F.max("us_t").alias("mx_t"), F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("_in"), F.col("dl_t"))).alias("w_dl_t"),
        F.sum(F.when(F.col("_in"), F.col("ul_t"))).alias("w_ul_t"),
        F.sum(F.when(F.col("_in"), F.col("us_t"))).alias("w_us_t"),
        F.max(F.when(F.col("_in"), F.col("us_t"))).alias("w_mx_t"),
        F.count_if(F.col("_in")).alias("w_n"),
    )


def window_profiles(state: DataFrame) -> DataFrame:
    """Serving profiles of the window rows of :func:`serving_partials_with_window`."""
    return profiles_from_partials(state.where(F.col("w_n") > 0).select(
        KEY, *[F.col(f"w_{c}").alias(c) for c in ("dl_t", "ul_t", "us_t", "mx_t", "n")]))


def running_partials(sessions: DataFrame, day: Column) -> DataFrame:
    """Serving-profile state of every subscriber after each day on which it has sessions.

    ``day`` says on which day a session counts; rows without one are left out.
    Sessions are first summed per subscriber and day, so the running sums pass
    over one row per day, however busy the subscriber is. Columns: ``day``,
    ``new_sessions`` of that day, and the state up to and including it.
    """
    ticks = serving_ticks()
    rows = sessions.select(KEY, day.alias("day"), *[c.alias(n) for n, c in ticks.items()])
    daily = rows.where(usable_key() & F.col("day").isNotNull()).groupBy(KEY, "day").agg(
        F.sum("dl_t").alias("dl_t"), F.sum("ul_t").alias("ul_t"), F.sum("us_t").alias("us_t"),
        F.max("us_t").alias("mx_t"), F.count(F.lit(1)).alias("new_sessions"))
    so_far = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        KEY, "day", "new_sessions", *[F.sum(c).over(so_far).alias(c) for c in ("dl_t", "ul_t", "us_t")],
        F.max("mx_t").over(so_far).alias("mx_t"), F.sum("new_sessions").over(so_far).alias("n"))


def profiles_from_partials(state: DataFrame, *keep: str) -> DataFrame:
    """Serving profiles from the additive state of :func:`serving_partials`, with the columns to ``keep``."""
    total = from_ticks4(F.col("us_t"))
    return state.select(
        KEY,
        from_ticks4(F.col("dl_t")).alias("total_download_mb"),
        from_ticks4(F.col("ul_t")).alias("total_upload_mb"),
        total.alias("total_usage_mb"),
        r4(total / F.col("n").cast("double")).alias("avg_usage_mb"),
        from_ticks4(F.col("mx_t")).alias("max_usage_mb"),
        F.col("n").cast("long").alias("Number_of_sessions"),
        *keep,
    )


def dedupe_sessions(sessions: DataFrame) -> DataFrame:
    """One row per group of repeated sessions (equal in every column but the
    record id, nulls equal), carrying the group's smallest record id."""
    cols = [c for c in CONTENT_COLUMNS if c in sessions.columns]
    return (
        sessions.groupBy(*cols)
        .agg(F.min("record_id").alias("record_id"))
        .select("record_id", *cols)
    )


def distinct_content(sessions: DataFrame) -> DataFrame:
    """Sessions with repeats removed, keeping only the content columns."""
    cols = [c for c in CONTENT_COLUMNS if c in sessions.columns]
    return sessions.select(*cols).dropDuplicates()


def training_profiles(sessions: DataFrame, dedupe: bool = True) -> DataFrame:
    """Notebook profile per subscriber (null ids dropped, empty kept), unrounded.

    Usage is ``MB(input) + MB(output)``, null where either counter is null;
    the total counter is ignored. Sums skip nulls and are 0 when all are
    null; average and maximum are over non-null usage (null when none);
    ``Number_of_sessions`` counts non-null opening times.
    """
    rows = distinct_content(sessions) if dedupe else sessions
    both = F.col(INPUT).isNotNull() & F.col(OUTPUT).isNotNull()
    usage_bytes = F.when(both, F.col(INPUT) + F.col(OUTPUT))
    agg = (
        rows.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.sum(INPUT).alias("in_b"),
            F.sum(OUTPUT).alias("out_b"),
            F.sum(usage_bytes).alias("us_b"),
            F.count(usage_bytes).alias("us_n"),
            F.max(usage_bytes).alias("us_max"),
            F.count("record_opening_time").alias("Number_of_sessions"),
        )
    )
    dl = F.coalesce(mb(F.col("in_b")), F.lit(0.0))
    ul = F.coalesce(mb(F.col("out_b")), F.lit(0.0))
    return agg.select(
        KEY,
        dl.alias("total_download_mb"),
        ul.alias("total_upload_mb"),
        F.coalesce(mb(F.col("us_b")), F.lit(0.0)).alias("total_usage_mb"),
        F.try_divide(mb(F.col("us_b")), F.col("us_n").cast("double")).alias("avg_usage_mb"),
        mb(F.col("us_max")).alias("max_usage_mb"),
        F.col("Number_of_sessions").cast("long").alias("Number_of_sessions"),
        F.try_divide(ul, dl + F.lit(1.0)).alias("upload_ratio"),
    )


def offline_profiles(sessions: DataFrame) -> DataFrame:
    """Offline profile per subscriber (null ids dropped, empty kept), unrounded.

    Usage is ``MB(input) + MB(output)`` with null counters as 0, or the
    legacy ``usage_mb`` column where the table has one (even where null).
    ``Number_of_sessions`` counts non-null opening times; null results are 0.
    """
    zin = F.coalesce(F.col(INPUT), F.lit(0).cast("long"))
    zout = F.coalesce(F.col(OUTPUT), F.lit(0).cast("long"))
    rows = sessions.where(F.col(KEY).isNotNull())
    if "usage_mb" in sessions.columns:
        usage = F.coalesce(F.col("usage_mb").cast("double"), F.lit(0.0))
        agg = rows.groupBy(KEY).agg(
            F.sum(zin).alias("in_b"), F.sum(zout).alias("out_b"),
            F.sum(usage).alias("us"), F.avg(F.col("usage_mb").cast("double")).alias("us_avg"), F.max(usage).alias("us_max"),
            F.count("record_opening_time").alias("Number_of_sessions"),
        )
        total, avg, mx = F.col("us"), F.col("us_avg"), F.col("us_max")
    else:
        agg = rows.groupBy(KEY).agg(
            F.sum(zin).alias("in_b"), F.sum(zout).alias("out_b"),
            F.sum(zin + zout).alias("us_b"), F.count(F.lit(1)).alias("n"),
            F.max(zin + zout).alias("us_max"),
            F.count("record_opening_time").alias("Number_of_sessions"),
        )
        total = mb(F.col("us_b"))
        avg = total / F.col("n").cast("double")
        mx = mb(F.col("us_max"))
    return agg.select(
        KEY,
        F.coalesce(mb(F.col("in_b")), F.lit(0.0)).alias("total_download_mb"),
        F.coalesce(mb(F.col("out_b")), F.lit(0.0)).alias("total_upload_mb"),
        F.coalesce(total, F.lit(0.0)).alias("total_usage_mb"),
        F.coalesce(avg, F.lit(0.0)).alias("avg_usage_mb"),
        F.coalesce(mx, F.lit(0.0)).alias("max_usage_mb"),
        F.col("Number_of_sessions").cast("long").alias("Number_of_sessions"),
    )


def daily_usage(sessions: DataFrame, day_col: str = "load_date") -> DataFrame:
    """Notebook usage per subscriber and day key (``load_date`` as stored, or
    ``ymd``), after removing repeated sessions; null keys dropped."""
    rows = distinct_content(sessions)
    both = F.col(INPUT).isNotNull() & F.col(OUTPUT).isNotNull()
    return (
        rows.where(F.col(KEY).isNotNull() & F.col(day_col).isNotNull())
        .groupBy(KEY, day_col)
        .agg(F.sum(F.when(both, F.col(INPUT) + F.col(OUTPUT))).alias("us_b"))
        .select(KEY, day_col, F.coalesce(mb(F.col("us_b")), F.lit(0.0)).alias("total_usage_mb"))
    )


def session_counts(sessions: DataFrame) -> DataFrame:
    """Rows per subscriber after removing repeated sessions (null ids dropped)."""
    return (
        distinct_content(sessions)
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
