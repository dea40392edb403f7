"""Watermarks as data: trace, classify and route late records exactly.

Spark's ``withWatermark`` drops late rows and reports only a count, and its
cut-off lags by a micro-batch.  The operators here compute the watermark that
each record sees from the arrival order itself, so the result is exact and the
same however the input is cut:

    wm(record) = max(event time of all earlier records, over all keys) - delay - 1 ms

null for the first record.  For a tumbling window ``[s, e)`` holding the
record's time, with allowed lateness ``l``:

    on time        wm is null or wm <  e - 1
    allowed        e - 1 <= wm < e - 1 + l
    too late       e - 1 + l <= wm

Lateness depends on the window's end, not on the record's own time.  The
global running maximum is computed with the chunked prefix of
``rillet.operators.ordered``: one shuffle of the records by order range and a
broadcast table with one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import Running, running_aggregates

ON_TIME = "on_time"
ALLOWED = "allowed"
TOO_LATE = "too_late"


def watermark_trace(
    df: DataFrame,
    time_ms: str,
    delay_ms: int,
    seq: str = "seq",
    dedupe: bool = True,
    num_chunks: int | None = None,
) -> DataFrame:
    """Add ``watermark`` (epoch ms, null for the first record) seen by each record.

    Rows with a null ``time_ms`` must be removed beforehand: they do not move
    the watermark.  With ``dedupe``, exact copies sharing ``seq`` count once.
    """
    out = running_aggregates(
        df, keys=[], order_cols=[seq],
        specs=[Running("_prior_max", "max", time_ms, inclusive=False)],
        dedupe_on=[seq] if dedupe else None, num_chunks=num_chunks)
    return (out.withColumn("watermark", F.col("_prior_max") - F.lit(delay_ms) - F.lit(1))
               .drop("_prior_max"))


def classify_lateness(
    df: DataFrame,
    time_ms: str,
    window_ms: int,
    lateness_ms: int = 0,
    watermark: str = "watermark",
) -> DataFrame:
    """Add ``window_start_ms``, ``window_end_ms`` and ``class`` (on_time / allowed / too_late)."""
    start = F.floor(F.col(time_ms) / F.lit(window_ms)).cast("long") * F.lit(window_ms)
    end = start + F.lit(window_ms)
    wm = F.col(watermark)
    cls = (F.when(wm.isNull() | (wm < end - 1), F.lit(ON_TIME))
            .when(wm < end - 1 + F.lit(lateness_ms), F.lit(ALLOWED))
            .otherwise(F.lit(TOO_LATE)))
    return (df.withColumn("window_start_ms", start)
              .withColumn("window_end_ms", end)
              .withColumn("class", cls))


def lateness_classes(
    df: DataFrame,
    time_ms: str,
    window_ms: int,
    delay_ms: int,
    lateness_ms: int = 0,
    seq: str = "seq",
    num_chunks: int | None = None,
) -> DataFrame:
    """Watermark trace followed by classification; one row per distinct ``seq``."""
    traced = watermark_trace(df, time_ms, delay_ms, seq=seq, num_chunks=num_chunks)
    return classify_lateness(traced, time_ms, window_ms, lateness_ms)


def route_late(classified: DataFrame) -> dict[str, DataFrame]:
    """Split classified records into the main output and the late side output."""
    late = F.col("class") == F.lit(TOO_LATE)
    return {"main": classified.filter(~late), "late": classified.filter(late)}
