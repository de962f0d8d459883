"""Derived game columns: local start time and outcome."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_time(start_utc: Column, eastern_offset: Column) -> Column:
    """Start time of day in the league's eastern zone, as ``HH:mm:ss``.

    ``eastern_offset`` is a variant: a missing key means ``-05:00``; a JSON
    null, a non-string, an empty or malformed text gives null.  Hours are
    signed and minutes are added unsigned, so ``-03:30`` acts as -2:30.  The
    result wraps at midnight.  Independent of the session time zone.
    """
    missing = eastern_offset.isNull()
    is_text = F.schema_of_variant(eastern_offset) == "STRING"
    text = F.when(missing, F.lit("-05:00")).when(is_text, F.try_variant_get(eastern_offset, "$", "string"))
    parts = F.split(text, ":")
    hours = F.trim(F.get(parts, 0)).try_cast("int")
    has_minutes = F.size(parts) > 1
    minutes = F.when(has_minutes, F.trim(F.get(parts, 1)).try_cast("int")).otherwise(F.lit(0))
    start = F.try_to_timestamp(start_utc, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    secs = F.unix_seconds(start) + hours * 3600 + minutes * 60
    day_secs = F.pmod(secs, F.lit(86400))
    formatted = F.format_string(
        "%02d:%02d:%02d",
        (day_secs / 3600).cast("int"),
        ((day_secs % 3600) / 60).cast("int"),
        (day_secs % 60).cast("int"),
    )
    return F.when(secs.isNotNull(), formatted)


def game_outcome(state: Column, last_period_type: Column, home_score: Column, away_score: Column) -> dict[str, Column]:
    """Outcome columns of a game.

    ``completed`` is true for ``OFF`` or ``FINAL`` and never null.  For an
    unfinished game both scores and both flags are null.  ``overtime`` is true
    for any non-empty last period type except ``REG`` (shootouts included) and
    ``shootout`` for ``SO``.
    """
    completed = F.coalesce(state.isin("OFF", "FINAL"), F.lit(False))
    has_type = last_period_type.isNotNull() & (last_period_type != "")
    return {
        "home_score": F.when(completed, home_score.try_cast("smallint")),
        "away_score": F.when(completed, away_score.try_cast("smallint")),
        "overtime": F.when(completed, has_type & (last_period_type != "REG")),
        "shootout": F.when(completed, has_type & (last_period_type == "SO")),
        "completed": completed,
    }
