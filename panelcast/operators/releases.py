"""Series as they were known at a date: observation date and release date as two time axes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.dates import month_ends_between
from panelcast.functions.numeric import parse_decimal, round_half_even


def known_at_month_ends(observations: DataFrame, digits: int = 3) -> DataFrame:
    """Latest value of each series known at each month-end: ``series_id``, ``month_end``, ``obs_date``, ``value``.

    Only rows released by a month-end count, the newest release of each observation
    date; a later release never changes an earlier month. Each series has a row for every month
    from its first release to its last, null while nothing is known.

    Releases are reduced to one version per observation date and month. A version that
    is never withdrawn stays known for good, so the latest date among those is a running
    maximum over the months. A value that a later release blanks is known only until
    then; these few are laid out on the months between.
    """
    parsed = observations.select("series_id", "obs_date", "realtime_start", parse_decimal(F.col("value")).alias("num"))
    versions = (parsed.groupBy("series_id", "obs_date", F.last_day("realtime_start").alias("month_end"))
                .agg(F.max_by("num", F.struct("realtime_start", "num")).alias("value")))
    later = Window.partitionBy("series_id", "obs_date").orderBy(F.desc("month_end"))
    blank = F.when(F.col("value").isNull(), 1)
    versions = versions.withColumns({"_next": F.lag("month_end").over(later), "_blanked": F.max(blank).over(later)})
    seen = F.struct("obs_date", "month_end", "value")
    lasting = versions.select("series_id", "month_end", F.when(F.col("_blanked").isNull(), seen).alias("lasting"))
    until = F.explode(month_ends_between(F.col("month_end"), F.add_months("_next", -1)))
    passing = (versions.where("value is not null and _blanked = 1").select("series_id", seen.alias("passing"), until.alias("month_end")))
    events = (lasting.unionByName(passing, allowMissingColumns=True).groupBy("series_id", "month_end")
              .agg(F.max("lasting").alias("lasting"), F.max("passing").alias("passing")))
    spine = (events.groupBy("series_id").agg(F.min("month_end").alias("lo"), F.max("month_end").alias("hi"))
             .select("series_id", F.explode(month_ends_between(F.col("lo"), F.col("hi"))).alias("month_end")))
    so_far = Window.partitionBy("series_id").orderBy("month_end")
    known = spine.join(events, ["series_id", "month_end"], "left").select(
        "series_id", "month_end", F.greatest(F.max("lasting").over(so_far), F.col("passing")).alias("k"))
    return known.select("series_id", "month_end", "k.obs_date", round_half_even(F.col("k.value"), digits).alias("value"))
