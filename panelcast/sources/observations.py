"""Economic series ingest: published values -> one current number per series and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import parse_decimal


def current_observations(obs: DataFrame) -> DataFrame:
    """Latest revision per (series_id, obs_date); '.', '#N/A' and other non-numbers are NULL.

    Exact duplicates collapse; revisions tied on realtime_start keep the larger number.
    """
    parsed = obs.select("series_id", "obs_date", parse_decimal(F.col("value")).alias("num"), "realtime_start")
    pick = F.max_by(F.struct("num", "realtime_start"), F.struct("realtime_start", "num"))
    return (parsed.groupBy("series_id", "obs_date").agg(pick.alias("p"))
                  .select("series_id", "obs_date", F.col("p.num").alias("value"),
                          F.col("p.realtime_start").alias("realtime_start")))
