"""Changes between neighbours in one order: outages, journeys, moved boxes.

One key may hold a large share of all rows, and an order in time has no key at
all. So the rows are cut into ranges of the order, compared inside each range, and
stitched at the seams (:func:`geopulse.operators.ranking.with_previous`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions.geometry import haversine_km
from geopulse.operators.ranking import with_previous


def feed_outages(feed: DataFrame, silence: dt.timedelta = dt.timedelta(seconds=90)) -> DataFrame:
    """``silent_from, silent_to, seconds`` for every pause of the feed that is longer than ``silence``.

    Every row is a sign of life at its ``received_at``. Times are first reduced to the
    earliest and the latest of each slot as long as the silence: within a slot no
    pause can be too long, so only the ends of slots are compared.
    """
    limit = silence // dt.timedelta(microseconds=1)
    if limit < 0:
        raise ValueError("silence can't be negative")
    micros = F.unix_micros("received_at")
    slots = (
        feed.filter("received_at is not null")
        .groupBy(F.floor(micros / F.lit(max(limit, 1)).cast("decimal(20,0)")).alias("slot"))
        .agg(F.min("received_at").alias("earliest"), F.max("received_at").alias("latest"))
    )
    paired = with_previous(slots, ["slot"], ["latest"]).select(F.col("previous.latest").alias("silent_from"), F.col("earliest").alias("silent_to"))
    pause = F.unix_micros("silent_to") - F.unix_micros("silent_from")
    return paired.filter(pause > limit).select("silent_from", "silent_to", (pause / 1e6).alias("seconds"))


def country_moves(docs: DataFrame) -> DataFrame:
    """``from_code, to_code, moves, authors``: how often authors' consecutive posts change country.

    An author's posts are ordered by time, then by id. Both directions are counted apart.
    """
    posts = docs.select("user_name", "created_at", "id", "country_code")
    paired = with_previous(posts, ["user_name", "created_at", "id"], ["user_name", "country_code"])
    moved = paired.filter("previous.user_name = user_name and previous.country_code <> country_code")
    pair = [F.col("previous.country_code").alias("from_code"), F.col("country_code").alias("to_code")]
    # Counted per author first, so that a busy author is one row in the second count.
    by_author = moved.groupBy(*pair, "user_name").agg(F.count(F.lit(1)).alias("moves"))
    return by_author.groupBy("from_code", "to_code").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("authors"))


def place_box_drift(versions: DataFrame) -> DataFrame:
    """``version_id, place_id, previous_id, moved_km`` for every version that changes its place's box.

    A version counts if its ring has three corners or more, all on the globe. It is
    compared with the last version of the place that counts, by time of publication,
    then by number. ``moved_km`` is how far the box's centre moved.
    """
    on_globe = F.forall("ring", lambda c: F.coalesce(c["lon"].between(-180, 180) & c["lat"].between(-90, 90), F.lit(False)))
    lons, lats = F.col("ring.lon"), F.col("ring.lat")
    box = F.struct(F.array_min(lons).alias("west"), F.array_min(lats).alias("south"), F.array_max(lons).alias("east"), F.array_max(lats).alias("north"))
    counted = versions.filter((F.size("ring") >= 3) & on_globe).select("place_id", "published_at", "version_id", box.alias("box"))
    paired = with_previous(counted, ["place_id", "published_at", "version_id"], ["place_id", "version_id", "box"])
    changed = paired.filter("previous.place_id = place_id and previous.box <> box")

    def centre(name: str) -> tuple:
        return (F.col(f"{name}.south") + F.col(f"{name}.north")) / 2, (F.col(f"{name}.west") + F.col(f"{name}.east")) / 2

    moved = F.round(haversine_km(*centre("previous.box"), *centre("box")), 3)
    return changed.select("version_id", "place_id", F.col("previous.version_id").alias("previous_id"), moved.alias("moved_km"))
