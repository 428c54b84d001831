"""Multi-touch attribution of purchases to marketing channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywright.functions.numbers import total
from tallywright.operators.joins import Lookup
from tallywright.operators.reshape import aggregate
from tallywright.operators.windows import with_running_totals
from tallywright.sources.checkpoints import stage

# Channel assigned to purchases with no touchpoints on their conversion path.
DIRECT_CHANNEL = "(direct)"

_PATH_KEY = ["user_id", "path"]


def attribute_conversions(events: DataFrame) -> DataFrame:
    """Return last-touch, first-touch and linear ``conversions`` and ``revenue`` per channel.

    Every event except a purchase or an error is a touchpoint whose channel is its event type. A
    conversion path holds the user's touchpoints from their previous purchase time (inclusive) to
    the current one (exclusive). Under each model, channel totals sum to the overall purchase total.
    """
    path_channels = stage(_path_channel_touches(events))
    paths = aggregate(
        path_channels,
        _PATH_KEY,
        purchases=F.expr("sum(events) FILTER (WHERE channel IS NULL)"),
        revenue=F.expr("sum(amount) FILTER (WHERE channel IS NULL)"),
        touches=F.expr("sum(events) FILTER (WHERE channel IS NOT NULL)"),
        opener=F.expr(
            "min(IF(channel IS NULL, NULL, struct(earliest, channel))).channel"
        ),
        closer=F.expr(
            "max(IF(channel IS NULL, NULL, struct(latest, channel))).channel"
        ),
    )
    # On a path with no touchpoints, the purchase row itself gets full credit.
    shares = (
        Lookup(paths.where("purchases > 0"), _PATH_KEY)
        .attach_to(path_channels, "inner")
        .where("channel IS NOT NULL OR touches IS NULL")
        .selectExpr(
            f"coalesce(channel, '{DIRECT_CHANNEL}') AS channel",
            "purchases",
            "revenue",
            """stack(3, 'last_touch', double(channel <=> closer),
                'first_touch', double(channel <=> opener),
                'linear', coalesce(events / touches, 1)) AS (model, share)""",
        )
    )
    return aggregate(
        shares.where("share > 0"),
        ["model", "channel"],
        conversions=F.expr("sum(share * purchases)"),
        revenue=F.expr("sum(share * revenue)"),
    )


def _path_channel_touches(events: DataFrame) -> DataFrame:
    """Aggregate events by conversion path and channel. Purchase rows have a null channel."""
    valid_events = (
        events.dropna(subset=["user_id", "ts"])
        .where("event_type <> 'error'")
        .distinct()
    )
    by_timestamp = aggregate(
        valid_events,
        ["user_id", "ts", F.expr("nullif(event_type, 'purchase') AS channel")],
        events=F.count("*"),
        amount=total("value"),
        first_id=F.min("event_id"),
        last_id=F.max("event_id"),
    )
    # Null channels sort first, so a touchpoint at a purchase's timestamp starts the next path.
    is_purchase = F.isnull("channel").cast("int")
    numbered = with_running_totals(
        by_timestamp, ["user_id"], ["ts", "channel"], ended=is_purchase
    )
    return aggregate(
        numbered.withColumn("path", F.col("ended") - is_purchase),
        [*_PATH_KEY, "channel"],
        events=F.sum("events"),
        amount=F.sum("amount"),
        earliest=F.min(F.struct("ts", "first_id")),
        latest=F.max(F.struct("ts", "last_id")),
    )
