"""Job registry by name. Each job takes a session and an input directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallywright.plans.ingest import jobs as ingest
from tallywright.plans.marketing import jobs as marketing
from tallywright.plans.quality import jobs as quality
from tallywright.plans.shop import jobs as shop
from tallywright.plans.subscriptions import jobs as subscriptions
from tallywright.plans.workforce import jobs as workforce
from tallywright.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        shop,
        marketing,
        workforce,
        subscriptions,
        quality,
        ingest,
        streaming,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
