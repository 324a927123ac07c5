"""Registry of all queries by name. Each takes a session, the path to an export folder or warehouse, and settings."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hirelake.analytics import queries as analytics
from hirelake.forecast import queries as forecast
from hirelake.gold import queries as gold
from hirelake.linkage import queries as linkage
from hirelake.models import queries as models
from hirelake.plans import queries as plans
from hirelake.quality import queries as quality
from hirelake.silver import queries as silver
from hirelake.workforce import queries as workforce

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        silver,
        gold,
        analytics,
        forecast,
        workforce,
        quality,
        linkage,
        models,
        plans,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
