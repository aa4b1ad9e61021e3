"""chartmill: a Spark warehouse and analyses for daily music charts."""

from chartmill.analytics.base import Charts
from chartmill.plans.derived import FeedCharts
from chartmill.plans.refresh import refresh
from chartmill.plans.warehouse import Warehouse
from chartmill.session import build_session
from chartmill.sources.inputs import Inputs
from chartmill.sources.store import Store

__all__ = [
    "Charts",
    "FeedCharts",
    "Inputs",
    "Store",
    "Warehouse",
    "build_session",
    "refresh",
]
