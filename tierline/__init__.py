"""Tierline: a Bronze, Silver and Gold lakehouse on plain Apache Spark and Parquet."""

from tierline.lakehouse import Lakehouse
from tierline.operators.quality import Checks, Rule, required
from tierline.plans.current_state import CurrentState
from tierline.plans.dimension import Dimension
from tierline.plans.event_log import EventLog
from tierline.plans.feed import Feed
from tierline.plans.replica import Replica
from tierline.session import build_session
from tierline.settings import Settings

__all__ = [
    "Checks",
    "CurrentState",
    "Dimension",
    "EventLog",
    "Feed",
    "Lakehouse",
    "Replica",
    "Rule",
    "Settings",
    "build_session",
    "required",
]
