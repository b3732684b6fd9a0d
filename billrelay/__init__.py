"""Stage a hospital's settled bills and publish them to its medical insurer using Apache Spark."""

from billrelay.jobs.fetch import fetch_sources, store_extracts
from billrelay.jobs.generate import generate
from billrelay.jobs.publish import publish
from billrelay.jobs.repair import repair
from billrelay.parameters import DayWindow, Institution, Scope
from billrelay.runtime import build_session, workspace
from billrelay.sources.extracts import Extracts
from billrelay.sources.stores import ExchangeStore, StagingStore

__all__ = [
    "DayWindow",
    "ExchangeStore",
    "Extracts",
    "Institution",
    "Scope",
    "StagingStore",
    "build_session",
    "fetch_sources",
    "generate",
    "publish",
    "repair",
    "store_extracts",
    "workspace",
]
