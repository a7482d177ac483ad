"""Inventory, replenishment and sales reporting for a chain of small stores, on Apache Spark."""

from shelfwright.plans.stages import Stages
from shelfwright.settings import Settings
from shelfwright.sinks.target import Table, Target
from shelfwright.sources.shop import Sources

__all__ = ["Settings", "Sources", "Stages", "Table", "Target"]
