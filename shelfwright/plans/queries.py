"""Jobs that publish the reporting tables from a source folder.

Each job writes to the ``target`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
Source schemas are validated first, so a missing column or wrong type fails the job before any write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from shelfwright.plans.stages import Stages
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sinks.target import Target
from shelfwright.sources.schemas import ORDER_TABLES, SCHEMAS
from shelfwright.sources.shop import check_schemas, create_session_for_sources

_REFILL_SOURCES = tuple(table for table in SCHEMAS if table not in ORDER_TABLES)
