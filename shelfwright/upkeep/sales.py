"""Incremental sales tables built from orders, lines and refunds that may arrive in any order.

Each job appends unseen rows to its own state tables, which buffer rows until their parent arrives and
deduplicate redelivered rows. A state table is partitioned by its lookup key. Where rows are also looked
up by another key, a narrow link table serves as a secondary index.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.times import DAYS_PER_WEEK, hour_start
from shelfwright.operators.days import explode_day_offsets
from shelfwright.plans.stages import Stages
from shelfwright.sales.net import SKU_DAY_KEYS, net_lines
from shelfwright.sales.settled import line_facts, deduplicate_orders
from shelfwright.sinks.merges import append_new_rows, lookup, merge, upsert
from shelfwright.sinks.target import Table, Target
from shelfwright.sources.schemas import ORDER_TABLES
from shelfwright.upkeep.job import Upkeep
from shelfwright.workspace import set_aside

_FACTS = Table.by_id("order_line_facts", "line_id")
_FACT_ORDERS = Table.by_id("order_line_facts_orders", "id")
_FACT_LINES = Table.by_id("order_line_facts_lines", "id")
_FACT_REFUNDS = Table.by_id("order_line_facts_refunds", "id")
_FACT_ORDER_LINKS = Table.by_id("order_line_facts_order_links", "_sdc_source_key_id")
_FACT_LINE_LINKS = Table.by_id("order_line_facts_line_links", "line_item_id")

_SALES = Table("daily_sku_sales", partition_by="local_order_date")
_SALES_ORDERS = Table.by_id("daily_sku_sales_orders", "order_id")
_SALES_LINES = Table.by_id("daily_sku_sales_lines", "order_id")
_SALES_REFUNDS = Table.by_id("daily_sku_sales_refunds", "line_id")
_SALES_LINE_LINKS = Table.by_id("daily_sku_sales_line_links", "line_id")

_TRAILING = Table("trailing_sales", partition_by="date")
_TRAILING_ORDERS = Table.by_id("trailing_sales_orders", "order_id")
_TRAILING_LINES = Table.by_id("trailing_sales_lines", "order_id")

_HOURLY = Table("hourly_orders")
_HOURLY_IDS = Table.by_day("hourly_orders_ids", "hour_start")


def _merge_facts(target: Target, batch: Stages) -> None:
    """Recompute and upsert every fact whose line, order or refunds have a new version."""
    table_feeds = zip((_FACT_ORDERS, _FACT_LINES, _FACT_REFUNDS), ORDER_TABLES)
    incoming = {state_table: batch.sources[feed] for state_table, feed in table_feeds}
    incoming[_FACT_ORDER_LINKS] = incoming[_FACT_LINES].select(
        "_sdc_source_key_id", "id"
    )
    incoming[_FACT_LINE_LINKS] = incoming[_FACT_REFUNDS].select("line_item_id", "id")
    new_orders, new_lines, new_refunds, *_ = append_new_rows(target, incoming)
    if not target.has(_FACTS):
        target.write(
            _FACTS,
            line_facts(
                deduplicate_orders(new_orders, batch.rules), new_lines, new_refunds
            ),
        )
        return
    # A new version may move a refund to another line, so the lines of all its versions are affected.
    affected_ids = _distinct_union(
        new_lines.select("id"),
        _read_by_ids(target, _FACT_ORDER_LINKS, new_orders.select("id")).select("id"),
        _read_by_ids(target, _FACT_REFUNDS, new_refunds.select("id")).select(
            "line_item_id"
        ),
    )
    with (
        set_aside(affected_ids) as line_ids,
        set_aside(lookup(target, _FACT_LINES, line_ids)) as lines,
    ):
        orders = _read_by_ids(target, _FACT_ORDERS, lines.select("_sdc_source_key_id"))
        refund_ids = _read_by_ids(target, _FACT_LINE_LINKS, line_ids).select("id")
        refunds = _read_by_ids(target, _FACT_REFUNDS, refund_ids)
        facts = line_facts(deduplicate_orders(orders, batch.rules), lines, refunds)
        upsert(target, _FACTS, facts, line_ids.toDF("line_id"))


def _merge_sales(target: Target, batch: Stages) -> None:
    """Update daily sales by retracting the affected orders' previous totals and adding their current totals."""
    previous_state = target.before_block()
    incoming = {
        _SALES_ORDERS: batch.counted_orders,
        _SALES_LINES: batch.counted_lines,
        _SALES_REFUNDS: batch.counted_refunds,
        _SALES_LINE_LINKS: batch.counted_lines.select("line_id", "order_id"),
    }
    new_orders, new_lines, new_refunds, _ = append_new_rows(target, incoming)
    if not target.has(_SALES):
        target.write(
            _SALES,
            _sum_sales_deltas(
                _to_signed_deltas(net_lines(new_orders, new_lines, new_refunds), 1)
            ),
        )
        return
    refunded_lines = _read_by_ids(
        target, _SALES_LINE_LINKS, new_refunds.select("line_id")
    )
    affected_ids = _distinct_union(
        *(df.select("order_id") for df in (new_orders, new_lines, refunded_lines))
    )

    def get_net_lines(state: Target, orders: DataFrame, lines: DataFrame) -> DataFrame:
        refunds = state.read(_SALES_REFUNDS, state.partitions_of(_SALES_REFUNDS, lines))
        return net_lines(orders, lines, refunds)

    # The batch's rows are already available, so only earlier rows are looked up, and only once.
    with (
        set_aside(affected_ids) as order_ids,
        set_aside(lookup(previous_state, _SALES_ORDERS, order_ids)) as old_orders,
        set_aside(lookup(previous_state, _SALES_LINES, order_ids)) as old_lines,
    ):
        current = get_net_lines(
            target, old_orders.unionByName(new_orders), old_lines.unionByName(new_lines)
        )
        deltas = _to_signed_deltas(current, 1).union(
            _to_signed_deltas(get_net_lines(previous_state, old_orders, old_lines), -1)
        )
        with set_aside(_sum_by(deltas, SKU_DAY_KEYS)) as daily_deltas:
            merge(target, _SALES, daily_deltas, _sum_sales_deltas)


def _to_signed_deltas(lines: DataFrame, sign: int) -> DataFrame:
    quantities = [
        (sign * F.col(name)).alias(name)
        for name in ("sales_quantity", "refund_quantity")
    ]
    return lines.select(*SKU_DAY_KEYS, *quantities, F.lit(sign).alias("net_rows"))


def _sum_sales_deltas(signed: DataFrame) -> DataFrame:
    """Sum signed deltas per SKU and day, dropping groups with no remaining rows.

    For example, the group for orders without lines is dropped once their lines arrive.
    """
    totals = _sum_by(signed.drop("sku_sales_quantity"), SKU_DAY_KEYS).filter(
        "net_rows > 0"
    )
    return totals.selectExpr(
        "*", "sales_quantity - refund_quantity AS sku_sales_quantity"
    )


def _merge_trailing(target: Target, batch: Stages) -> None:
    """Update trailing sales by joining new orders to all their lines, and existing orders to their new lines."""
    previous_state = target.before_block()
    incoming = {
        _TRAILING_ORDERS: batch.counted_orders,
        _TRAILING_LINES: batch.counted_lines,
    }
    new_orders, new_lines = append_new_rows(target, incoming)
    all_lines = target.read(
        _TRAILING_LINES, target.partitions_of(_TRAILING_LINES, new_orders)
    )
    matches = new_orders.join(all_lines, "order_id")
    if previous_state.has(_TRAILING_ORDERS):
        old_orders = previous_state.read(
            _TRAILING_ORDERS, previous_state.partitions_of(_TRAILING_ORDERS, new_lines)
        )
        matches = matches.union(old_orders.join(new_lines, "order_id"))
    totals = matches.groupBy(*SKU_DAY_KEYS).agg(
        F.count("*").alias("line_count"),
        F.expr("sum(coalesce(quantity, 0)) AS last_7_days_units"),
    )
    with set_aside(totals) as daily_totals:
        deltas = explode_day_offsets(
            daily_totals, "local_order_date", 1, DAYS_PER_WEEK
        ).drop("local_order_date")
        merge(
            target,
            _TRAILING,
            deltas,
            lambda rows: _sum_by(rows, ["date", "schema_src", "variant_id"]),
        )


def _merge_hourly(target: Target, batch: Stages) -> None:
    """Recompute hourly counts of distinct orders for the days affected by the batch."""
    group_keys = ["hour_start", "schema_src", "sales_location_id"]
    orders = batch.rules.with_sales_location(
        batch.sources["shop_orders"].filter("created_at IS NOT NULL")
    )
    derived_cols = {
        "hour_start": hour_start(F.col("created_at")),
        "cancelled": F.isnotnull("cancelled_at"),
    }

    def deduplicate(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*group_keys, "id").agg(
            F.bool_or("cancelled").alias("cancelled")
        )

    merged_orders = merge(
        target, _HOURLY_IDS, orders.withColumns(derived_cols), deduplicate
    )
    counts = merged_orders.groupBy(*group_keys).agg(
        F.count("*").alias("order_count"),
        F.count_if("cancelled").alias("cancelled_count"),
    )
    upsert(target, _HOURLY, counts, merged_orders.select("hour_start").distinct())


def _read_by_ids(target: Target, state_table: Table, ids: DataFrame) -> DataFrame:
    """Read a state table's rows matching ``ids`` on the ID column that determines its partitions."""
    return lookup(target, state_table, ids.toDF(state_table.derived_from).distinct())


def _distinct_union(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, dfs).distinct()


def _sum_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


LINE_FACTS = Upkeep(_FACTS, ORDER_TABLES, _merge_facts)
SHOP_SALES = Upkeep(_SALES, ORDER_TABLES, _merge_sales, bookkeeping=("net_rows",))
TRAILING_SALES = Upkeep(_TRAILING, ("shop_orders", "order_lines"), _merge_trailing)
HOURLY_ORDERS = Upkeep(_HOURLY, ("shop_orders",), _merge_hourly)
