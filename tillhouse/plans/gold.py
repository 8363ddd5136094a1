"""Full and incremental refresh of the star schema.

The first run builds each table in full. Later runs derive the affected products, customers and invoices from the
clean tables' changes, look up their date partitions in the key indexes, recompute only those rows, and merge the
difference. Fact partitions that are new or change throughout are built in full. Either way, each table matches
its definition in `tillhouse.model`, regardless of late-arriving rows or corrections.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import UNKNOWN
from tillhouse.functions.numbers import total
from tillhouse.model import dimensions, facts
from tillhouse.model.silver import LINE_KEY, union_sales_channels
from tillhouse.operators.aggregates import refresh_aggregate
from tillhouse.operators.day_plan import mark_partitioned
from tillhouse.operators.key_index import (
    find_days_with_keys,
    collect_distinct_days,
    rows_per_day,
)
from tillhouse.operators.merge import reconcile, reconcile_days
from tillhouse.operators.relational import (
    lookup_join,
    semi_join,
    split_by_key_bitmap,
    union_all,
)
from tillhouse.plans.lake import (
    CLEAN_TABLES,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_INVENTORY,
    FACT_SALES,
    FACT_SHIPMENTS,
    KPI_SUMMARY,
    STAR_TABLES,
    Lake,
)
from tillhouse.plans.steps import Outcome, Step, run_jobs_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Changes, Snapshot, Table, should_full_refresh

_ONLINE, _POS, _WAREHOUSE, _SHIPMENTS = CLEAN_TABLES


def _sales(
    online: Changes, pos: Changes, days: Collection[date] | None = None
) -> DataFrame:
    return union_sales_channels(online.current.read(days), pos.current.read(days))


def _sales_delta(online: Changes, pos: Changes, *columns: str) -> DataFrame:
    return online.delta(*columns).union(pos.delta(*columns))


def _read_candidate_rows(snapshot: Snapshot, keys: DataFrame) -> DataFrame:
    """Read the rows that may match `keys` without shuffling them. A downstream join must drop the false positives."""
    return split_by_key_bitmap(
        snapshot.read(find_days_with_keys(snapshot, keys)), keys
    )[0]


def _commit_progress_only(table: Table, progress: dict) -> Snapshot:
    return table.latest().commit("merge", progress=progress)


def _build_products(
    online: DataFrame, pos: DataFrame, warehouse: DataFrame
) -> DataFrame:
    return dimensions.product_dimension(
        dimensions.get_product_names(union_sales_channels(online, pos), warehouse)
    )


def _update_products(
    table: Table, progress: dict, online: Changes, pos: Changes, warehouse: Changes
) -> Snapshot:
    """Rank new names against the stored ones. Recompute a product only if a row with its current name was retracted."""
    sales_delta_df = _sales_delta(
        online, pos, "product_id", "product_description", "source_channel"
    )
    warehouse_delta_df = warehouse.delta("product_id", "product_name")
    names_df = materialize(
        dimensions.get_product_names(sales_delta_df, warehouse_delta_df).drop(
            "source_channel"
        )
    )
    return refresh_aggregate(
        table,
        ["product_id"],
        combine=dimensions.product_dimension,
        increments=names_df.where(F.col("weight") > 0).drop("weight"),
        withdrawn=names_df.where(F.col("weight") < 0).drop("weight"),
        whole_input=lambda: dimensions.get_product_names(
            _sales(online, pos), warehouse.current.read()
        ),
        progress=progress,
    )


def _build_customers(online: DataFrame, pos: DataFrame) -> DataFrame:
    return dimensions.build_customer_dimension_partitioned(
        union_sales_channels(online, pos)
    )


def _update_customers(
    table: Table, progress: dict, online: Changes, pos: Changes
) -> Snapshot:
    """Rebuild the affected customers' SCD Type 2 history from the days where a version may be added or removed.

    Those are the days with changed sales and, after each, the customer's next day with a sale, whose preceding
    address may now differ. For all other days, the stored versions are used instead of the sales. After a large
    load, finding those days would cost more than rebuilding from all of them.
    """
    if should_full_refresh(online, pos):
        customer_ids_df = union_sales_channels(
            online.signed_rows(), pos.signed_rows()
        ).select("customer_id")
        affected_ids_df = materialize(
            customer_ids_df.where(F.col("customer_id") != UNKNOWN).distinct()
        )
        candidate_sales_df, _ = split_by_key_bitmap(
            _sales(online, pos), affected_ids_df
        )
        versions_df = semi_join(
            dimensions.build_customer_dimension_partitioned(candidate_sales_df),
            affected_ids_df,
        )
        return reconcile(
            table,
            versions_df,
            dimensions.CUSTOMER_VERSION_KEY,
            within=affected_ids_df,
            progress=progress,
        )
    changed_df = _sales_delta(online, pos, *dimensions.OBSERVATION_COLUMNS).where(
        F.col("customer_id") != UNKNOWN
    )
    changed_df = materialize(
        changed_df.select(
            "customer_id", F.to_date("order_timestamp").alias("key_day")
        ).distinct()
    )
    if changed_df.isEmpty():
        return _commit_progress_only(table, progress)
    affected_ids_df = changed_df.select("customer_id")
    daily_count_dfs = (
        rows_per_day(channel.current, affected_ids_df) for channel in (online, pos)
    )
    customer_days = union_all(
        [changed_df.withColumn("is_changed", F.lit(True)), *daily_count_dfs]
    ).groupBy("customer_id", "key_day")
    follows_change = F.lag("is_changed").over(
        Window.partitionBy("customer_id").orderBy("key_day")
    )
    customer_days = customer_days.agg(
        F.max("is_changed").alias("is_changed")
    ).withColumn("follows_change", follows_change)
    days = collect_distinct_days(customer_days.where("is_changed OR follows_change"))

    observations_df = dimensions.customer_observations(
        semi_join(_sales(online, pos, days), affected_ids_df)
    )
    unchanged_df = (
        table.latest()
        .matching(affected_ids_df)
        .where(~F.to_date("valid_from").isin(days))
    )
    versions_df = dimensions.to_customer_dimension_rows(
        dimensions.build_address_versions(
            observations_df.union(unchanged_df.select(*observations_df.columns))
        )
    )
    return reconcile(
        table,
        versions_df,
        dimensions.CUSTOMER_VERSION_KEY,
        within=affected_ids_df,
        progress=progress,
    )


def _build_dates(online: DataFrame, pos: DataFrame) -> DataFrame:
    return dimensions.build_date_dimension(union_sales_channels(online, pos))


def _update_dates(
    table: Table, progress: dict, online: Changes, pos: Changes
) -> Snapshot:
    """Recompute the changed dates from sales and keep all other rows."""
    days = online.days | pos.days
    unchanged_df = table.read().where(~F.col("full_date").isin(days))
    return table.overwrite(
        unchanged_df.union(dimensions.build_date_dimension(_sales(online, pos, days))),
        progress=progress,
    )


def _build_sales(
    online: DataFrame, pos: DataFrame, shipments: DataFrame, customers: DataFrame
) -> DataFrame:
    return facts.build_sales_fact_by_day(
        union_sales_channels(online, pos), shipments, customers
    )


def _find_stale_customer_days(snapshot: Snapshot, customers: Changes) -> DataFrame:
    """Find the (customer, day) pairs with sales whose customer version was deleted or now ends on or before that day."""
    version_delta_df = customers.delta(*dimensions.CUSTOMER_VERSION_KEY, "valid_to")
    is_present = F.col("weight") > 0
    version_status_df = version_delta_df.groupBy(
        "customer_id", F.col("valid_from").alias("customer_valid_from")
    ).agg(
        F.bool_or(is_present).alias("remains"),
        F.max(F.when(is_present, F.to_date("valid_to"))).alias("last_day"),
    )
    version_status_df = materialize(version_status_df)
    version_key = list(facts.CUSTOMER_VERSION_COLUMNS)
    version_days_df = rows_per_day(
        snapshot, version_status_df.select(*version_key)
    ).join(version_status_df, version_key)
    return version_days_df.where("NOT remains OR key_day >= last_day").select(
        "customer_id", "key_day"
    )


def _update_sales(
    table: Table,
    progress: dict,
    online: Changes,
    pos: Changes,
    shipments: Changes,
    customers: Changes,
) -> Snapshot:
    """Upsert the lines of invoices with a changed line, destination or customer version, in the affected partitions."""
    measures = ("unit_price", "cost_price", "total_amount", "is_cancelled")
    snapshot = table.latest()
    days = online.days | pos.days
    change_dfs = [
        _sales_delta(
            online.on(snapshot.days),
            pos.on(snapshot.days),
            *LINE_KEY,
            *measures,
            "customer_id",
            "city"
        )
    ]
    if shipments:
        change_dfs.append(
            materialize(shipments.delta("invoice_id", "city").select("invoice_id"))
        )
        days |= find_days_with_keys(snapshot, change_dfs[-1])
    if customers:
        stale_df = materialize(_find_stale_customer_days(snapshot, customers))
        stale_days = collect_distinct_days(stale_df)
        change_dfs.append(
            semi_join(_sales(online, pos, stale_days), stale_df.select("customer_id"))
        )
        days |= stale_days
    invoice_ids_df = materialize(
        union_all(df.select("invoice_id") for df in change_dfs).distinct()
    )

    def read_source(partition_days: set[date]) -> DataFrame:
        return _sales(online, pos, partition_days).drop("product_description")

    def build_fact(lines_df: DataFrame) -> DataFrame:
        shipments_df = _read_candidate_rows(
            shipments.current, materialize(lines_df.select("invoice_id").distinct())
        )
        versions_df = materialize(
            customers.current.matching(lines_df.select("customer_id").distinct())
        )
        return facts.build_sales_fact_by_day(lines_df, shipments_df, versions_df)

    merge_key = facts.SALES_FACT_KEY
    return reconcile_days(
        table,
        merge_key,
        source=read_source,
        build=build_fact,
        within=invoice_ids_df,
        days=days,
        progress=progress,
    )


def _build_inventory(warehouse: DataFrame) -> DataFrame:
    return mark_partitioned(facts.build_inventory_fact(warehouse))


def _update_inventory(table: Table, progress: dict, warehouse: Changes) -> Snapshot:
    """Upsert the changed movements on `log_id`. A movement whose date changed is deleted from its old partition."""
    merge_key = ["log_id"]
    read_source = warehouse.current.read
    days = warehouse.days
    log_ids_df = materialize(
        warehouse.on(table.latest().days)
        .delta(*warehouse.current.schema.names)
        .select(*merge_key)
    )
    return reconcile_days(
        table,
        merge_key,
        source=read_source,
        build=_build_inventory,
        within=log_ids_df,
        days=days,
        progress=progress,
    )


def _update_shipments(
    table: Table, progress: dict, shipments: Changes, sales: Changes
) -> Snapshot:
    """Upsert shipments on `invoice_id` where the shipment record or the invoice's customers changed."""
    merge_key = ["invoice_id"]
    read_source = shipments.current.read
    shipments_delta_df = shipments.on(table.latest().days).delta(
        *merge_key, "ship_timestamp", "delivery_timestamp", "city", "country"
    )
    sales_delta_df = sales.delta("invoice_id", "customer_key", "customer_id")
    invoice_ids_df = materialize(
        shipments_delta_df.select("invoice_id")
        .union(sales_delta_df.select("invoice_id"))
        .distinct()
    )
    days = find_days_with_keys(shipments.current, invoice_ids_df) | shipments.days

    def build_fact(shipments_df: DataFrame) -> DataFrame:
        return facts.shipment_fact_by_day(
            shipments_df,
            _read_candidate_rows(sales.current, shipments_df.select(*merge_key)),
        )

    return reconcile_days(
        table,
        merge_key,
        source=read_source,
        build=build_fact,
        within=invoice_ids_df,
        days=days,
        progress=progress,
    )


def _update_summary(table: Table, progress: dict, sales: Changes) -> Snapshot:
    """Apply the net change in revenue, distinct invoices and distinct customer versions to the KPI summary."""
    if should_full_refresh(sales):
        summary_df = materialize(facts.headline_summary(sales.current.read()))
        is_unchanged = summary_df.first() == table.read().first()
        return (
            _commit_progress_only(table, progress)
            if is_unchanged
            else table.overwrite(summary_df, progress=progress)
        )
    delta_df = materialize(
        sales.delta("invoice_id", *facts.CUSTOMER_VERSION_COLUMNS, "total_amount")
    )
    if delta_df.isEmpty():
        return _commit_progress_only(table, progress)

    def compute_distinct_count_delta(*key_columns: str) -> DataFrame:
        net_changes_df = delta_df.groupBy(*key_columns).agg(
            F.sum("weight").alias("gained")
        )
        current_counts_df = (
            rows_per_day(sales.current, delta_df.select(*key_columns))
            .groupBy(*key_columns)
            .agg(F.sum("weight").alias("lines"))
        )
        line_count = F.coalesce("lines", F.lit(0))
        return lookup_join(net_changes_df, current_counts_df, key_columns).select(
            F.count_if(line_count > 0) - F.count_if(line_count > F.col("gained"))
        )

    existing_df = table.read()
    partial_dfs = [
        existing_df,
        delta_df.select(
            F.sum(F.col("weight") * F.col("total_amount")).alias("total_revenue")
        ),
        compute_distinct_count_delta("invoice_id").toDF("total_orders"),
        compute_distinct_count_delta(*facts.CUSTOMER_VERSION_COLUMNS).toDF(
            "total_customers"
        ),
    ]
    sum_exprs = (
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in existing_df.schema
    )
    summary_df = materialize(union_all(partial_dfs).select(*sum_exprs))
    # An incremental sum cannot distinguish zero revenue from null, so recompute from the sales lines.
    needs_recompute = not summary_df.first().total_revenue
    return table.overwrite(
        facts.headline_summary(sales.current.read()) if needs_recompute else summary_df,
        progress=progress,
    )


CUSTOMER_HISTORY_STEP = Step(
    DIM_CUSTOMER, (_ONLINE, _POS), _build_customers, _update_customers
)

# Steps within a phase run concurrently.
_PHASES = (
    (
        Step(
            DIM_PRODUCT, (_ONLINE, _POS, _WAREHOUSE), _build_products, _update_products
        ),
        CUSTOMER_HISTORY_STEP,
        Step(DIM_DATE, (_ONLINE, _POS), _build_dates, _update_dates),
    ),
    (
        Step(
            FACT_SALES,
            (_ONLINE, _POS, _SHIPMENTS, DIM_CUSTOMER),
            _build_sales,
            _update_sales,
        ),
        Step(FACT_INVENTORY, (_WAREHOUSE,), _build_inventory, _update_inventory),
    ),
    (
        Step(
            FACT_SHIPMENTS,
            (_SHIPMENTS, FACT_SALES),
            facts.shipment_fact_by_day,
            _update_shipments,
        ),
        Step(KPI_SUMMARY, (FACT_SALES,), facts.headline_summary, _update_summary),
    ),
)


def refresh_star(
    lake: Lake, tables: Collection[str] = STAR_TABLES, *, rebuild: bool = False
) -> list[Outcome]:
    """Refresh star schema tables in dependency order, all from the same versions of the clean tables.

    A failure ends the run after its phase, and the next run refreshes the stale tables. The new
    versions are released to readers only when all seven tables are up to date.
    """
    pinned_snapshots = {name: lake.table(name).latest() for name in CLEAN_TABLES}
    results = []
    for phase in _PHASES:
        steps = (step for step in phase if step.table in _resolve_dependencies(tables))
        jobs = {
            step.table: partial(step.run, lake, pinned_snapshots, rebuild=rebuild)
            for step in steps
        }
        results += run_jobs_concurrently(lake.spark, jobs)
        if any(result.error for result in results):
            return results
        pinned_snapshots |= {result.table: result.snapshot for result in results}
    if len(results) == len(STAR_TABLES):
        lake.release(pinned_snapshots)
    return results


def _resolve_dependencies(tables: Collection[str]) -> set[str]:
    """Return `tables` and all of their upstream dependencies."""
    required_tables = set(tables)
    for phase in reversed(_PHASES):
        required_tables.update(
            *(step.inputs for step in phase if step.table in required_tables)
        )
    return required_tables


def control_totals(outcomes: Sequence[Outcome]) -> DataFrame:
    """Return each table's row count and control total after a successful refresh, for source reconciliation."""
    control_exprs = {
        DIM_PRODUCT: F.count_if(F.col("source_system") == "WMS"),
        DIM_CUSTOMER: F.count_if("is_current"),
        DIM_DATE: F.count_if("is_weekend"),
        FACT_SALES: total("total_amount"),
        FACT_INVENTORY: total("qty_change"),
        FACT_SHIPMENTS: total("delivery_days"),
        KPI_SUMMARY: total("total_customers"),
    }
    return union_all(
        outcome.snapshot.read().select(
            F.lit(outcome.table).alias("table_name"),
            F.count("*").alias("row_count"),
            control_exprs[outcome.table].cast("double").alias("control_total"),
        )
        for outcome in outcomes
    )
