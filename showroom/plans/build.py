"""The whole batch job: raw feeds to bronze, silver and gold tables, in order.

Silver reads the freshly written bronze tables and gold reads silver, so each
layer's published version is what the next layer sees; every publication runs
its key checks first and a failed check stops the job with earlier layers
published and later ones untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.operators import quality
from showroom.operators.upsert import upsert
from showroom.plans import gold, silver
from showroom.plans.catalog import bronze_tables, counts_frame, run_stamp
from showroom.session import materialize
from showroom.sources.raw import Feeds
from showroom.sources.tables import TableStore


def _bronze(df: DataFrame) -> DataFrame:
    return df.drop("_ingested_at")


def lakehouse_build(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Run bronze, silver and gold with one run time; return each written table's row count."""
    store = store or TableStore.for_root(spark, root)
    stamp = run_stamp()
    written = bronze_tables(spark, root, store, stamp)
    bz = {name: _bronze(df) for name, df in written}
    feeds = Feeds(spark, root)

    customers = store.publish(
        silver.customers_frame(bz["bz_opportunities"]), "sv_customers",
        checks=[quality.primary_key_check(["sf_opportunity_id"], "sv_customers")])
    rejects = store.publish(silver.customer_date_rejects(bz["bz_opportunities"]), "sv_customer_date_rejects")
    interactions = store.publish(
        silver.interactions_frame(bz["bz_opportunities"], bz["bz_visit_transcripts"], bz["bz_chat_messages"],
                                  bz["bz_call_logs"]), "sv_interactions",
        checks=[quality.primary_key_check(["interaction_id"], "sv_interactions")])
    behavior = store.publish(
        silver.web_behavior_frame(bz["bz_web_events"]), "sv_web_browsing_behavior",
        checks=[quality.primary_key_check(["sf_opportunity_id"], "sv_web_browsing_behavior")])
    # Unknown opportunities are kept and reported, not fatal (feeds reference
    # deals that are not in the CRM extract yet).  Rows are told apart by their checked keys.
    interaction_errors = store.publish(
        quality.reference_violations(interactions.select("interaction_id", "sf_opportunity_id"), "sf_opportunity_id",
                                     customers, "sf_opportunity_id", "sv_interactions", "interaction_id"),
        "sv_interaction_reference_errors")
    behavior_errors = store.publish(
        quality.reference_violations(behavior.select("sf_opportunity_id"), "sf_opportunity_id",
                                     customers, "sf_opportunity_id", "sv_web_browsing_behavior", "sf_opportunity_id"),
        "sv_web_behavior_reference_errors")
    stores_raw = feeds.stores
    quality.require_none(quality.unique_violations(stores_raw, "store_name", "stores"), "unique store_name")
    sales = store.publish(
        silver.sales_facts_frame(feeds.sales_results, stores_raw), "sv_sales_results",
        checks=[quality.primary_key_check(["sale_id"], "sv_sales_results")])
    inventory_raw = feeds.vehicle_inventory
    quality.require_none(quality.key_gate_violations(inventory_raw, ["vehicle_id"], "vehicle_inventory")
                         .unionByName(quality.key_gate_violations(stores_raw, ["store_id"], "stores")),
                         "master keys")
    inventory = store.publish(inventory_raw, "sv_vehicle_inventory")
    stores = store.publish(stores_raw, "sv_stores")

    profiles = materialize(gold.customer_profiles(bz["bz_opportunities"]))
    insights_src = gold.insights_frame(bz["bz_opportunities"], feeds.model_outputs, profiles).withColumn(
        "processed_at", F.lit(stamp).cast("timestamp"))
    recs_src = gold.recommendations_frame(bz["bz_opportunities"], inventory, feeds.model_outputs, profiles).withColumn(
        "generated_at", F.lit(stamp).cast("timestamp"))
    results = []
    for name, src, keys in (("gd_customer_insights", insights_src, ["customer_id"]),
                            ("gd_recommendations", recs_src, ["customer_id", "rank"])):
        target = store.read(name) if store.exists(name) else None
        results.append((name, store.publish(upsert(target, src, keys), name, checks=[quality.primary_key_check(keys, name)])))
    funnel = store.publish(gold.store_daily_activity_frame(sales, stores), "gd_store_daily_activity")

    tables = written + [("sv_customers", customers), ("sv_customer_date_rejects", rejects),
                        ("sv_interactions", interactions),
                        ("sv_interaction_reference_errors", interaction_errors),
                        ("sv_web_browsing_behavior", behavior),
                        ("sv_web_behavior_reference_errors", behavior_errors),
                        ("sv_sales_results", sales), ("sv_vehicle_inventory", inventory), ("sv_stores", stores),
                        *results, ("gd_store_daily_activity", funnel)]
    return counts_frame(spark, tables)
