"""Every job by name, for the command line and for tests.

A job is a function ``(spark, root, **params) -> DataFrame`` where ``root`` is
the folder holding the raw feeds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from showroom.plans import (agents, assistant, build, catalog, customers, followup, gold, monitoring, outlook, questions,
                            reports, results, scoring, silver)
from showroom.streaming import behavior, ingest, metrics

JOBS: dict[str, Callable[..., DataFrame]] = {
    "body_type_stock_for_customer": questions.body_type_stock_for_customer,
    "stock_count_under_price": questions.stock_count_under_price,
    "deals_without_followup": questions.deals_without_followup,
    "recommended_vehicle_viewed": questions.recommended_vehicle_viewed,
    "avg_won_price_by_category": questions.avg_won_price_by_category,
    "top_reps_best_category": questions.top_reps_best_category,
    "lost_deal_mix": questions.lost_deal_mix,
    "region_store_win_rate": questions.region_store_win_rate,
    "store_revenue_rank": questions.store_revenue_rank,
    "region_conversion": questions.region_conversion,
    "category_monthly_trend": questions.category_monthly_trend,
    "low_quote_conversion_stores": questions.low_quote_conversion_stores,
    "rep_period_rollup": questions.rep_period_rollup,
    "top_makes": questions.top_makes,
    "top_stores_with_total": questions.top_stores_with_total,
    "vehicle_filter": questions.vehicle_filter,
    "lead_source_conversion": questions.lead_source_conversion,
    "model_web_funnel": questions.model_web_funnel,
    "dedupe_sum": results.dedupe_sum,
    "rate_aware_rollup": results.rate_aware_rollup,
    "score_tiers": monitoring.score_tiers,
    "recommendation_match_tiers": results.recommendation_match_tiers,
    "category_rate_tiers": results.category_rate_tiers,
    "vehicle_interest_approx": results.vehicle_interest_approx,
    "conversation_user_turns": customers.conversation_user_turns,
    "conversation_index": customers.conversation_index,
    "customer_360": customers.customer_360,
    "customer_search": customers.customer_search,
    "my_customers": customers.my_customers,
    "latest_interaction_per_customer": customers.latest_interaction_per_customer,
    "interaction_timeline_with_quotes": customers.interaction_timeline_with_quotes,
    "candidate_vehicles": customers.candidate_vehicles,
    "recommendation_view": customers.recommendation_view,
    "recommendation_replace": customers.recommendation_replace,
    "insights_incremental_refresh": customers.insights_incremental_refresh,
    "customer_recommendation_refresh": customers.customer_recommendation_refresh,
    "insight_prompt_assembly": customers.insight_prompt_assembly,
    "recommendation_prompt_assembly": customers.recommendation_prompt_assembly,
    "silver_customers": silver.silver_customers,
    "silver_interactions": silver.silver_interactions,
    "silver_web_behavior": silver.silver_web_behavior,
    "silver_web_events": silver.silver_web_events,
    "silver_sales_facts": silver.silver_sales_facts,
    "silver_masters": silver.silver_masters,
    "gold_customer_insights": gold.gold_customer_insights,
    "gold_recommendations": gold.gold_recommendations,
    "gold_store_daily_activity": gold.gold_store_daily_activity,
    "model_output_parse": assistant.model_output_parse,
    "insight_read_view": assistant.insight_read_view,
    "script_sections": assistant.script_sections,
    "quote_extraction": assistant.quote_extraction,
    "bronze_ingest": catalog.bronze_ingest,
    "catalog_inventory": catalog.catalog_inventory,
    "row_count_reconciliation": catalog.row_count_reconciliation,
    "data_quality_report": catalog.data_quality_report,
    "config_upsert": catalog.config_upsert,
    "lakehouse_build": build.lakehouse_build,
    "latest_evaluation": monitoring.latest_evaluation,
    "quality_summary": monitoring.quality_summary,
    "evaluation_summary": monitoring.evaluation_summary,
    "quality_log_search": monitoring.quality_log_search,
    "ops_dashboard": monitoring.ops_dashboard,
    "request_metrics": monitoring.request_metrics,
    "error_rate_alerts": monitoring.error_rate_alerts,
    "gateway_current": monitoring.gateway_current,
    "metrics_systematic_sample": monitoring.metrics_systematic_sample,
    "span_tree_depth": monitoring.span_tree_depth,
    "span_timeline": monitoring.span_timeline,
    "trace_flat_view": monitoring.trace_flat_view,
    "rep_monthly_performance": reports.rep_monthly_performance,
    "rep_loss_reasons": reports.rep_loss_reasons,
    "rep_category_win_rate": reports.rep_category_win_rate,
    "rep_daily_cumulative_wins": reports.rep_daily_cumulative_wins,
    "rep_pace_projection": reports.rep_pace_projection,
    "rep_roster": reports.rep_roster,
    "rep_stats_refresh": reports.rep_stats_refresh,
    "bronze_incremental_ingest": ingest.bronze_incremental_ingest,
    "request_metrics_stream": metrics.request_metrics_stream,
    "web_behavior_stream": behavior.web_behavior_stream,
    "trace_lookup": monitoring.trace_lookup,
    "stale_stock_report": questions.stale_stock_report,
    "message_role_check": agents.message_role_check,
    "agent_output_flatten": agents.agent_output_flatten,
    "customer_lookup": customers.customer_lookup,
    "recommendation_audit": questions.recommendation_audit,
    "rep_daily_digest": followup.rep_daily_digest,
    "rep_response_time": followup.rep_response_time,
    "deal_win_scores": scoring.deal_win_scores,
    "ground_truth_set": monitoring.ground_truth_set,
    "agent_tool_usage": agents.agent_tool_usage,
    "judge_calibration": monitoring.judge_calibration,
    "channel_path_conversion": questions.channel_path_conversion,
    "next_vehicle_ranking": outlook.next_vehicle_ranking,
    "store_sales_forecast": outlook.store_sales_forecast,
    "agent_event_fold": agents.agent_event_fold,
    "agent_contribution": agents.agent_contribution,
    "tool_output_normalise": agents.tool_output_normalise,
    "settings_listing": catalog.settings_listing,
    "raw_feed_export": catalog.raw_feed_export,
    "table_preview": catalog.table_preview,
}
