"""Declared schemas of the raw feeds.

Dates and times in the CRM and interaction feeds arrive as ISO text and stay
text in bronze; silver types them.  Sales, master and assistant feeds arrive
typed.
"""

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS, DT, B = T.TimestampType(), T.DateType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def _strings(*names):
    return [(n, S) for n in names]


OPPORTUNITIES = _struct(
    *_strings("sf_opportunity_id", "customer_id", "sales_rep_id", "sales_rep_name",
              "sales_rep_email", "contact_name"),
    ("age", L), ("gender", S), ("occupation", S), ("family_detail", S), ("family_size", L),
    ("prefecture", S), ("city", S), ("current_vehicle", S), ("current_mileage", L),
    ("budget", L), ("budget_min", L), ("budget_max", L),
    *_strings("preferences", "stage", "lead_source", "persona_type", "visit_scheduled_date",
              "created_date", "last_activity_date", "close_date", "loss_reason"),
)

WEB_EVENTS = _struct(
    ("event_id", L),
    *_strings("sf_opportunity_id", "session_id", "event_type", "vehicle_key", "vehicle_name",
              "search_keyword", "device_type", "event_timestamp"),
)

VISIT_TRANSCRIPTS = _struct(
    *_strings("transcript_id", "sf_opportunity_id", "visit_date", "store_name", "sales_rep_name"),
    ("duration_minutes", L), ("transcript_text", S), ("created_at", S),
)

CHAT_MESSAGES = _struct(
    *_strings("message_id", "sf_opportunity_id", "conversation_id", "sender", "message_text",
              "sent_at"),
)

CALL_LOGS = _struct(
    *_strings("call_id", "sf_opportunity_id", "call_date"),
    ("duration_seconds", L), ("call_reason", S), ("transcript_text", S), ("created_at", S),
)

SALES_RESULTS = _struct(
    *_strings("sale_id", "sales_rep_id", "sales_rep_name", "sales_rep_email", "region",
              "store_name", "vehicle_key", "vehicle_name", "vehicle_category"),
    ("sale_price", L), ("sale_date", DT), ("outcome", S), ("loss_reason", S), ("updated_at", TS),
)

VEHICLE_INVENTORY = _struct(
    *_strings("vehicle_id", "vehicle_key", "vehicle_name", "body_type"),
    ("model_year", I), ("mileage_km", I), ("price", L),
    ("fuel_type", S), ("image_path", S), ("description", S),
)

STORES = _struct(
    *_strings("store_id", "store_name", "region", "prefecture", "city"),
    ("latitude", D), ("longitude", D),
)

_SPAN = _struct(
    ("span_id", S), ("name", S), ("parent_span_id", S), ("start_time_ms", L),
    ("end_time_ms", L), ("status", S), ("attributes", T.MapType(S, S, True)),
)

TRACES = _struct(
    ("trace_id", S), ("request_id", S), ("timestamp_ms", L), ("status", S),
    ("execution_time_ms", L),
    ("request", _struct(("messages", T.ArrayType(_struct(("role", S), ("content", S)), True)))),
    ("response", _struct(("output", S), ("usage", _struct(
        ("prompt_tokens", L), ("completion_tokens", L), ("total_tokens", L))))),
    ("error", _struct(("code", S), ("message", S))),
    ("spans", T.ArrayType(_SPAN, True)),
    ("tags", T.MapType(S, S, True)),
)

HUMAN_EVALUATION = _struct(
    ("rating", I), ("feedback", S), ("ground_truth", S), ("evaluator", S), ("evaluated_at", TS),
)

QUALITY_LOGS = _struct(
    ("id", S), ("trace_id", S), ("timestamp", TS), ("trace_type", S), ("customer_id", S),
    ("customer_name", S), ("question", S), ("answer", S), ("execution_time_ms", L),
    ("tokens", _struct(("prompt", L), ("completion", L), ("total", L))),
    ("status", S), ("needs_review", B),
    ("judge_scores", _struct(("relevance", D), ("faithfulness", D), ("helpfulness", D),
                             ("overall", D))),
    ("judge_reasoning", S), ("human_evaluation", HUMAN_EVALUATION),
)

HUMAN_EVALUATIONS = _struct(
    ("trace_id", S), ("rating", I), ("feedback", S), ("ground_truth", S), ("evaluator", S),
    ("evaluated_at", TS),
)

MODEL_OUTPUTS = _struct(
    ("output_id", S), ("customer_id", S), ("kind", S), ("generated_at", TS), ("raw_text", S),
)

RAW = {
    "opportunities": OPPORTUNITIES,
    "web_events": WEB_EVENTS,
    "visit_transcripts": VISIT_TRANSCRIPTS,
    "chat_messages": CHAT_MESSAGES,
    "call_logs": CALL_LOGS,
    "sales_results": SALES_RESULTS,
    "vehicle_inventory": VEHICLE_INVENTORY,
    "stores": STORES,
    "traces": TRACES,
    "quality_logs": QUALITY_LOGS,
    "human_evaluations": HUMAN_EVALUATIONS,
    "model_outputs": MODEL_OUTPUTS,
}

_CONTENT = T.ArrayType(_struct(("type", S), ("text", S)))
AGENT_ITEM = _struct(("type", S), ("role", S), ("name", S), ("content", _CONTENT), ("output", S))

# Logs that reports read as they are; they are not part of the bronze layer.
LOGS = {
    "agent_runs": _struct(
        ("run_id", S), ("trace_id", S), ("customer_id", S), ("started_at", TS),
        ("messages", T.ArrayType(_struct(("role", S), ("content", S)))),
        ("output_items", T.ArrayType(AGENT_ITEM)), ("events", T.ArrayType(S))),
    "stock_arrivals": _struct(
        *_strings("vehicle_id", "vehicle_key", "vehicle_name", "store_name", "source"),
        ("arrived_date", DT), ("left_date", DT)),
}
