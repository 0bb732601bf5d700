-- One flat row per trace.
SELECT trace_id, make_timestamp(timestamp_ms * 1000) AS event_time, status,
       CASE WHEN coalesce(tags['trace_name'], '') = '' THEN 'unknown' ELSE tags['trace_name'] END AS trace_name,
       tags['customer_id'] AS customer_id,
       request.messages[-1].content AS last_message,
       CASE WHEN error IS NOT NULL THEN concat_ws(': ', error.code, error.message) END AS error_text,
       response.usage.prompt_tokens AS prompt_tokens, response.usage.completion_tokens AS completion_tokens,
       response.usage.total_tokens AS total_tokens, CAST(len(spans) AS INTEGER) AS span_count,
       list_filter(spans, lambda s: list_contains(map_keys(s.attributes), 'model'))[1].attributes['model'] AS model
FROM traces
