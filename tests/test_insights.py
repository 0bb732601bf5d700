"""Gold insights against a brute-force SQL statement: model-sourced rows in full,
template rows on the columns the rules decide (their wording is free)."""

from showroom.plans import gold, oracle
from showroom.sources.raw import Feeds
from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows
from tests.conftest import sample

MODEL_COLUMNS = list(gold.INSIGHT_COLUMNS)
TEMPLATE_COLUMNS = ["customer_id", "contact_name", "sales_rep_name", "sales_rep_email", "source", "purchase_urgency"]


def _sql() -> str:
    body = oracle.ORACLE_SQL["insight_read_view"]
    parsed = body[body.index("WITH") + 4:body.index("li AS")].rstrip().rstrip(",")

    def lenient(path):
        return (f"CASE WHEN json_type(payload, '{path}') = 'ARRAY' THEN json_extract_string(payload, '{path}[*]') "
                f"WHEN json_type(payload, '{path}') IS NULL OR json_type(payload, '{path}') = 'NULL' "
                f"OR coalesce(json_extract_string(payload, '{path}'), '') = '' THEN CAST([] AS VARCHAR[]) "
                f"ELSE [json_extract_string(payload, '{path}')] END")

    def text(path):
        return f"coalesce(json_extract_string(payload, '{path}'), '')"

    return f"""
    WITH {parsed},
    prof AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
             ORDER BY try_strptime(created_date, '%Y-%m-%d') DESC NULLS LAST, sf_opportunity_id COLLATE "C" DESC) AS i
             FROM (SELECT DISTINCT * FROM opportunities)) WHERE i = 1),
    li AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
           ORDER BY generated_at DESC, output_id COLLATE "C" DESC) AS i FROM parsed WHERE kind = 'insight') WHERE i = 1)
    SELECT p.customer_id, p.contact_name, p.sales_rep_name, p.sales_rep_email,
           CASE WHEN li.payload IS NULL THEN 'template' ELSE 'model' END AS source,
           {lenient('$.deep_needs')} AS deep_needs, {lenient('$.purchase_signals')} AS purchase_signals,
           {text('$.decision_key')} AS decision_key,
           CASE WHEN li.payload IS NULL THEN 'medium'
                ELSE coalesce(nullif(json_extract_string(payload, '$.purchase_urgency'), ''), 'medium') END
               AS purchase_urgency,
           {text('$.urgency_reason')} AS urgency_reason, {text('$.channel_insights.visit')} AS channel_insight_visit,
           {text('$.channel_insights.line')} AS channel_insight_line,
           {text('$.channel_insights.callcenter')} AS channel_insight_cc,
           {text('$.channel_insights.web')} AS channel_insight_web, {lenient('$.key_quotes')} AS key_quotes,
           {text('$.summary')} AS summary
    FROM prof p LEFT JOIN li ON li.customer_id = p.customer_id"""


def test_gold_insights(spark):
    root = sample("sf0.01")
    feeds = Feeds(spark, root)
    df = gold.insights_frame(feeds.opportunities, feeds.model_outputs)
    con = duck(root)
    sql = _sql()
    model = rows_of_spark(df.filter("source = 'model'").select(*MODEL_COLUMNS))
    want_model = rows_of_duck(con, f"SELECT * FROM ({sql}) WHERE source = 'model'", MODEL_COLUMNS)
    assert model and same_rows(model, want_model)[0], same_rows(model, want_model)[1]
    template = rows_of_spark(df.filter("source = 'template'").select(*TEMPLATE_COLUMNS))
    want_template = rows_of_duck(con, f"SELECT * FROM ({sql}) WHERE source = 'template'", TEMPLATE_COLUMNS)
    assert same_rows(template, want_template)[0], same_rows(template, want_template)[1]
