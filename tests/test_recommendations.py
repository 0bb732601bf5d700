"""Gold recommendations against a brute-force SQL statement of the same rules.

Template text columns are free wording, so only the decided columns are compared.
"""

from showroom.plans import gold, oracle
from showroom.sources.raw import Feeds
from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows
from tests.conftest import sample

KEY_COLUMNS = ["customer_id", "rank", "source", "vehicle_id", "vehicle_key", "vehicle_name", "match_score",
               "is_fallback", "image_path"]


def test_gold_recommendations_decided_columns(spark):
    root = sample("sf0.01")
    feeds = Feeds(spark, root)
    df = gold.recommendations_frame(feeds.opportunities, feeds.vehicle_inventory, feeds.model_outputs)
    body = oracle.ORACLE_SQL["recommendation_match_tiers"]
    cte = body[body.index("WITH"):body.rindex("SELECT customer_id, rank, match_score")]
    sql = cte + """
    SELECT r.*, coalesce(img.image_path, '') AS image_path FROM recs r LEFT JOIN (
        SELECT vehicle_key, arg_min_null(image_path, vehicle_id COLLATE "C") AS image_path FROM vehicle_inventory GROUP BY 1
    ) img ON img.vehicle_key = r.vehicle_key"""
    ok, why = same_rows(rows_of_spark(df.select(*KEY_COLUMNS)), rows_of_duck(duck(root), sql, KEY_COLUMNS))
    assert ok, why
