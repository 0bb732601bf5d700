"""Chance of winning each deal, learned from closed deals."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.functions.columns import customer_budget
from showroom.plans.silver import customers_frame
from showroom.session import materialize
from showroom.sources.raw import Feeds

PARTS = 3
# Attributes known while a deal is open.  Close date and loss reason tell the outcome.
TEXTS = ("sales_rep_id", "gender", "occupation", "prefecture", "current_vehicle", "preferences", "lead_source", "persona_type")


def _attributes() -> dict[str, Column]:
    """Attributes as categories, so that missing values are one too; numbers in bands."""
    band = lambda value: F.floor(F.log2(F.greatest(value, F.lit(0)) + 1) * 2)
    numbers = {"age_band": F.floor(F.col("age") / 10), "household": F.col("family_size"),
               "budget_band": band(customer_budget()), "mileage_band": band(F.col("current_mileage"))}
    return {n: F.coalesce(c.cast("string"), F.lit("?")) for n, c in {**{t: F.col(t) for t in TEXTS}, **numbers}.items()}


def win_scores(deals: DataFrame) -> DataFrame:
    """``sf_opportunity_id``, ``is_open`` and ``win_probability`` of each deal.

    Deals are dealt into parts by a hash of their id.  A logistic regression learned
    from the closed deals of the other parts scores each part, so that no deal's own
    outcome is in its score.  Where those deals hold no two outcomes, the score is
    their smoothed share of wins."""
    attributes = _attributes()
    known = deals.select("sf_opportunity_id", (~F.col("stage").isin("won", "lost") | F.col("stage").isNull()).alias("is_open"),
                         (F.col("stage") == "won").cast("double").alias("won"),
                         F.pmod(F.xxhash64("sf_opportunity_id"), F.lit(PARTS)).alias("part"),
                         *(c.alias(n) for n, c in attributes.items()))
    hashed = FeatureHasher(inputCols=list(attributes), outputCol="features", numFeatures=1 << 14).transform(known)
    table = materialize(hashed.select("sf_opportunity_id", "is_open", "won", "part", "features"))
    closed = table.filter(~F.col("is_open"))
    counts = {r.part: (r.wins, r.deals) for r in closed.groupBy("part").agg(
        F.sum("won").alias("wins"), F.count("*").alias("deals")).collect()}  # PARTS rows
    # Rare categories stay near zero, as all weights are held back alike.
    learner = LogisticRegression(labelCol="won", regParam=0.02, standardization=False, maxIter=50)
    scored = []
    for part in range(PARTS):
        wins, total = (sum(c[i] for p, c in counts.items() if p != part) for i in (0, 1))
        rows = table.filter(F.col("part") == part)
        if 0 < wins < total:
            rows = learner.fit(closed.filter(F.col("part") != part)).transform(rows)
            chance = vector_to_array("probability")[1]
        else:
            chance = F.lit((wins + 1) / (total + 2))
        scored.append(rows.select("sf_opportunity_id", "is_open", chance.alias("win_probability")))
    out = scored[0]
    for rows in scored[1:]:
        out = out.union(rows)
    return out


def deal_win_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every deal's chance of being won, so that reps know whom to call first."""
    return win_scores(customers_frame(Feeds(spark, root).opportunities))
