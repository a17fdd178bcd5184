"""Products recommended to shoppers who never bought them, against best sellers and hand-made rows."""

from __future__ import annotations
from cartlens.plans import jobs

LINE = "order_id long, user_id long, product_name string"


def test_recommendations_reach_best_sellers(spark, sf001):
    found = jobs.recommend_for_shoppers(spark, sf001).toPandas()
    fact = jobs.build_fact(spark, sf001).select("order_id", "user_id", "product_name").toPandas()
    latest = set(spark.read.parquet(f"{sf001}/train_lines.parquet").toPandas()["order_id"])
    past, later = fact[~fact.order_id.isin(latest)], fact[fact.order_id.isin(latest)]
    owned = past.dropna().groupby("user_id")["product_name"].agg(set)
    bought = later.dropna().groupby("user_id")["product_name"].agg(set)
    best = past["product_name"].value_counts().index
    plain = sum(len(bought.get(user, set()) & set([n for n in best if n not in mine][:8])) for user, mine in owned.items())
    assert plain >= 200 and found.bought_next.sum() >= 0.95 * plain

    assert len(found) == 8 * len(owned) and not found.duplicated(["user_id", "product_name"]).any()
    assert not any(name in owned[user] for user, name in zip(found.user_id, found.product_name, strict=True))
    assert found[~found.user_id.isin(bought.index)].bought_next.isna().all()
    ordered = found.sort_values(["user_id", "score", "product_name"], ascending=[True, False, True])
    assert (ordered["rank"] == ordered.groupby("user_id").cumcount() + 1).all()
