"""One job per report or table: ``job(spark, data_dir) -> DataFrame``.

Each job reads the tables of ``data_dir`` (``<name>.parquet`` or ``<name>.csv``), runs
the operators, with default parameters unless it takes others, and returns a lazy DataFrame.  Jobs
whose product is a stored table also write it, as a new committed version
under the session's shared output folder (see ``cartlens.runtime``).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens import runtime
from cartlens.config import Economics, Mining, Models, Recommend
from cartlens.operators import campaigns as campaign_ops
from cartlens.operators import clustering as cluster_ops
from cartlens.operators import conversion, demand, factors
from cartlens.operators import fact as fact_ops
from cartlens.operators import history
from cartlens.operators import lookup as lookup_ops
from cartlens.operators import mining as mining_ops
from cartlens.operators import models as model_ops
from cartlens.operators import nextorder, profit
from cartlens.operators import products as product_ops
from cartlens.operators import recommend as rec_ops
from cartlens.operators import reorder as reorder_ops
from cartlens.operators.knn import knn_votes
from cartlens.operators import reports as report_ops
from cartlens.operators import shoppers as shopper_ops
from cartlens.plans import materialize, pipeline
from cartlens.sources.csv import export_csv
from cartlens.sources.tables import MinimalExtract, Tables
from cartlens.streaming import jobs as stream_jobs

ECON = Economics()
MINING = Mining()
MODELS = Models()


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of the stored table ``name`` built from ``data_dir``."""
    return f"{runtime.shared_root(spark)}/tables/{runtime.input_tag(data_dir)}/{name}"


def store(df: DataFrame, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return the stored rows."""
    path = runtime.write_version(df, output_path(spark, data_dir, name))
    return spark.read.parquet(path)


def fact_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize.stored_fact(spark, data_dir)


def strategy_of(spark: SparkSession, data_dir: str, econ: Economics = ECON) -> DataFrame:
    return materialize.stored_strategy(spark, data_dir, econ)


# ---------------------------------------------------------------- fact


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the fact (once per input state) and its cleaning report; return the stored fact."""
    stored = fact_of(spark, data_dir)
    store(fact_ops.cleaning_report(Tables(spark, data_dir), stored), spark, data_dir, "cleaning_report")
    return stored


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_ops.cleaning_report(Tables(spark, data_dir), fact_of(spark, data_dir))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategy_of(spark, data_dir).select(*product_ops.SALES_COLUMNS)


def product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategy_of(spark, data_dir).select(*product_ops.SCORE_COLUMNS)


def product_strategy(spark: SparkSession, data_dir: str, econ: Economics = ECON) -> DataFrame:
    """The product table (stored once per input state), exported as CSV unless empty, ordered by rank.

    ``econ`` holds the shop's own price, margin, discount and uplift.
    """
    stored = strategy_of(spark, data_dir, econ)
    export_csv(stored.orderBy("product_rank"), output_path(spark, data_dir, "exports") + "/product_strategy")
    return stored.orderBy("product_rank")


def strategy_from_minimal_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table of a shop that delivers only order lines without details, and product names.

    Without reorder flags the reorder rate counts as 0, and without cart
    positions every product scores in the middle for its position.
    """
    fact = store(fact_ops.build_fact(MinimalExtract(spark, data_dir)), spark, data_dir, "minimal_fact")
    strategy = product_ops.product_strategy(fact, ECON, middle_position=True)
    return strategy.withColumn("reorder_rate", F.coalesce("reorder_rate", F.lit(0.0)))


# ---------------------------------------------------------------- reports


def sizes_of(spark, data_dir):
    return report_ops.basket_sizes(fact_of(spark, data_dir))


def rules_of(spark, data_dir, params: Mining = MINING):
    return materialize.stored_rules(spark, data_dir, params)


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sizes_of(spark, data_dir)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.basket_size_distribution(sizes_of(spark, data_dir))


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.demand_rollup(fact_of(spark, data_dir), "department", ECON)


def aisle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.demand_rollup(fact_of(spark, data_dir), "aisle", ECON)


def department_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.department_class_mix(strategy_of(spark, data_dir))


def timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.timing_summary(fact_of(spark, data_dir))


def timing_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.timing_heatmap(timing_summary(spark, data_dir))


def busiest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.busiest_window(timing_summary(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.headline_kpis(fact_of(spark, data_dir), sizes_of(spark, data_dir), rules_of(spark, data_dir))


def abc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.abc_counts(strategy_of(spark, data_dir))


def demand_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.demand_concentration(strategy_of(spark, data_dir))


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.health_score(headline_kpis(spark, data_dir), strategy_of(spark, data_dir))


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.pareto_curve(strategy_of(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.top_sellers(strategy_of(spark, data_dir))


def _export(df: DataFrame, spark, data_dir, name) -> DataFrame:
    export_csv(df, output_path(spark, data_dir, "exports") + f"/{name}")
    return df


def stock_up_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core sellers to restock first; exported as CSV unless empty."""
    return _export(report_ops.stock_up_list(strategy_of(spark, data_dir)), spark, data_dir, "stock_up_list")


def sale_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow sellers to mark down first; exported as CSV unless empty."""
    return _export(report_ops.sale_candidates(strategy_of(spark, data_dir)), spark, data_dir, "sale_candidates")


def campaign_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget plan of the three campaign kinds; exported as CSV unless empty."""
    plan = campaign_ops.campaign_plan(campaign_ops.campaign_targets(strategy_of(spark, data_dir)), ECON)
    return _export(plan, spark, data_dir, "campaign_plan")


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = campaign_ops.campaign_plan(campaign_ops.campaign_targets(strategy_of(spark, data_dir)), ECON)
    return campaign_ops.campaign_summary(plan)


def top_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    strategy = strategy_of(spark, data_dir)
    return campaign_ops.top_actions(report_ops.stock_up_list(strategy), report_ops.sale_candidates(strategy),
                                    rules_of(spark, data_dir))


def lookup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return lookup_ops.lookup_products(tables.lookups(), tables.products(), strategy_of(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    found = lookup_products(spark, data_dir).where("status = 'found'")
    return lookup_ops.similar_products(found, strategy_of(spark, data_dir))


def approx_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.approx_product_orders(fact_of(spark, data_dir))


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.approx_basket_size_quantiles(sizes_of(spark, data_dir))


# ---------------------------------------------------------------- purchases in time


def product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit of every product from the prices and quantities of each order."""
    tables = Tables(spark, data_dir)
    return profit.product_profitability(materialize.stored_dated_lines(spark, data_dir), tables.prices(),
                                        tables.quantities())


def predict_next_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of every product a shopper bought before to be in their latest order."""
    return nextorder.predict_next_orders(materialize.stored_dated_lines(spark, data_dir),
                                         history.first_headers(Tables(spark, data_dir)))


def recommend_for_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight products for every shopper that they never bought, learned from earlier orders alone."""
    tables = Tables(spark, data_dir)
    past, latest = (fact_ops.fact_of_lines(tables, lines) for lines in (tables.prior_lines(), tables.train_lines()))
    return factors.recommend_new_products(past, latest)


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that at least a twentieth of all shoppers buy one after another."""
    return shopper_ops.purchase_sequences(materialize.stored_dated_lines(spark, data_dir))


def replenishment_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each shopper will need a product again."""
    return shopper_ops.replenishment_cycle(materialize.stored_dated_lines(spark, data_dir))


def cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often recommended products are bought within 30 days of a cart."""
    tables = Tables(spark, data_dir)
    return conversion.cart_conversion(tables.carts(), tables.cart_visits(),
                                      materialize.stored_dated_lines(spark, data_dir),
                                      recommend_for_carts(spark, data_dir))


def demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand by department, weekday and hour, with all totals."""
    return demand.demand_cube(fact_of(spark, data_dir))


def rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving 28-day units of every product, day by day."""
    return demand.rolling_demand(materialize.stored_dated_lines(spark, data_dir))


# ---------------------------------------------------------------- mining


def baskets_of(spark, data_dir, top_n: int = MINING.top_n):
    return materialize.stored_baskets(spark, data_dir, top_n)


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets_of(spark, data_dir)


def basket_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    names = [r.product_name for r in mining_ops.top_names(strategy_of(spark, data_dir), MINING.top_n).collect()]
    return mining_ops.basket_matrix(baskets_of(spark, data_dir), names)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize.stored_itemsets(spark, data_dir, MINING)


def frequent_itemsets_fpgrowth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequent itemsets, found by FP-Growth."""
    return materialize.stored_itemsets(spark, data_dir, replace(MINING, algorithm="fpgrowth"))


def itemset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining_ops.itemset_report(frequent_itemsets(spark, data_dir))


def mine_basket_rules(spark: SparkSession, data_dir: str, params: Mining = MINING) -> DataFrame:
    """Association rules; itemsets and rules stored, rules exported as CSV unless empty.

    ``params`` holds the number of products, the least support, confidence and
    lift, and the algorithm ("apriori" or "fpgrowth", with equal rules).
    """
    store(materialize.stored_itemsets(spark, data_dir, params), spark, data_dir, "frequent_itemsets")
    rules = store(rules_of(spark, data_dir, params), spark, data_dir, "association_rules")
    _export(rules_text(rules), spark, data_dir, "association_rules")
    return rules


def rules_text(rules: DataFrame) -> DataFrame:
    """The rules report with both sides as ", "-joined text (CSV has no arrays)."""
    return rules.orderBy("rule_rank").select(
        "rule", F.array_join("antecedents", ", ").alias("antecedents"),
        F.array_join("consequents", ", ").alias("consequents"),
        "support", "confidence", "lift", "rule_score", "retail_use")


def mining_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining_ops.mining_summary(baskets_of(spark, data_dir), frequent_itemsets(spark, data_dir),
                                     rules_of(spark, data_dir))


def support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining_ops.support_sweep(baskets_of(spark, data_dir), MINING)


def sampled_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining_ops.sampled_frequent_pairs(baskets_of(spark, data_dir))


# ---------------------------------------------------------------- carts


def _top_list(spark, data_dir, top_n: int = MINING.top_n) -> list[str]:
    """The best-seller names (at most ``top_n``, a bounded driver-side list)."""
    return [r.product_name for r in mining_ops.top_names(strategy_of(spark, data_dir), top_n).collect()]


def _cart_inputs(spark, data_dir):
    top = _top_list(spark, data_dir)
    prepared = rec_ops.prepare_carts(Tables(spark, data_dir).carts(), top)
    baskets = baskets_of(spark, data_dir)
    matched, counts = rec_ops.match_counts(prepared, baskets)
    return top, prepared, baskets, matched, counts


def cart_matched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    top, prepared, baskets, matched, counts = _cart_inputs(spark, data_dir)
    return rec_ops.cart_matched_orders(prepared, matched)


def _cooccurrence(spark, data_dir):
    top, prepared, baskets, matched, counts = _cart_inputs(spark, data_dir)
    return rec_ops.cart_cooccurrence(prepared, baskets, matched, counts, strategy_of(spark, data_dir), top)


def cart_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cooccurrence(spark, data_dir)


def _rule_rows(spark, data_dir):
    prepared = rec_ops.prepare_carts(Tables(spark, data_dir).carts(), _top_list(spark, data_dir))
    return rec_ops.cart_rule_matches(prepared, rules_of(spark, data_dir))


def cart_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule_rows(spark, data_dir)


def _recommend(spark, data_dir, mode):
    params = Recommend(mode=mode)
    return rec_ops.recommend(_rule_rows(spark, data_dir), _cooccurrence(spark, data_dir),
                             strategy_of(spark, data_dir), params)


def recommend_for_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diversified recommendations for every cart, stored as a table."""
    return store(_recommend(spark, data_dir, "diversified"), spark, data_dir, "cart_recommendations")


def recommend_profit_focused(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir, "profit")


def recommend_reorder_focused(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir, "reorder")


def recommend_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir, "discovery")


# ---------------------------------------------------------------- clustering and reorder models

def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_ops.cluster_features(strategy_of(spark, data_dir))


def cluster_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_ops.cluster_products(strategy_of(spark, data_dir))


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_ops.cluster_summary(cluster_products(spark, data_dir))


def reorder_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return reorder_ops.reorder_features(fact_of(spark, data_dir))


def reorder_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize.stored_training_rows(spark, data_dir)


def reorder_sample_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reorder_ops.sample_cap(materialize.stored_training_rows(spark, data_dir), MODELS.sample_cap,
                                  MODELS.seed)


def reorder_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize.stored_split(spark, data_dir, MODELS).select("order_id", "product_id", "label", "side")


def _predictions(spark, data_dir):
    return materialize.stored_predictions(spark, data_dir, MODELS)


def reorder_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir)[0]


def reorder_model_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of the four models; predictions are kept, the leaderboard exported as CSV."""
    board = model_ops.leaderboard(_predictions(spark, data_dir)[0], materialize.stored_split(spark, data_dir, MODELS))
    return _export(board, spark, data_dir, "classifier_results")


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_ops.confusion_matrices(_predictions(spark, data_dir)[0])



def classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_ops.classification_reports(_predictions(spark, data_dir)[0])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_ops.feature_importance(_predictions(spark, data_dir)[1])


def knn_reorder_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-neighbour vote of every test row, standardised on the train side."""
    split = materialize.stored_split(spark, data_dir, MODELS)
    train = split.where("side = 'train'")
    stats = reorder_ops.standardise(train, reorder_ops.FEATURES)
    cols = ["order_id", "product_id", "label"]
    ztr = reorder_ops.apply_scaling(train, stats, reorder_ops.FEATURES).select(*cols, *reorder_ops.FEATURES)
    zte = reorder_ops.apply_scaling(split.where("side = 'test'"), stats, reorder_ops.FEATURES).select(
        *cols, *reorder_ops.FEATURES)
    return knn_votes(ztr, zte, reorder_ops.FEATURES, MODELS.knn_k, seed=MODELS.seed)


# ---------------------------------------------------------------- streaming


def stream_load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_jobs.run_load_order_lines(spark, data_dir)


def stream_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_jobs.run_product_sales(spark, data_dir)


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_jobs.run_order_upsert(spark, data_dir)


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed hours from the stream, plus provisional counts of the hours still open."""
    closed = stream_jobs.run_hourly_orders(spark, data_dir)
    still_open = stream_jobs.open_hours(spark, data_dir).join(closed.select("window_start"), "window_start",
                                                              "left_anti")
    return closed.unionByName(still_open)


def stream_cart_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_jobs.run_cart_recommendations(spark, data_dir, strategy_of(spark, data_dir),
                                                rules_of(spark, data_dir), baskets_of(spark, data_dir),
                                                _top_list(spark, data_dir))


def stream_lookup_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_jobs.run_lookup_answers(spark, data_dir, strategy_of(spark, data_dir))


# ---------------------------------------------------------------- line loading and pipelines


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both line tables; valid rows and the quarantine are stored as tables, valid rows returned.

    Each run writes one new committed version of both tables, so a rerun or
    a restart never leaves a row twice.
    """
    rows = fact_ops.validated_lines(Tables(spark, data_dir)).persist()
    try:
        valid = store(rows.where(F.col("reason").isNull()).drop("reason"), spark, data_dir, "lines")
        store(rows.where(F.col("reason").isNotNull()), spark, data_dir, "lines_quarantine")
    finally:
        rows.unpersist()
    return valid


def first_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_ops.first_lines(Tables(spark, data_dir).train_lines(), 60000)


def blend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_ops.blend_lines(Tables(spark, data_dir), 60000)


def order_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_ops.order_attributes(Tables(spark, data_dir))


def merge_lines_into_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest-order lines into a stored fact of the earlier ones (new pairs only).

    The fact is a folder of parts that readers see together.  It is built once
    from the earlier-order lines; each merge appends one part with the pairs it
    lacks, in one commit, so old rows are neither rewritten nor ever missing.
    Merging the same lines again adds nothing.  Changed earlier-order lines, order
    headers or catalogue tables start a new fact in a folder of its own.
    """
    tables = Tables(spark, data_dir)
    base = materialize.input_fingerprint(spark, tables, [t for t in materialize.FACT_INPUTS if t != "train_lines"])
    folder = f"{output_path(spark, data_dir, 'merged_fact')}/base-{materialize.LAYOUT}-{base}"
    parts = lambda: [f"{folder}/{v}" for v in runtime.committed_versions(spark, folder)]
    if not parts():
        runtime.write_version(fact_ops.fact_of_lines(tables, tables.prior_lines()), folder)
    added = fact_ops.new_fact_rows(spark.read.parquet(*parts()), fact_ops.fact_of_lines(tables, tables.train_lines()))
    runtime.write_version(added, folder)
    return spark.read.parquet(*parts())


def _refresh_builders(spark, data_dir) -> dict:
    tables = Tables(spark, data_dir)
    return {
        "build_fact": lambda: fact_of(spark, data_dir),
        "cleaning_report": lambda: fact_ops.cleaning_report(tables, fact_of(spark, data_dir)),
        "product_strategy": lambda: strategy_of(spark, data_dir),
        "basket_sizes": lambda: basket_sizes(spark, data_dir),
        "basket_size_distribution": lambda: basket_size_distribution(spark, data_dir),
        "department_summary": lambda: department_summary(spark, data_dir),
        "aisle_summary": lambda: aisle_summary(spark, data_dir),
        "timing_summary": lambda: timing_summary(spark, data_dir),
        "build_baskets": lambda: baskets_of(spark, data_dir),
        "frequent_itemsets": lambda: frequent_itemsets(spark, data_dir),
        "mine_basket_rules": lambda: rules_of(spark, data_dir),
        "stock_up_list": lambda: report_ops.stock_up_list(strategy_of(spark, data_dir)),
        "sale_candidates": lambda: report_ops.sale_candidates(strategy_of(spark, data_dir)),
        "campaign_plan": lambda: campaign_ops.campaign_plan(
            campaign_ops.campaign_targets(strategy_of(spark, data_dir)), ECON),
        "cluster_products": lambda: cluster_products(spark, data_dir),
        "headline_kpis": lambda: headline_kpis(spark, data_dir),
        "health_score": lambda: health_score(spark, data_dir),
    }


def refresh_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write all seventeen tables; after a stop, a rerun finishes only the missing ones."""
    return pipeline.refresh_all(spark, data_dir, _refresh_builders(spark, data_dir),
                                materialize.input_fingerprint(spark, Tables(spark, data_dir)))


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven downloadable reports as CSV folders (empty ones skipped)."""
    strategy = strategy_of(spark, data_dir)
    reports = {
        "product_strategy": strategy.orderBy("product_rank"),
        "stock_up_list": report_ops.stock_up_list(strategy),
        "sale_candidates": report_ops.sale_candidates(strategy),
        "cleaning_report": cleaning_report(spark, data_dir),
        "association_rules": rules_text(rules_of(spark, data_dir)),
        "classifier_results": model_ops.leaderboard(_predictions(spark, data_dir)[0],
                                                    materialize.stored_split(spark, data_dir, MODELS)),
        "campaign_plan": campaign_ops.campaign_plan(campaign_ops.campaign_targets(strategy), ECON),
    }
    base = output_path(spark, data_dir, "reports")
    folder = f"{base}/run-{len(runtime.list_children(spark, base)):06d}"
    return pipeline.export_reports(spark, reports, folder)
