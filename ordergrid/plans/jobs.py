"""Every named job of the library as a function of (spark, data_dir).

``data_dir`` is a folder of Parquet tables: ``order_export`` (the raw
order-line export with its arrival columns), ``export_batches`` (the manifest
of delivered files), ``shipping_promises`` and ``status_buckets``. Each job
reads what it needs and returns a DataFrame. Report jobs are lazy; load,
model and stream jobs do their writing, fitting or streaming when called and
return a DataFrame over the result. Only small results (probe rows, failed
checks, label lists, model sums) ever reach the driver.

Reports run on the *current* star: each line's newest version (greatest
ingest time), cleaned and modelled. Load jobs run on every export row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergrid.functions.exact import ratio
from ordergrid.operators import clean, quality, quarantine
from ordergrid.operators.clean import clean_export, copies_to_drop
from ordergrid.operators.dedup import current_rows
from ordergrid.operators.star import Star, current_star, export_star
from ordergrid.plans import (
    alerts, approx, arrivals, dashboard, diagnostics, drilldown, measures, ml, order_history, order_views, reports, restatements, root_causes,
)
from ordergrid.schema import STAR_TABLES
from ordergrid.session import state_dir
from ordergrid.sources.export import read_export, read_table
from ordergrid.sources.star_store import Warehouse, read_star, register_views, table_counts, write_star
from ordergrid.streaming import incremental

log = logging.getLogger(__name__)


def _current(spark: SparkSession, data_dir: str) -> Star:
    return current_star(read_export(spark, data_dir))


# Analysis questions


def delivery_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delivery_reliability(_current(spark, data_dir).fact)


def lateness_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lateness_by_mode(_current(spark, data_dir).fact)


def monthly_late_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_late_change(_current(spark, data_dir))


def revenue_exposure_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_exposure_by_segment(_current(spark, data_dir))


def profitability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.profitability(_current(spark, data_dir).fact)


def loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loss_concentration(_current(spark, data_dir).fact)


def discount_erosion(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_erosion(_current(spark, data_dir).fact)


def discount_erosion_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per line and loss share per category and discount band."""
    return reports.discount_erosion_by_category(_current(spark, data_dir))


def delivery_gap_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gap between actual and promised days and late rate per market and shipping mode."""
    return reports.delivery_gap_by_market(_current(spark, data_dir))


# Reporting views


def delivery_by_shipping_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delivery_by_shipping_mode(_current(spark, data_dir).fact)


def monthly_delivery_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_delivery_trend(_current(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_performance(_current(spark, data_dir))


def order_status_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_status_value(_current(spark, data_dir), read_table(spark, data_dir, "status_buckets"))


def payment_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_fraud(_current(spark, data_dir))


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_impact(_current(spark, data_dir).fact)


# Loading: export to star, dimension builds, gate and warehouse


def _export_star(spark: SparkSession, data_dir: str) -> Star:
    return export_star(read_export(spark, data_dir))


def export_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row cleaned: personal, dead and copied columns gone, dates parsed."""
    export = read_export(spark, data_dir)
    return clean_export(export, copies_to_drop(export))


def export_to_star(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the star from every export row, write all seven tables and return the fact.

    A run replaces what earlier ones wrote to ``out_dir`` for all readers that
    use ``read_star`` (by default it writes below the checkpoint folder). The
    fact is read back from what was written, one row per export row.
    """
    export = read_export(spark, data_dir)
    star = export_star(export, copies_to_drop(export))
    target = out_dir or state_dir(spark, "star")
    write_star(star.tables(), target)
    written = read_star(spark, target)
    log.info(
        "export rows %d, fact rows %d",
        export.count(),
        written["fact_order_items"].count(),
    )
    return written["fact_order_items"]


def dim_category_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export_star(spark, data_dir).dim_category


def dim_department_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export_star(spark, data_dir).dim_department


def dim_customer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export_star(spark, data_dir).dim_customer


def dim_product_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export_star(spark, data_dir).dim_product


def dim_order_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export_star(spark, data_dir).dim_order


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export_star(spark, data_dir).dim_date


def star_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_counts(_export_star(spark, data_dir).tables())


def star_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per gate check over the star built from every export row."""
    return quality.quality_report(_export_star(spark, data_dir))


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.schema_rules(_export_star(spark, data_dir))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.control_totals(_export_star(spark, data_dir).fact)


def duplicate_column_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.duplicate_column_probe(read_export(spark, data_dir))


def star_join_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.join_orphans(_current(spark, data_dir))


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, database: str = "ordergrid_warehouse", location_root: str | None = None
) -> DataFrame:
    """Gate the star built from every export row, then replace the seven warehouse tables.

    The star is written once, next to the current load. Every check runs on the
    written tables, and only if all pass do they become current, all at once.
    Any failed key, privacy, sign, range or declared rule raises
    ``QualityGateError`` and the earlier load stays.
    """
    built = export_star(read_export(spark, data_dir))
    warehouse = Warehouse(spark, database, location_root)
    staged = warehouse.stage(built.tables())
    _require_all(Star(clean=built.clean, tables={name: staged.read(name) for name in STAR_TABLES}))
    warehouse.publish(staged)
    return warehouse.row_counts()


def _require_all(star: Star) -> None:
    quality.require_passed(quality.quality_report(star))
    quality.require_passed(quality.schema_rules(star), label="rule")


def warehouse_load_with_quarantine(
    spark: SparkSession, data_dir: str, database: str = "ordergrid_checked", location_root: str | None = None
) -> DataFrame:
    """Load the current lines that break no rule, set the others aside; returns one row per (line, broken rule).

    Each line is judged once, by its newest version, on all rules together.
    The rejected lines are kept for repair in the warehouse table
    ``quarantined_lines``, without personal columns and with their
    ``broken_rules``; together with the fact they are all lines delivered.
    Both sets of checks run on the written star before the seven tables and
    the quarantine become current, all at once.
    """
    folder = state_dir(spark, "judged_lines")
    quarantine.judged(current_rows(read_export(spark, data_dir))).write.parquet(folder)
    lines = spark.read.parquet(folder)
    is_good = F.size("broken_rules") == 0
    star = quarantine.loadable_star(lines.where(is_good).drop("broken_rules"))
    warehouse = Warehouse(spark, database, location_root)
    staged = warehouse.stage(star.tables() | {"quarantined_lines": lines.where(~is_good)})
    _require_all(Star.from_tables({name: staged.read(name) for name in STAR_TABLES}))
    warehouse.publish(staged, [*STAR_TABLES, "quarantined_lines"])
    rejected = spark.table(f"{database}.quarantined_lines")
    return rejected.select("order_item_id", F.explode("broken_rules").alias("rule"), "batch_id")


def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six reporting views as temporary views; returns each view's row count."""
    star = _current(spark, data_dir)
    buckets = read_table(spark, data_dir, "status_buckets")
    return register_views(
        {
            "v_delivery_by_shipping_mode": lambda: reports.delivery_by_shipping_mode(star.fact),
            "v_monthly_delivery_trend": lambda: reports.monthly_delivery_trend(star),
            "v_category_performance": lambda: reports.category_performance(star),
            "v_order_pipeline": lambda: reports.order_status_value(star, buckets),
            "v_payment_fraud": lambda: reports.payment_fraud(star),
            "v_discount_impact": lambda: reports.discount_impact(star.fact),
        }
    )


# Dashboard measures and panels


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.kpi_cards(_current(spark, data_dir))


def shipping_mode_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.shipping_mode_panel(_current(spark, data_dir))


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.monthly_panel(_current(spark, data_dir))


def segment_risk_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.segment_risk_panel(_current(spark, data_dir))


def discount_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.discount_panel(_current(spark, data_dir))


def geography_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.geography_panel(_current(spark, data_dir))


def category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.category_matrix(_current(spark, data_dir))


def measure_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.measure_slices(_current(spark, data_dir))


def measure_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard measures at every level of dates and products, totals included."""
    return drilldown.measure_drilldown(_current(spark, data_dir), read_table(spark, data_dir, "status_buckets"))


def late_by_date_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.late_by_date_role(_current(spark, data_dir))


#: The page for gear bought by companies and consumers in Europe and Latin America, same-day orders left out.
GEAR_PAGE = {
    "years": [2016, 2017],
    "markets": ["Europe", "LATAM"],
    "segments": ["Consumer", "Corporate"],
    "shipping_modes": ["First Class", "Second Class", "Standard Class"],
    "category_part": "Gear",
}


def sliced_dashboard_page(spark: SparkSession, data_dir: str, slicers: dict | None = None) -> DataFrame:
    """Every visual of the dashboard page for one choice of slicers, by default ``GEAR_PAGE``.

    ``slicers`` holds arguments of ``dashboard.dashboard_page``; ``{}`` filters
    nothing. ``category_part`` picks all categories with that text in their name.
    """
    chosen = dict(GEAR_PAGE if slicers is None else slicers)
    part = chosen.pop("category_part", None)
    if part is not None:
        chosen["categories"] = F.contains(F.col("category_name"), F.lit(part))
    return dashboard.dashboard_page(_current(spark, data_dir), **chosen)


# Diagnostics


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.null_profile(read_export(spark, data_dir))


def grain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.grain_profile(read_export(spark, data_dir))


def capture_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.capture_window(_current(spark, data_dir))


def uniformity_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.uniformity_spread(_current(spark, data_dir))


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.delay_distribution(_current(spark, data_dir).fact)


def promise_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.promise_reset(_current(spark, data_dir).fact, read_table(spark, data_dir, "shipping_promises"))


def settlement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.settlement_summary(_current(spark, data_dir), read_table(spark, data_dir, "status_buckets"))


def status_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.status_by_payment(_current(spark, data_dir))


def settlement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled, stuck and lost order value per order month."""
    return diagnostics.settlement_trend(_current(spark, data_dir), read_table(spark, data_dir, "status_buckets"))


def promise_reset_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over-promise share per shipping mode and market before and after re-quoting."""
    return diagnostics.promise_reset_by_market(_current(spark, data_dir), read_table(spark, data_dir, "shipping_promises"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes between re-sent versions of orders, with the days between versions."""
    return diagnostics.status_transitions(read_export(spark, data_dir))


def unsettled_value_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.unsettled_value_by_market(_current(spark, data_dir), read_table(spark, data_dir, "status_buckets"))


# Reports as they stood at past month ends


def monthly_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's reported lines, sales and late rate moved in the year after it closed."""
    return restatements.monthly_report_restatement(read_export(spark, data_dir))


def open_value_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value stuck in the pipeline at every month's end, by status and age of the order."""
    return restatements.open_value_aging(read_export(spark, data_dir), read_table(spark, data_dir, "status_buckets"))


def order_history_dimension(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """The order dimension with the time in which each of its states held, kept batch by batch under ``state_root``.

    Without ``state_root`` a fresh folder below the checkpoint folder is used;
    pass the same folder again to add only the batches that are new.
    """
    return order_history.add_batches(read_export(spark, data_dir), state_root or state_dir(spark, "order_history"))


# Causes


def outcome_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each order attribute, alone and in pairs, explains late, loss-making, suspicious and unsettled lines."""
    return root_causes.outcome_drivers(_current(spark, data_dir), read_table(spark, data_dir, "status_buckets"))


def monthly_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a month's mix of orders departs from all earlier months, which tells broken capture from real decline."""
    return root_causes.monthly_mix_drift(_current(spark, data_dir))


# Order views, rankings and cohorts


def wide_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_views.wide_order_lines(_current(spark, data_dir))


def order_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_views.order_level_rollup(_current(spark, data_dir).fact)


def top_customers_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_views.top_customers_revenue_at_risk(_current(spark, data_dir))


def product_loss_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_views.product_loss_ranking(_current(spark, data_dir))


def monthly_market_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_views.monthly_market_scorecard(_current(spark, data_dir))


def customer_first_order_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_views.customer_first_order_cohorts(_current(spark, data_dir))


# Arrival of the export


def exact_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.exact_repeat_report(read_export(spark, data_dir))


def batch_manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.batch_manifest_reconciliation(read_export(spark, data_dir), read_table(spark, data_dir, "export_batches"))


def export_batch_upsert(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Merge every delivered batch into the current line table kept under ``state_root``.

    Without ``state_root`` a fresh folder below the checkpoint folder is used;
    pass the same folder again to resume or rerun without applying a batch twice.
    """
    return arrivals.upsert_batches(read_export(spark, data_dir), state_root or state_dir(spark, "export_batch_upsert"))


# Late-delivery model


def _models(spark: SparkSession, data_dir: str) -> ml.LateModels:
    return ml.LateModels.from_star(_current(spark, data_dir))


def late_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.feature_table(_current(spark, data_dir))


def late_base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.base_rate(ml.feature_table(_current(spark, data_dir)))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    features = ml.feature_table(_current(spark, data_dir))
    return ml.stratified_split(features).select("order_item_id", "is_late", "split")


def order_grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    star = _current(spark, data_dir)
    return ml.order_grouped_split(ml.feature_table(star), star.fact)


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.encoded_features(_models(spark, data_dir))


def late_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    models = _models(spark, data_dir)
    return ml.logistic_weights(models, models.fit_logistic())


def late_top_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.top_weights(late_logistic_weights(spark, data_dir))


def late_weight_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spread of each logistic weight over fits on five splits, to tell which drivers are stable."""
    return ml.weight_stability(ml.feature_table(_current(spark, data_dir)))


def late_order_alerts(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Orders likely to arrive late, by a model that knows only what had landed when the order's month began."""
    return alerts.late_order_alerts(read_export(spark, data_dir), threshold)


def late_model_train_evaluate(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the logistic model on the training rows and report held-out accuracy against the base rate.

    The fitted weights are kept in ``model_dir`` (by default below the
    checkpoint folder), from where ``late_scoring`` can use them.
    """
    models = _models(spark, data_dir)
    fitted = models.fit_logistic()
    ml.keep_weights(ml.logistic_weights(models, fitted), model_dir or state_dir(spark, "late_model"))
    scored = models.score(fitted, models.test)
    counts = models.rows.agg(
        F.count_if(F.col("split") == "train").alias("train_lines"),
        F.count_if(F.col("split") == "test").alias("test_lines"),
    )
    test = scored.agg(
        ratio(F.sum("is_late"), F.count(F.lit(1))).alias("base_rate"),
        ratio(F.count_if(F.col("predicted") == F.col("is_late")), F.count(F.lit(1))).alias("accuracy"),
    )
    return counts.join(test, how="left")


def late_model_grouped_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the logistic model when whole orders are held out.

    Lines of one order share shipping mode, market and dates, so a line split
    lets the model see an order's siblings; holding out whole orders measures
    accuracy on orders the model has never seen.
    """
    star = _current(spark, data_dir)
    features = ml.feature_table(star)
    split = ml.order_grouped_split(features, star.fact).select("order_item_id", "split").distinct()
    models = ml.LateModels(features.join(split, "order_item_id"))
    scored = models.score(models.fit_logistic(), models.test)
    counts = models.rows.agg(
        F.count_if(F.col("split") == "train").alias("train_lines"),
        F.count_if(F.col("split") == "test").alias("test_lines"),
    )
    test = scored.agg(
        ratio(F.sum("is_late"), F.count(F.lit(1))).alias("base_rate"),
        ratio(F.count_if(F.col("predicted") == F.col("is_late")), F.count(F.lit(1))).alias("accuracy"),
    )
    return counts.join(test, how="left")


def late_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    models = _models(spark, data_dir)
    return ml.accuracy_row(models.score(models.fit_tree(), models.test))


def late_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    models = _models(spark, data_dir)
    return ml.accuracy_row(models.score(models.fit_forest(), models.test))


def late_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every line's probability of lateness, by the model kept in ``model_dir`` or else by one fitted now."""
    if model_dir:
        scored = ml.score_with(ml.kept_weights(spark, model_dir), ml.feature_table(_current(spark, data_dir)))
    else:
        models = _models(spark, data_dir)
        scored = models.score(models.fit_logistic(), models.rows)
    return scored.select("order_item_id", "is_late", "probability", "predicted")


def late_scoring_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted lateness against the actual late rate per mode and market, on test rows."""
    models = _models(spark, data_dir)
    scored = models.score(models.fit_logistic(), models.test)
    return scored.groupBy("shipping_mode", "market").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("is_late").cast("double").alias("actual_rate"),
        F.avg("probability").cast("double").alias("mean_probability"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.confusion_matrix(ml.stand_in_scores(ml.feature_table(_current(spark, data_dir))))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.classification_report(ml.stand_in_scores(ml.feature_table(_current(spark, data_dir))))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.threshold_sweep(ml.stand_in_scores(ml.feature_table(_current(spark, data_dir))))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression, decision tree and random forest on the same held-out rows."""
    models = _models(spark, data_dir)
    fitted = [
        ("logistic_regression", models.fit_logistic()),
        ("decision_tree", models.fit_tree()),
        ("random_forest", models.fit_forest()),
    ]
    return ml.compare_models(models, fitted)


# Streaming over the arriving export


def _export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export as a stream, whether it is one file or a folder of part files."""
    folder = f"{data_dir.rstrip('/')}/order_export.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return incremental.export_stream(spark, folder, glob="*.parquet")
    return incremental.export_stream(spark, data_dir, glob="order_export.parquet")


def export_stream_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export into the current version of every line."""
    return incremental.run_lines(spark, _export_stream(spark, data_dir), state_dir(spark, "export_stream_to_lines"))


def streaming_monthly_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate per order month, maintained as rows arrive; re-sent lines replace their old version."""
    return incremental.run_monthly_late_rate(
        spark, _export_stream(spark, data_dir), state_dir(spark, "streaming_monthly_late_rate")
    )


def streaming_fraud_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspected-fraud orders per payment type and order day, by each order's latest status."""
    return incremental.run_fraud_watch(spark, _export_stream(spark, data_dir), state_dir(spark, "streaming_fraud_watch"))


def late_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows arriving per ingest day, and how many describe orders placed over 30 days earlier."""
    return incremental.run_arrival_monitor(spark, _export_stream(spark, data_dir), state_dir(spark, "late_arrival_monitor"))


# Approximate reporting


def approx_customers_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.customers_by_market(current_rows(read_export(spark, data_dir)))


def sales_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sales_quantiles_by_category(_current(spark, data_dir))


def approx_delay_quantiles_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.delay_quantiles_by_mode(current_rows(read_export(spark, data_dir)))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.top_products(current_rows(read_export(spark, data_dir)))
