"""Late-delivery prediction with Spark ML: features, exact splits, models and metrics.

Features use only what is known when an order is placed: shipping mode,
market, customer segment and category (one-hot, every level kept, unseen
levels all zero) and promised days, quantity, discount rate and price
(unscaled). Outcome columns never enter the feature table.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordergrid.functions.exact import ratio
from ordergrid.functions.labels import is_late
from ordergrid.operators.star import Star
from ordergrid.session import ensure_checkpoint_dir
from ordergrid.sources.versioned import VersionedTables

# Functions of this module run inside Python workers; send them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CATEGORICAL = ["shipping_mode", "market", "customer_segment", "category_name"]
NUMERIC = ["days_shipping_scheduled", "order_item_quantity", "order_item_discount_rate", "order_item_product_price"]
OUTCOME_COLUMNS = ["delivery_status", "days_shipping_real", "late_delivery_risk"]
SEED = 42
TEST_FRACTION = (1, 5)  # one in five rows is held out
THRESHOLDS = [0.30, 0.35, 0.40, 0.45, 0.50, 0.55, 0.60]

#: Lines alike in features and label are packed together so that forests train on about this many packs.
FOREST_PACKS = 500_000

_BUCKET_BITS = 16


def feature_table(star: Star) -> DataFrame:
    """Order-time features and the late label per fact line.

    Left joins keep unmatched lines with NULL attributes; a category id with
    two names yields one row per name.
    """
    lines = (
        star.fact.join(star.dim_order.select("order_id", "market"), "order_id", "left")
        .join(star.dim_customer.select("customer_id", "customer_segment"), "customer_id", "left")
        .join(star.dim_category, "category_id", "left")
    )
    out = lines.select(
        "order_item_id",
        is_late(F.col("delivery_status")).cast("int").alias("is_late"),
        *CATEGORICAL,
        *NUMERIC,
    )
    leaked = set(out.columns) & set(OUTCOME_COLUMNS)
    if leaked:
        raise ValueError(f"outcome columns in features: {sorted(leaked)}")
    return out


def base_rate(features: DataFrame) -> DataFrame:
    return features.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("is_late"), F.lit(0)).cast("bigint").alias("late_lines"),
    ).withColumn("base_rate", ratio(F.col("late_lines"), F.col("lines")))


def _hash(seed: int, keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def exact_split(
    units: DataFrame,
    keys: Sequence[str],
    strata: Sequence[str] = (),
    fraction: tuple[int, int] = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Mark exactly round(fraction * n), half up, units of each stratum 'test', the rest 'train'.

    Units are ordered by a seeded hash of ``keys`` (ties by the keys), so the
    split depends only on the seed and the data, never on partitioning. The
    hash's top bits put every unit in one of 65,536 buckets; a small table of
    bucket counts places whole buckets on either side, and only the one
    bucket per stratum that straddles the cut is ranked row by row.
    """
    num, den = fraction
    h = _hash(seed, keys)
    marked = units.withColumn("__h", h).withColumn("__b", F.shiftrightunsigned(F.col("__h"), 64 - _BUCKET_BITS))
    strata = list(strata)
    counts = marked.groupBy(*strata, "__b").agg(F.count(F.lit(1)).alias("__n"))
    w_all = Window.partitionBy(*strata) if strata else Window.partitionBy()
    running = Window.partitionBy(*strata).orderBy("__b") if strata else Window.orderBy("__b")
    # At most 65,536 rows per stratum reach these windows.
    cuts = (
        counts.withColumn("__total", F.sum("__n").over(w_all))
        .withColumn("__before", F.sum("__n").over(running) - F.col("__n"))
        .withColumn("__k", F.floor((F.col("__total") * (2 * num) + den) / (2 * den)).cast("bigint"))
    )
    joined = marked.join(F.broadcast(cuts.select(*strata, "__b", "__before", "__n", "__k")), [*strata, "__b"])
    boundary = (F.col("__before") < F.col("__k")) & (F.col("__before") + F.col("__n") > F.col("__k"))
    inside = joined.where(boundary)
    ranked = inside.withColumn(
        "__r", F.row_number().over(Window.partitionBy(*strata, "__b").orderBy("__h", *keys))
    ).withColumn("__test", F.col("__before") + F.col("__r") <= F.col("__k"))
    whole = joined.where(~boundary).withColumn("__test", F.col("__before") + F.col("__n") <= F.col("__k"))
    cols = units.columns
    both = whole.select(*cols, "__test").unionByName(ranked.select(*cols, "__test"))
    return both.select(*cols, F.when(F.col("__test"), "test").otherwise("train").alias("split"))


def stratified_split(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Split feature rows 80/20 within each late class; lines, not orders, are split."""
    return exact_split(features, ["order_item_id", "category_name"], ["is_late"], TEST_FRACTION, seed)


def order_grouped_split(features: DataFrame, fact: DataFrame, seed: int = SEED) -> DataFrame:
    """Hold out whole orders: round(0.2 * orders) orders are 'test', with all their lines."""
    rows = features.select("order_item_id").join(fact.select("order_item_id", "order_id"), "order_item_id")
    orders = exact_split(rows.select("order_id").distinct(), ["order_id"], (), TEST_FRACTION, seed)
    return rows.join(orders, "order_id").select("order_item_id", "order_id", "split")


def encoder(categorical: Sequence[str] = CATEGORICAL, numeric: Sequence[str] = NUMERIC) -> Pipeline:
    """One-hot categoricals with levels sorted by code point, every level kept, unseen and
    NULL values all zero; numerics unscaled with NULL as 0.0.

    The indexer sends unseen and NULL values to one extra last index; the
    one-hot step drops exactly that last slot, so those rows encode as zeros.
    """
    indexed = [f"{c}__idx" for c in categorical]
    onehot = [f"{c}__vec" for c in categorical]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=indexed, outputCols=onehot, dropLast=True, handleInvalid="error"),
            VectorAssembler(inputCols=onehot + [f"{c}__num" for c in numeric], outputCol="features"),
        ]
    )


def with_numeric_inputs(df: DataFrame, numeric: Sequence[str] = NUMERIC) -> DataFrame:
    return df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"{c}__num") for c in numeric])


class LateModels:
    """Feature rows with their split and the encoder fitted on the training rows,
    shared by every model and metric."""

    def __init__(self, split_rows: DataFrame):
        # Every fit and metric passes over these rows; a reliable checkpoint in the
        # shared checkpoint folder computes them once and survives lost executors.
        ensure_checkpoint_dir(split_rows.sparkSession)
        self.rows = with_numeric_inputs(split_rows).checkpoint(eager=True)
        self.train = self.rows.where(F.col("split") == "train")
        self.test = self.rows.where(F.col("split") == "test")
        self.encoding: PipelineModel = encoder().fit(self.train)
        self._groups: DataFrame | None = None

    @classmethod
    def from_star(cls, star: Star, seed: int = SEED) -> "LateModels":
        return cls(stratified_split(feature_table(star), seed))

    def encode(self, df: DataFrame) -> DataFrame:
        return self.encoding.transform(df)

    def feature_names(self) -> list[str]:
        indexer = self.encoding.stages[0]
        names = []
        for column, labels in zip(CATEGORICAL, indexer.labelsArray):
            names += [f"{column}={label}" for label in labels]
        return names + list(NUMERIC)

    def fit_logistic(self) -> "LogisticFit":
        """L2-penalised logistic regression: sum of log-losses plus half the squared weights, intercept free."""
        levels = [list(labels) for labels in self.encoding.stages[0].labelsArray]
        return LogisticFit(fit_weights(self.train_groups(), ["train"], levels)[0])

    def train_groups(self) -> DataFrame:
        """Distinct feature rows of the training lines with their counts, found once for all models."""
        if self._groups is None:
            self._groups = grouped_features(self.train, {"train": F.lit(True)})
        return self._groups

    def train_packs(self, largest: int | None = None) -> DataFrame:
        """Encoded training lines; those alike in features and label share rows of up to ``largest`` lines (default: one row), which ``weight`` counts."""
        labels = F.array(
            F.struct(F.lit(1).alias("is_late"), F.col("late_train").alias("lines")),
            F.struct(F.lit(0).alias("is_late"), (F.col("lines_train") - F.col("late_train")).alias("lines")),
        )
        alike = self.train_groups().select(*CATEGORICAL, *NUMERIC, F.inline(labels)).where("lines > 0")
        packs = F.ceil(F.col("lines") / largest) if largest else F.lit(1).cast("bigint")
        rows = alike.withColumn("packs", packs).withColumn("pack", F.explode(F.sequence(F.lit(1).cast("bigint"), "packs")))
        # few bytes but much work in each, so every core gets its share
        spread = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, "is_late", *CATEGORICAL, *NUMERIC, "pack")
        return self.encode(with_numeric_inputs(spread)).select("is_late", "features", (F.col("lines") / F.col("packs")).alias("weight"))

    def fit_tree(self, max_depth: int = 6, seed: int = SEED):
        return DecisionTreeClassifier(featuresCol="features", labelCol="is_late", weightCol="weight", maxDepth=max_depth, seed=seed).fit(self.train_packs())

    def fit_forest(self, trees: int = 100, max_depth: int = 12, seed: int = SEED, most_packs: int = FOREST_PACKS):
        """A random forest whose trees each draw a bootstrap sample: of the lines, or of packs of equal lines if there are more than ``most_packs``.

        Every line is in one pack. There are at most ``most_packs`` of them plus
        one for each distinct row, so training takes no longer once lines repeat.
        """
        lines = self.train_groups().agg(F.sum("lines_train")).first()[0] or 0
        return RandomForestClassifier(
            featuresCol="features",
            labelCol="is_late",
            weightCol="weight",
            numTrees=trees,
            featureSubsetStrategy="sqrt",
            maxDepth=max_depth,
            seed=seed,
        ).fit(self.train_packs(max(1, -(-lines // most_packs))))

    def score(self, model, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Probability of lateness and a flag at ``probability >= threshold``."""
        encoded = self.encode(df)
        if isinstance(model, LogisticFit):
            p = model.probability(F.col("features"))
            scored = encoded.withColumn("probability", p)
        else:
            scored = model.transform(encoded).withColumn("probability", vector_to_array(F.col("probability"))[1])
        return scored.withColumn("predicted", (F.col("probability") >= threshold).cast("int"))


class LogisticFit:
    """Fitted logistic weights: one per encoded slot, then the intercept."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    @property
    def coefficients(self) -> np.ndarray:
        return self.weights[:-1]

    @property
    def intercept(self) -> float:
        return float(self.weights[-1])

    def probability(self, features: Column) -> Column:
        """1 / (1 + exp(-(intercept + weights . features))), computed in the JVM."""
        w = F.array(*[F.lit(float(v)) for v in self.coefficients])
        products = F.zip_with(vector_to_array(features), w, lambda x, c: x * c)
        margin = F.aggregate(products, F.lit(self.intercept), lambda acc, v: acc + v)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def grouped_features(features: DataFrame, fits: dict[str, Column]) -> DataFrame:
    """Distinct feature rows, with how many lines and late lines each fit has of them.

    ``fits`` names each fit and says which lines it is trained on. Features
    take few values, so this table stops growing long before the lines do,
    and every pass of every fit reads it instead of them.
    """
    ensure_checkpoint_dir(features.sparkSession)
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC]
    rows = features.select(*CATEGORICAL, *numbers, F.col("is_late") == 1, *[own.alias(f"in_{name}") for name, own in fits.items()])
    rows = rows.toDF(*CATEGORICAL, *NUMERIC, "late", *[f"in_{name}" for name in fits])
    counts = [c for name in fits for c in (F.count_if(f"in_{name}").alias(f"lines_{name}"), F.count_if(F.col(f"in_{name}") & F.col("late")).alias(f"late_{name}"))]
    return rows.groupBy(*CATEGORICAL, *NUMERIC).agg(*counts).checkpoint()


def found_levels(groups: DataFrame) -> list[list[str]]:
    """Every level of each categorical feature, sorted."""
    found = groups.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in CATEGORICAL]).first()
    return [found[c] for c in CATEGORICAL]


def weight_names(levels: Sequence[Sequence[str]]) -> list[str]:
    """Names of the weights that ``fit_weights`` returns, in their order."""
    return [f"{c}={level}" for c, known in zip(CATEGORICAL, levels, strict=True) for level in known] + [*NUMERIC, "intercept"]


def _design(groups: pd.DataFrame, levels: Sequence[Sequence[str]]) -> np.ndarray:
    """One row per group: a slot per level (all zero if NULL or unknown), the numbers, and 1 for the intercept."""
    parts = []
    for column, known in zip(CATEGORICAL, levels, strict=True):
        codes = pd.Categorical(groups[column], categories=list(known)).codes
        parts.append((codes[:, None] == np.arange(len(known))).astype(float))
    return np.column_stack([*parts, groups[NUMERIC].to_numpy(dtype=float), np.ones(len(groups))])


def _loss_terms(weights: np.ndarray, names: Sequence[str], levels: Sequence[Sequence[str]]):
    """Per partition and fit: summed log-loss, its gradient and its Hessian at that fit's weights."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, k = weights.shape
        sums = np.zeros((n, 1 + k + k * k))
        for groups in batches:
            x = _design(groups, levels)
            for fit, name in enumerate(names):
                lines, late = groups[f"lines_{name}"].to_numpy(dtype=float), groups[f"late_{name}"].to_numpy(dtype=float)
                margin = x @ weights[fit]
                p = np.exp(-np.logaddexp(0, -margin))
                sums[fit, 0] += lines @ np.logaddexp(0, margin) - late @ margin
                sums[fit, 1 : k + 1] += x.T @ (lines * p - late)
                sums[fit, k + 1 :] += ((x * (lines * p * (1 - p))[:, None]).T @ x).ravel()
        yield pd.DataFrame({"terms": [sums.ravel().tolist()]})

    return run


def fit_weights(groups: DataFrame, names: Sequence[str], levels: Sequence[Sequence[str]], tol: float = 1e-10, max_steps: int = 100) -> np.ndarray:
    """Weights (then the intercept) of an L2-penalised logistic regression for each of ``names``, fitted side by side.

    All fits take their Newton steps together, so a step is one pass over the
    groups however many fits there are. Only sums reach the driver, k + k*k
    numbers for k weights. A step that makes the loss worse is halved. Fits
    that still move by ``tol`` after ``max_steps`` raise ``RuntimeError``.
    """
    k = sum(map(len, levels)) + len(NUMERIC) + 1
    penalty = np.append(np.ones(k - 1), 0.0)
    weights, step, best = np.zeros((len(names), k)), np.zeros((len(names), k)), np.full(len(names), np.inf)
    for _ in range(max_steps):
        partial = groups.mapInPandas(_loss_terms(weights - step, names, levels), "terms array<double>")
        summed = partial.select(F.posexplode("terms").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v")).collect()
        terms = np.zeros(len(names) * (1 + k + k * k))
        for r in summed:
            terms[r.i] = r.v
        terms = terms.reshape(len(names), -1)
        for fit in range(len(names)):
            moved = weights[fit] - step[fit]
            loss = terms[fit, 0] + penalty @ moved**2 / 2
            # near the optimum, losses differ by rounding alone
            if loss <= best[fit] + 1e-9 * abs(best[fit]):
                weights[fit], best[fit] = moved, loss
                hessian = terms[fit, k + 1 :].reshape(k, k) + np.diag(penalty)
                step[fit] = np.linalg.lstsq(hessian, terms[fit, 1 : k + 1] + penalty * moved, rcond=None)[0]
            else:
                step[fit] /= 2
        if np.abs(step).max() < tol:
            return weights - step
    raise RuntimeError(f"the logistic fit still moves by {np.abs(step).max():.1e} after {max_steps} steps")


def _test_sets(features: DataFrame, seeds: Sequence[int]) -> dict[int, Column]:
    """For each seed, whether ``stratified_split`` holds a line out, as a condition on the line alone.

    The split orders the lines of a class by a seeded hash and cuts once. Two
    passes over the lines find the cuts of all seeds: one counts hash buckets,
    one ranks the lines of the buckets that hold a cut.
    """
    keys = ["order_item_id", "category_name"]
    hashed = [F.struct(F.lit(s).alias("seed"), F.shiftrightunsigned(_hash(s, keys), 64 - _BUCKET_BITS).alias("bucket"), _hash(s, keys).alias("hash")) for s in seeds]
    lines = features.select("is_late", *keys, F.inline(F.array(*hashed)))
    counts, group = lines.groupBy("seed", "is_late", "bucket").agg(F.count("*").alias("n")), Window.partitionBy("seed", "is_late")
    (num, den), before = TEST_FRACTION, F.sum("n").over(group.orderBy("bucket")) - F.col("n")
    held_out = F.floor((F.sum("n").over(group) * (2 * num) + den) / (2 * den))
    cuts = counts.withColumns({"rank": held_out - before}).where((F.col("rank") > 0) & (F.col("rank") <= F.col("n"))).drop("n")
    # one bucket for each seed and class
    inside = lines.join(F.broadcast(cuts), ["seed", "is_late", "bucket"])
    place = F.row_number().over(group.orderBy("hash", *keys))
    last = inside.withColumn("place", place).where("place = rank").collect()
    kinds = [features.schema[k].dataType for k in keys]
    conditions = {}
    for seed, row in zip(seeds, hashed, strict=True):
        own = F.struct(row["bucket"], row["hash"], *keys)
        cut = {r.is_late: F.struct(F.lit(r.bucket).cast("bigint"), F.lit(r.hash).cast("bigint"), *[F.lit(r[k]).cast(t) for k, t in zip(keys, kinds, strict=True)]) for r in last if r.seed == seed}
        conditions[seed] = reduce(lambda c, late: c | ((F.col("is_late") == late) & (own <= cut[late])), cut, F.lit(False))
    return conditions


def weight_stability(features: DataFrame, seeds: Sequence[int] = (42, 43, 44, 45, 46)) -> DataFrame:
    """Spread of every logistic weight over fits on the training lines of several splits.

    One row per level found in any line, per number and for the intercept. A
    level that a fit has no training line of has weight 0 there.
    """
    ensure_checkpoint_dir(features.sparkSession)
    features = features.checkpoint()
    groups = grouped_features(features, {str(seed): ~held_out for seed, held_out in _test_sets(features, seeds).items()})
    levels = found_levels(groups)
    weights = fit_weights(groups, [str(seed) for seed in seeds], levels)
    names = weight_names(levels)
    rows = [
        (name, float(w.mean()), float(w.min()), float(w.max()), float(w.max() - w.min()), bool((w > 0).all() or (w < 0).all()))
        for name, w in zip(names, weights.T, strict=True)
    ]
    return features.sparkSession.createDataFrame(rows, "feature string, mean_weight double, min_weight double, max_weight double, spread double, same_sign boolean")


def encoded_features(models: LateModels) -> DataFrame:
    return models.encode(models.rows).select(
        "order_item_id", "is_late", vector_to_array(F.col("features")).alias("features")
    )


def logistic_weights(models: LateModels, model) -> DataFrame:
    spark = models.rows.sparkSession
    rows = list(zip(models.feature_names(), [float(w) for w in model.coefficients]))
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, weight double")


def keep_weights(weights: DataFrame, folder: str) -> None:
    """Store a fitted model's weights by feature name; they replace earlier ones for ``kept_weights``."""
    VersionedTables(weights.sparkSession, folder).stage({"weights": weights}).publish()


def kept_weights(spark: SparkSession, folder: str) -> dict[str, float]:
    weights = VersionedTables(spark, folder).read("weights")
    if weights is None:
        raise FileNotFoundError(f"no fitted model in {folder}")
    return {r.feature: r.weight for r in weights.collect()}


def score_with(weights: dict[str, float], features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``features`` with the probability of lateness that named weights give, and a flag; levels without weight add nothing."""
    margin = F.lit(weights["intercept"])
    for column in CATEGORICAL:
        own = [F.lit(v) for name, w in weights.items() if name.startswith(f"{column}=") for v in (name.removeprefix(f"{column}="), w)]
        if own:
            margin = margin + F.coalesce(F.try_element_at(F.create_map(*own), F.col(column)), F.lit(0.0))
    for column in NUMERIC:
        margin = margin + F.coalesce(F.col(column).cast("double"), F.lit(0.0)) * weights[column]
    scored = features.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))
    return scored.withColumn("predicted", (F.col("probability") >= threshold).cast("int"))


def top_weights(weights: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` features pushing most toward late and the ``k`` pushing most toward on time."""
    w = weights.where(F.col("feature") != "intercept")
    up = w.withColumn("rank", F.row_number().over(Window.orderBy(F.col("weight").desc(), "feature")))
    down = w.withColumn("rank", F.row_number().over(Window.orderBy(F.col("weight").asc(), "feature")))
    n = w.count()
    if n >= 2 * k:
        late = up.where(F.col("rank") <= k).withColumn("direction", F.lit("late"))
        on_time = down.where(F.col("rank") <= k).withColumn("direction", F.lit("on_time"))
    else:
        late = (
            w.where(F.col("weight") > 0)
            .withColumn("rank", F.row_number().over(Window.orderBy(F.col("weight").desc(), "feature")))
            .withColumn("direction", F.lit("late"))
        )
        on_time = (
            w.where(F.col("weight") <= 0)
            .withColumn("rank", F.row_number().over(Window.orderBy(F.col("weight").asc(), "feature")))
            .withColumn("direction", F.lit("on_time"))
        )
    return late.unionByName(on_time).select(
        "direction", F.col("rank").cast("int").alias("rank"), "feature", "weight"
    )


def accuracy_row(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("test_lines"),
        F.count_if(F.col("predicted") == F.col("is_late")).alias("correct"),
    ).withColumn("accuracy", ratio(F.col("correct"), F.col("test_lines")))


def stand_in_scores(features: DataFrame) -> DataFrame:
    """A fixed score to check the metrics: each mode's share of late rows (NULL mode a group)."""
    rates = features.groupBy("shipping_mode").agg(F.avg("is_late").cast("double").alias("score"))
    rates = rates.withColumnRenamed("shipping_mode", "__mode")
    joined = features.join(rates, features.shipping_mode.eqNullSafe(F.col("__mode")), "left")
    return joined.drop("__mode")


def _cells(scored: DataFrame, score: str, threshold: float) -> DataFrame:
    pred = F.col(score) >= threshold
    late = F.col("is_late") == 1
    return scored.agg(
        F.count_if(~late & ~pred).alias("tn"),
        F.count_if(~late & pred).alias("fp"),
        F.count_if(late & ~pred).alias("fn"),
        F.count_if(late & pred).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, score: str = "score", threshold: float = 0.5) -> DataFrame:
    """Four (actual, predicted) counts, empty cells 0, and a fifth row with the accuracy."""
    c = _cells(scored, score, threshold)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    entries = [
        F.struct(F.lit(a).cast("int").alias("actual"), F.lit(p).cast("int").alias("predicted"), F.col(n).cast("double").alias("count_or_rate"))
        for a, p, n in cells
    ]
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    entries.append(
        F.struct(
            F.lit(None).cast("int").alias("actual"),
            F.lit(None).cast("int").alias("predicted"),
            ratio(F.col("tn") + F.col("tp"), total).alias("count_or_rate"),
        )
    )
    return c.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _safe(num: Column, den: Column) -> Column:
    return F.coalesce(ratio(num, den), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.coalesce(ratio(2 * p * r, p + r), F.lit(0.0))


def classification_report(scored: DataFrame, score: str = "score", threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and support per class with macro and weighted averages; 0 when undefined."""
    c = _cells(scored, score, threshold)
    tn, fp, fn, tp = (F.col(x) for x in ["tn", "fp", "fn", "tp"])
    m = c.select(
        _safe(tn, tn + fn).alias("p0"),
        _safe(tn, tn + fp).alias("r0"),
        (tn + fp).alias("s0"),
        _safe(tp, tp + fp).alias("p1"),
        _safe(tp, tp + fn).alias("r1"),
        (tp + fn).alias("s1"),
    )
    m = m.withColumn("f0", _f1(F.col("p0"), F.col("r0"))).withColumn("f1", _f1(F.col("p1"), F.col("r1")))
    total = F.col("s0") + F.col("s1")

    def weighted(a: str, b: str) -> Column:
        return _safe(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), total)

    rows = [
        F.struct(F.lit("on time").alias("label"), F.col("p0").alias("precision"), F.col("r0").alias("recall"), F.col("f0").alias("f1"), F.col("s0").alias("support")),
        F.struct(F.lit("late").alias("label"), F.col("p1").alias("precision"), F.col("r1").alias("recall"), F.col("f1").alias("f1"), F.col("s1").alias("support")),
        F.struct(
            F.lit("macro avg").alias("label"),
            ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
            ((F.col("r0") + F.col("r1")) / 2).alias("recall"),
            ((F.col("f0") + F.col("f1")) / 2).alias("f1"),
            total.alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("label"),
            weighted("p0", "p1").alias("precision"),
            weighted("r0", "r1").alias("recall"),
            weighted("f0", "f1").alias("f1"),
            total.alias("support"),
        ),
    ]
    out = m.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("support", F.col("support").cast("bigint"))


def threshold_sweep(scored: DataFrame, score: str = "score", thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Precision and recall of the late class at each threshold (score >= t flags), in one scan."""
    aggs = []
    for i, t in enumerate(thresholds):
        flagged = F.col(score) >= F.lit(t)
        aggs += [F.count_if(flagged).alias(f"f{i}"), F.count_if(flagged & (F.col("is_late") == 1)).alias(f"h{i}")]
    c = scored.agg(F.count_if(F.col("is_late") == 1).alias("late"), *aggs)
    rows = [
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.col(f"f{i}").alias("flagged"),
            _safe(F.col(f"h{i}"), F.col(f"f{i}")).alias("precision"),
            _safe(F.col(f"h{i}"), F.col("late")).alias("recall"),
        )
        for i, t in enumerate(thresholds)
    ]
    return c.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def late_class_metrics(scored: DataFrame, model_name: str) -> DataFrame:
    c = _cells(scored, "probability", 0.5)
    tn, fp, fn, tp = (F.col(x) for x in ["tn", "fp", "fn", "tp"])
    p, r = _safe(tp, tp + fp), _safe(tp, tp + fn)
    return c.select(
        F.lit(model_name).alias("model"),
        _safe(tn + tp, tn + fp + fn + tp).alias("accuracy"),
        p.alias("precision"),
        r.alias("recall"),
        _f1(p, r).alias("f1"),
    )


def compare_models(models: LateModels, fitted: Sequence[tuple[str, object]]) -> DataFrame:
    """Accuracy and late-class precision, recall and F1 of several fitted models on the same test rows."""
    parts = [late_class_metrics(models.score(model, models.test), name) for name, model in fitted]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
