"""Training a catch model for every site at once.

The models are boosted regression trees. All sites grow their trees together: each
row knows its site and the node it has reached, and one aggregation per level adds up
the residuals of every site, node, input and value range. The best split of each node
follows from those sums. They are sums of whole numbers, so the models don't depend
on how rows are spread.

Inputs of a day come from earlier days and the date alone, so a day's own catch, or
weather measured on that day, can't leak into its forecast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.features import feature_table
from panelcast.session import written

#: Inputs in model order: known for nearly every day, whatever a site leaves out of its reports.
INPUTS = ("aji_pp_ma3", "aji_pp_ma7", "aji_pp_ma14", "aji_pp_ma30", "aji_pp_dayofweek_avg",
          "dayofweek", "month_sin", "month_cos", "moon_phase_mean")
MODEL_TYPE = "boosted_trees"
#: Catch per visitor from which a trained model recommends to go.
THRESHOLD = 1.0

TREES = 8
DEPTH = 2
LEARNING_RATE = 0.3
#: Value ranges of an input, the fewest training days on a side of a split, and days without
#: a residual that are added to each leaf.
RANGES = 16
MIN_DAYS = 20
EXTRA_DAYS = 5
#: Residuals are added up in this fraction of one.
UNIT = 1_000_000


def model_days(history: DataFrame) -> DataFrame:
    """Every day with a known catch rate: its inputs, target and whether it is for testing.

    The newest fifth of a site's days, rounded down, is for testing. The target is the
    logarithm of one plus the catch rate.
    """
    days = (feature_table(history).where(F.col("aji_per_person").isNotNull())
            .select("site", "date", "aji_per_person", *[F.col(c).cast("double").alias(c) for c in INPUTS]))
    site = Window.partitionBy("site")
    newest = F.row_number().over(site.orderBy(F.desc("date")))
    return days.withColumns({"target": F.log1p("aji_per_person"),
                             "is_test": newest <= F.floor(F.count(F.lit(1)).over(site) / 5)})


def _whole(x: Column) -> Column:
    return F.round(x * UNIT).cast("long")


def _best_splits(rows: DataFrame) -> DataFrame:
    """Per site and node, the number and sum of its residuals and the split that explains most of them.

    ``split`` is null for a node that stays a leaf; else it has the input's position,
    the last value range on the left side, and the number and sum of that side.
    """
    cells = (rows.select("site", "node", "residual", F.posexplode("ranges").alias("input", "range"))
             .groupBy("site", "node", "input", "range")
             .agg(F.sum("residual").alias("sum"), F.count(F.lit(1)).alias("n")))
    whole = Window.partitionBy("site", "node", "input")
    upto = whole.orderBy("range")
    sides = cells.select("site", "node", "input", "range", F.sum("n").over(whole).alias("n"),
                         F.sum("sum").over(whole).alias("sum"), F.sum("n").over(upto).alias("left_n"),
                         F.sum("sum").over(upto).alias("left_sum"))
    square = lambda total, n: F.try_divide(total.cast("double") * total, n)
    right_n, right_sum = F.col("n") - F.col("left_n"), F.col("sum") - F.col("left_sum")
    gain = square(F.col("left_sum"), F.col("left_n")) + square(right_sum, right_n) - square(F.col("sum"), F.col("n"))
    allowed = (F.col("left_n") >= MIN_DAYS) & (right_n >= MIN_DAYS) & (gain > 0)
    # Of equal gains, the first input and range win.
    ranked = F.struct(gain.alias("gain"), (-F.col("input")).alias("i"), (-F.col("range")).alias("r"), "left_n", "left_sum")
    best = sides.groupBy("site", "node").agg(F.max("n").alias("n"), F.max("sum").alias("sum"),
                                             F.max(F.when(allowed, ranked)).alias("best"))
    split = F.struct((-F.col("best.i")).alias("input"), (-F.col("best.r")).alias("range"), "best.left_n", "best.left_sum")
    return best.select("site", "node", "n", "sum", F.when(F.col("best").isNotNull(), split).alias("split"))


def _leaves(last: DataFrame) -> DataFrame:
    """``site``, ``node`` and ``value`` of the leaves below the last level of splits."""
    leaf = lambda node, n, total: F.struct(
        node.cast("int").alias("node"), (LEARNING_RATE * total / UNIT / (n + EXTRA_DAYS)).alias("value"))
    node, n, total, split = F.col("node"), F.col("n"), F.col("sum"), F.col("split")
    below = F.when(split.isNull(), F.array(leaf(node, n, total))).otherwise(
        F.array(leaf(node * 2 + 1, split["left_n"], split["left_sum"]),
                leaf(node * 2 + 2, n - split["left_n"], total - split["left_sum"])))
    return last.select("site", F.inline(below))


def grow_trees(training: DataFrame) -> DataFrame:
    """The trees of every site with a training day: ``site`` and the columns of stored trees.

    Tree 0 is the mean target. Days without all inputs count for that mean only.
    """
    mean = training.groupBy("site").agg((F.sum(_whole(F.col("target"))) / F.count(F.lit(1)) / UNIT).alias("mean"))
    known = training.dropna(subset=list(INPUTS))
    cuts = [i / RANGES for i in range(1, RANGES)]
    edges = known.groupBy("site").agg(F.array(*[F.array_distinct(F.percentile(c, cuts)) for c in INPUTS]).alias("edges"))
    edges = written(edges, "value-ranges")
    below = lambda name, edges: F.size(F.filter(edges, lambda edge: edge < F.col(name)))
    ranges = F.array(*[below(c, F.col("edges")[i]) for i, c in enumerate(INPUTS)])
    rows = written(known.join(mean, "site").join(edges, "site").select(
        "site", "target", F.col("mean").alias("predicted"), ranges.alias("ranges")), "training-days")

    none = lambda kind: F.lit(None).cast(kind)
    leaf = lambda df, tree: df.select("site", F.lit(tree).alias("tree"), F.col("node").cast("int").alias("node"),
                                      none("string").alias("feature"), none("double").alias("split"),
                                      none("int").alias("left"), none("int").alias("right"), "value")
    found = [leaf(mean.select("site", F.lit(0).alias("node"), F.col("mean").alias("value")), 0)]
    names = F.array(*[F.lit(c) for c in INPUTS])
    for tree in range(1, TREES + 1):
        grown = rows.select("*", F.lit(0).alias("node"), _whole(F.col("target") - F.col("predicted")).alias("residual"))
        for level in range(DEPTH):
            splits = written(_best_splits(grown), "splits")  # one row for each site and node
            side = F.when(F.get("ranges", F.col("split.input")) <= F.col("split.range"), 1).otherwise(2)
            grown = (grown.join(splits.select("site", "node", "split"), ["site", "node"])
                     .withColumn("node", F.when(F.col("split").isNull(), F.col("node")).otherwise(F.col("node") * 2 + side))
                     .drop("split"))
            inner = splits.where(F.col("split").isNotNull()).join(edges, "site")
            found.append(inner.select(
                "site", F.lit(tree).alias("tree"), F.col("node").cast("int").alias("node"),
                F.get(names, F.col("split.input")).alias("feature"),
                F.get(F.get("edges", F.col("split.input")), F.col("split.range")).alias("split"),
                (F.col("node") * 2 + 1).cast("int").alias("left"), (F.col("node") * 2 + 2).cast("int").alias("right"),
                none("double").alias("value")))
        leaves = _leaves(splits)
        found.append(leaf(leaves, tree))
        rows = written(grown.join(leaves, ["site", "node"]).select(
            "site", "target", (F.col("predicted") + F.col("value")).alias("predicted"), "ranges"), "training-days")
    return reduce(DataFrame.unionByName, found)


def train_site_models(days: DataFrame, registered_at: str) -> tuple[DataFrame, DataFrame]:
    """Train on ``model_days`` and return the models in the form of stored configs and trees.

    Every site with a day for testing gets a model. Its id follows from the site and
    the time of registration.
    """
    tested = days.where("is_test").select("site").distinct()
    training = days.where(~F.col("is_test")).join(tested, "site", "left_semi")
    at = F.lit(registered_at).cast("timestamp")
    model_id = F.xxhash64("site", at)
    configs = training.groupBy("site").agg(F.max("date").cast("string").alias("trained_at")).select(
        model_id.alias("model_id"), "site", at.alias("registered_at"), F.lit(MODEL_TYPE).alias("model_type"), "trained_at",
        F.array(*[F.lit(c) for c in INPUTS]).alias("selected_features"), F.lit(THRESHOLD).alias("threshold"))
    return configs, grow_trees(training).select(model_id.alias("model_id"), "tree", "node", "feature", "split",
                                                "left", "right", "value")


def test_errors(tested: DataFrame, days: DataFrame) -> DataFrame:
    """Per site the squared error of its model on the predicted test days, beside that of its mean training target.

    ``tested`` has ``site``, ``date``, ``aji_per_person`` and ``predicted_catch``.
    """
    mean = days.where(~F.col("is_test")).groupBy("site").agg(F.avg("target").alias("mean"),
                                                             F.count(F.lit(1)).alias("training_days"))
    target = F.log1p("aji_per_person")
    predicted = F.col("predicted_catch").isNotNull()
    return (tested.join(mean, "site").groupBy("site", "training_days")
            .agg(F.count(F.lit(1)).alias("test_days"), F.count("predicted_catch").alias("predicted_days"),
                 F.sum((target - F.log1p("predicted_catch")) ** 2).alias("model_error"),
                 F.sum(F.when(predicted, (target - F.col("mean")) ** 2)).alias("mean_error")))
