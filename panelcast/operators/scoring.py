"""Per-site tree models: registry, validation and scoring.

A site's model is a boosted set of regression trees stored as data, one row
per node (``model_trees``), plus a config naming its ordered input features and
its go threshold (``model_configs``). Scoring joins each feature row to its
site's model and walks every tree with higher-order functions, so no model
library, no Python worker and no driver loop over sites is involved. Trees are
small model artifacts, so one model's node list is held per row of the model
table; the feature rows themselves stay distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numbers import round2_half_even
from panelcast.operators.features import (
    DERIVED_FEATURES, WEATHER_PREFIX, default_feature_columns, feature_table, weather_map)
from panelcast.schemas import HISTORY_COLUMNS

#: Model type recorded when a config names none.
DEFAULT_MODEL_TYPE = "lgbm_regressor"

#: Names a model may select: derived features and stored history columns
#: (besides site, date and the weather text); weather indicators are
#: recognised by their prefix.
KNOWN_FEATURES = sorted(set(DERIVED_FEATURES) | (set(HISTORY_COLUMNS) - {"site", "date", "weather"}))


def model_in_force(configs: DataFrame) -> DataFrame:
    """Each site's newest config: greatest ``registered_at``, then ``model_id``."""
    newest = F.max(F.struct("registered_at", "model_id", "model_type", "trained_at",
                            "selected_features", "threshold")).alias("_m")
    return (configs.groupBy("site").agg(newest)
            .select("site", "_m.model_id", "_m.model_type", "_m.trained_at",
                    "_m.selected_features", "_m.threshold"))


def model_registry(configs: DataFrame, trees: DataFrame) -> DataFrame:
    """The model in force per site with defaults for missing metadata and the
    number of distinct trees it has."""
    n_trees = trees.groupBy("model_id").agg(F.countDistinct("tree").alias("n_trees"))
    current = model_in_force(configs)
    return (current.join(n_trees, "model_id", "left")
            .select("site", "model_id",
                    F.coalesce("model_type", F.lit(DEFAULT_MODEL_TYPE)).alias("model_type"),
                    F.coalesce("trained_at", F.lit("")).alias("trained_at"),
                    "selected_features", "threshold",
                    F.coalesce("n_trees", F.lit(0).cast("bigint")).alias("n_trees")))


def _is_known(name: Column) -> Column:
    known = F.array(*[F.lit(n) for n in KNOWN_FEATURES])
    return F.array_contains(known, name) | name.startswith(WEATHER_PREFIX)


def _tree_nodes(trees: DataFrame) -> DataFrame:
    """One row per ``(model_id, tree)`` with its nodes as an ordered array."""
    node = F.struct("node", "feature", "split", "left", "right", "value")
    return (trees.dropDuplicates(["model_id", "tree", "node"])
            .groupBy("model_id", "tree").agg(F.array_sort(F.collect_list(node)).alias("nodes")))


def _inner(node: Column) -> Column:
    """Inner nodes name a feature; leaves do not."""
    return node["feature"].isNotNull()


def validate_model_configs(configs: DataFrame, trees: DataFrame) -> DataFrame:
    """Check every registered model: unknown selected names, splits on
    unselected features, and malformed or missing trees."""
    per_tree = _tree_nodes(trees).select(
        "model_id",
        F.transform("nodes", lambda n: n["node"]).alias("ids"),
        "nodes")
    checks = per_tree.select(
        "model_id",
        (~F.array_contains("ids", 0)
         | ~F.forall("nodes", lambda n: ~_inner(n)
                     | (n["left"].isNotNull() & n["right"].isNotNull()
                        & F.array_contains(F.col("ids"), n["left"])
                        & F.array_contains(F.col("ids"), n["right"])))
         | ~F.forall("nodes", lambda n: _inner(n) | n["value"].isNotNull())).alias("bad"),
        F.filter(F.transform("nodes", lambda n: n["feature"]), lambda f: f.isNotNull()).alias("split_features"))
    per_model = checks.groupBy("model_id").agg(
        F.max(F.col("bad").cast("int")).alias("any_bad"),
        F.array_distinct(F.flatten(F.collect_list("split_features"))).alias("split_features"))
    joined = configs.join(per_model, "model_id", "left")
    unknown = F.array_distinct(F.filter("selected_features", lambda f: ~_is_known(f)))
    unselected = F.coalesce(F.exists(F.col("split_features"),
                                     lambda f: ~F.array_contains(F.col("selected_features"), f)), F.lit(False))
    bad = F.col("any_bad").isNull() | (F.col("any_bad") == 1)
    return (joined.select("model_id", "site", unknown.alias("unknown_features"),
                          unselected.alias("unselected_splits"), bad.alias("bad_trees"))
            .withColumn("ok", (F.size("unknown_features") == 0) & ~F.col("unselected_splits") & ~F.col("bad_trees")))


def _tree_depth(nodes: Column) -> Column:
    """Steps from the root to the deepest leaf, followed level by level. A broken
    tree that leads back to itself ends after as many steps as it has nodes."""
    def below(state: Column, _i: Column) -> Column:
        inner = F.filter(F.transform(state["level"], lambda at: F.get(nodes, at)), _inner)
        level = F.array_distinct(F.flatten(F.transform(inner, lambda n: F.array(n["left"], n["right"]))))
        return F.struct(level.alias("level"), (state["depth"] + (F.size(level) > 0).cast("int")).alias("depth"))

    start = F.struct(F.array(F.lit(0)).alias("level"), F.lit(0).alias("depth"))
    return F.aggregate(F.sequence(F.lit(1), F.size(nodes)), start, below, lambda state: state["depth"])


def model_trees_packed(trees: DataFrame) -> DataFrame:
    """Per model: its trees in tree order, each as an array of nodes that name
    their children by position, plus the depth of the tree.

    The root (node 0) comes first. A child that doesn't exist has position -1.
    """
    ordered = _tree_nodes(trees.where("node >= 0")).withColumn("ids", F.transform("nodes", lambda n: n["node"]))
    place = lambda node: (F.array_position(F.col("ids"), node) - 1).cast("int")
    nodes = F.transform("nodes", lambda n: F.struct(
        n["feature"].alias("feature"), n["split"].alias("split"), place(n["left"]).alias("left"),
        place(n["right"]).alias("right"), n["value"].alias("value")))
    per_tree = (ordered.where(F.col("ids")[0] == 0).select("model_id", "tree", nodes.alias("nodes"))
                .withColumn("depth", _tree_depth(F.col("nodes"))))
    tree = F.struct(F.col("tree"), F.col("nodes"), F.col("depth"))
    by_tree = lambda a, b: F.when(a["tree"] < b["tree"], -1).when(a["tree"] > b["tree"], 1).otherwise(0)
    return per_tree.groupBy("model_id").agg(F.array_sort(F.collect_list(tree), by_tree).alias("trees"))


def walk_trees(trees: Column, values: Column) -> Column:
    """Sum of the leaf values reached in every tree, starting at node 0 and
    going left when the feature value is at most the split, else right."""
    def leaf_value(t: Column) -> Column:
        def step(node: Column, _i: Column) -> Column:
            x = feature_value(values, node["feature"])
            return F.when(node["feature"].isNull(), node).otherwise(
                F.get(t["nodes"], F.when(x <= node["split"], node["left"]).otherwise(node["right"])))

        # The root is the first step's node, so a tree of one leaf takes no step.
        steps = F.when(t["depth"] > 0, F.sequence(F.lit(1), t["depth"])).otherwise(F.array().cast("array<int>"))
        return F.aggregate(steps, F.get(t["nodes"], F.lit(0)), step)["value"]

    return F.aggregate(trees, F.lit(0.0).cast("double"), lambda acc, t: acc + leaf_value(t))


def model_feature_names(configs: DataFrame, trees: DataFrame) -> list[str]:
    """The known features that any model selects or splits on, at most all of
    :data:`KNOWN_FEATURES`; other names stay in the cluster."""
    selected = configs.select(F.explode("selected_features").alias("f"))
    used = selected.union(trees.select("feature")).where(F.col("f").isin(KNOWN_FEATURES))
    return sorted(r["f"] for r in used.distinct().collect())


def feature_value(values: Column, name: Column) -> Column:
    """A feature by name. ``values`` holds only the weather indicator that is 1; the others are 0."""
    return F.coalesce(F.try_element_at(values, name), F.when(name.startswith(WEATHER_PREFIX), F.lit(0.0)))


def _value_map(table: DataFrame, names: list[str]) -> Column:
    """The named columns and the weather indicator that is 1, as a map from name to value."""
    with_weather = "weather_lag1" in table.columns
    names = [n for n in names if not (with_weather and n.startswith(WEATHER_PREFIX))]
    values = F.map_from_arrays(F.array(*[F.lit(n) for n in names]).cast("array<string>"),
                               F.array(*[F.col(f"`{n}`").cast("double") for n in names]).cast("array<double>"))
    return F.map_concat(values, weather_map(WEATHER_PREFIX).cast("map<string,double>")) if with_weather else values


def scoring_frame(history: DataFrame, configs: DataFrame, trees: DataFrame, dedupe: bool = True) -> DataFrame:
    """Feature rows of each site joined to its usable model, with the model's
    feature values as a name -> value map and a completeness flag.

    A model is usable when it names only known features; rows are complete
    when every selected feature is non-NULL and finite. Trees are not joined
    here: callers attach them only to the rows they score. ``dedupe`` is that of
    :func:`feature_table`.
    """
    table = feature_table(history, dedupe=dedupe)
    values = _value_map(table, [n for n in model_feature_names(configs, trees) if n in table.columns])
    rows = table.select("site", "date", values.alias("values"))
    usable = model_in_force(configs).where(F.forall("selected_features", _is_known))
    complete = F.forall("selected_features", lambda f: _finite(feature_value(F.col("values"), f)))
    return rows.join(usable, "site", "inner").withColumn("complete", complete)


def model_inputs(features: DataFrame, configs: DataFrame) -> DataFrame:
    """The inputs of each site's model for every feature row, in the model's order.

    Returns ``site``, ``date``, ``feature_names`` and ``feature_values``. A site
    without a model gets the default inputs. A name that no feature has keeps its
    place with a null value.
    """
    numeric = ("int", "bigint", "double", "float", "boolean", "smallint", "tinyint")
    columns = [name for name, kind in features.dtypes if kind in numeric]
    values = _value_map(features, columns)
    default = F.array(*[F.lit(c) for c in default_feature_columns(features)])
    models = model_in_force(configs).select("site", "selected_features")
    return (features.select("site", "date", values.alias("_values")).join(models, "site", "left")
            .select("site", "date", "_values", F.coalesce("selected_features", default).alias("feature_names"))
            .select("site", "date", "feature_names", F.transform(
                "feature_names", lambda name: feature_value(F.col("_values"), name)).alias("feature_values")))


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def predicted_catch(raw: Column) -> Column:
    """Catch per visitor from the model's log-scale output, never negative."""
    return F.when(raw.isNotNull(), F.greatest(F.expm1(raw), F.lit(0.0)))


def score_site_models(history: DataFrame, configs: DataFrame, trees: DataFrame) -> DataFrame:
    """Score every complete row of every site with its own model (a backtest)."""
    frame = (scoring_frame(history, configs, trees).where("complete")
             .join(model_trees_packed(trees), "model_id", "inner").where(F.size("trees") > 0))
    raw = walk_trees(F.col("trees"), F.col("values"))
    return frame.select("site", "date", raw.alias("raw")).withColumn("predicted_catch", predicted_catch(F.col("raw")))


def backtest_accuracy(scored: DataFrame, configs: DataFrame, labels: DataFrame, sites: DataFrame) -> DataFrame:
    """Precision and recall counts of each site's current model over all stored days.

    ``scored`` comes from :func:`score_site_models` and ``labels`` holds ``site``,
    ``date`` and ``actual_go``; days missing from either don't count. Every
    registered site has a row, with zeros when nothing could be compared.
    """
    threshold = model_in_force(configs).select("site", "threshold")
    go = F.coalesce(F.col("predicted_catch") >= F.col("threshold"), F.lit(False))
    counts = (scored.join(threshold, "site").select("site", "date", go.alias("_go"))
              .join(labels, ["site", "date"]).groupBy("site")
              .agg(F.count(F.lit(1)).alias("scored_days"), F.count_if(F.col("_go") & F.col("actual_go")).alias("hits"),
                   F.count_if("_go").alias("precision_total"), F.count_if("actual_go").alias("recall_total")))
    count = lambda name: F.coalesce(name, F.lit(0).cast("bigint"))
    return (sites.select("site").distinct().join(counts, "site", "left")
            .select("site", count("scored_days").alias("scored_days"), count("hits").alias("precision_hits"),
                    count("precision_total").alias("precision_total"), count("hits").alias("recall_hits"),
                    count("recall_total").alias("recall_total")))


def best_thresholds(scored: DataFrame, configs: DataFrame, labels: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site the go threshold under which its model's decisions agree best with actual go days.

    Takes the same tables as :func:`backtest_accuracy` and compares the same days.
    Every predicted catch, rounded to six decimals, is tried as the threshold; the
    greatest F1 score wins, then the greatest threshold. Sites without an actual go day
    among the compared ones have no row.
    """
    value = F.round("predicted_catch", 6)
    counts = (scored.join(labels, ["site", "date"]).groupBy("site", value.alias("value"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("actual_go").alias("go")))
    whole = Window.partitionBy("site")
    from_above = whole.orderBy(F.desc("value"))
    f1 = lambda hits, predicted, actual: F.try_divide(2 * F.col(hits), F.col(predicted) + F.col(actual))
    tried = counts.select("site", "value", F.sum("go").over(from_above).alias("hits"),
                          F.sum("n").over(from_above).alias("predicted_go"), F.sum("go").over(whole).alias("actual_go"))
    best = (tried.where("actual_go > 0").withColumn("f1", f1("hits", "predicted_go", "actual_go")).groupBy("site")
            .agg(F.max(F.struct("f1", F.col("value").alias("threshold"), "hits", "predicted_go", "actual_go")).alias("_b")))
    current = backtest_accuracy(scored, configs, labels, sites).select(
        "site", f1("precision_hits", "precision_total", "recall_total").alias("current_f1"))
    thresholds = model_in_force(configs).select("site", F.col("threshold").alias("current_threshold"))
    return (best.join(current, "site").join(thresholds, "site")
            .select("site", "_b.threshold", "_b.hits", "_b.predicted_go", "_b.actual_go", "_b.f1",
                    "current_threshold", "current_f1"))


def with_thresholds(configs: DataFrame, tuned: DataFrame) -> DataFrame:
    """The configs in force, with the thresholds of ``tuned`` for the sites it has."""
    new = tuned.select("site", F.col("threshold").alias("_tuned"))
    return (model_in_force(configs).join(configs.select("model_id", "registered_at").distinct(), "model_id")
            .join(new, "site", "left").withColumn("threshold", F.coalesce("_tuned", "threshold")).select(configs.columns))


def complete_feature_rows(history: DataFrame, configs: DataFrame, trees: DataFrame) -> DataFrame:
    """Per site with a usable model: the newest complete row's date, the number
    of complete rows and the number of series rows."""
    frame = scoring_frame(history, configs, trees)
    return (frame.groupBy("site")
            .agg(F.max(F.when(F.col("complete"), F.col("date"))).alias("feature_date"),
                 F.count_if("complete").alias("n_complete"),
                 F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_complete") > 0))


def forecast_next_day(history: DataFrame, configs: DataFrame, trees: DataFrame,
                      sites: DataFrame, as_of: str = "2027-01-01", dedupe: bool = True) -> DataFrame:
    """Each registered site's next-day forecast from its newest complete row.

    The value is reported to two decimals (halves to even on the binary value)
    while the go decision uses the unrounded value. Sites that cannot be
    forecast carry an error instead: 'no_history', 'no_model',
    'unknown_feature' or 'no_complete_row'. A model without trees is no model.
    A ``history`` that already is a series needs no ``dedupe``.
    """
    frame = scoring_frame(history, configs, trees, dedupe).where("complete")
    # A site has one model in force. Grouped by site alone, the rows keep the order of the windows and aren't sorted again.
    newest = (frame.groupBy("site")
              .agg(F.max_by(F.struct("model_id", "date", "values"), F.col("date")).alias("_r"))
              .select("site", "_r.*")
              .join(model_trees_packed(trees), "model_id", "left")
              .select("site", F.col("date").alias("feature_date"),
                      walk_trees(F.coalesce(F.col("trees"), F.array()), F.col("values")).alias("raw")))
    history_sites = history.select("site").distinct().withColumn("_has_history", F.lit(True))
    with_trees = trees.where("node = 0").select("model_id").distinct()
    registry = model_in_force(configs).join(with_trees, "model_id", "left_semi").select(
        "site", "threshold", F.forall("selected_features", _is_known).alias("_known"))
    value = predicted_catch(F.col("raw"))
    joined = (sites.select("site").distinct()
              .join(history_sites, "site", "left")
              .join(registry, "site", "left")
              .join(newest, "site", "left"))
    error = (F.when(F.col("_has_history").isNull(), F.lit("no_history"))
             .when(F.col("_known").isNull(), F.lit("no_model"))
             .when(~F.col("_known"), F.lit("unknown_feature"))
             .when(F.col("feature_date").isNull(), F.lit("no_complete_row")))
    ok = error.isNull()
    return joined.select(
        "site",
        F.when(ok, F.date_add(F.lit(as_of).cast("date"), 1)).alias("prediction_date"),
        F.when(ok, F.col("feature_date")).alias("feature_date"),
        F.when(ok, round2_half_even(value)).alias("predicted_catch"),
        F.when(ok, value >= F.col("threshold")).alias("go_decision"),
        F.when(ok, F.col("threshold")).alias("threshold"),
        error.alias("error"))


#: Reference SQL (DuckDB) for the model in force per site.
MODEL_REGISTRY_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY registered_at DESC, model_id DESC) AS rn
  FROM model_configs),
n AS (SELECT model_id, COUNT(DISTINCT tree) AS n_trees FROM model_trees GROUP BY model_id)
SELECT c.site, c.model_id, COALESCE(c.model_type, 'lgbm_regressor') AS model_type,
       COALESCE(c.trained_at, '') AS trained_at, c.selected_features, ROUND(c.threshold, 9) + 0.0 AS threshold,
       COALESCE(n.n_trees, 0) AS n_trees
FROM c LEFT JOIN n ON n.model_id = c.model_id WHERE c.rn = 1
"""

_KNOWN_LIST_SQL = "[" + ", ".join("'" + n + "'" for n in KNOWN_FEATURES) + "]"

#: Reference SQL (DuckDB) for the model checks.
VALIDATE_MODEL_CONFIGS_SQL = f"""
WITH t AS (SELECT DISTINCT model_id, tree, node, feature, split, "left", "right", value FROM model_trees),
inner_bad AS (
  SELECT DISTINCT n.model_id, n.tree FROM t n
  LEFT JOIN t l ON l.model_id = n.model_id AND l.tree = n.tree AND l.node = n."left"
  LEFT JOIN t r ON r.model_id = n.model_id AND r.tree = n.tree AND r.node = n."right"
  WHERE n.feature IS NOT NULL AND (l.node IS NULL OR r.node IS NULL)),
leaf_bad AS (SELECT DISTINCT model_id, tree FROM t WHERE feature IS NULL AND value IS NULL),
trees AS (SELECT model_id, tree, bool_or(node = 0) AS has_root FROM t GROUP BY 1, 2),
per_model AS (
  SELECT tr.model_id, bool_or(NOT tr.has_root OR ib.model_id IS NOT NULL OR lb.model_id IS NOT NULL) AS any_bad
  FROM trees tr
  LEFT JOIN inner_bad ib ON ib.model_id = tr.model_id AND ib.tree = tr.tree
  LEFT JOIN leaf_bad lb ON lb.model_id = tr.model_id AND lb.tree = tr.tree
  GROUP BY 1),
splits AS (SELECT DISTINCT model_id, feature FROM t WHERE feature IS NOT NULL),
unsel AS (
  SELECT c.model_id, bool_or(NOT list_contains(c.selected_features, s.feature)) AS unselected
  FROM model_configs c JOIN splits s ON s.model_id = c.model_id GROUP BY 1),
u AS (
  SELECT c.model_id, c.site,
         list_filter(c.selected_features,
                     lambda x: NOT (list_contains({_KNOWN_LIST_SQL}, x) OR starts_with(x, '{WEATHER_PREFIX}'))) AS unknown
  FROM model_configs c)
SELECT u.model_id, u.site,
       list_filter(u.unknown, lambda x, i: list_position(u.unknown, x) = i) AS unknown_features,
       COALESCE(s.unselected, FALSE) AS unselected_splits,
       COALESCE(p.any_bad, TRUE) AS bad_trees,
       len(u.unknown) = 0 AND NOT COALESCE(s.unselected, FALSE) AND NOT COALESCE(p.any_bad, TRUE) AS ok
FROM u LEFT JOIN unsel s ON s.model_id = u.model_id LEFT JOIN per_model p ON p.model_id = u.model_id
"""
