"""What moved a forecast: each input of a model against its usual value.

A forecast is explained one input at a time. The model is asked again with that input
set to the site's median, and the difference is what the day's own value did. The
other inputs stay as they are, also those derived from the same measurements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.scoring import (
    feature_value, model_trees_packed, predicted_catch, scoring_frame, walk_trees)


def usual_values(complete: DataFrame) -> DataFrame:
    """Per site the exact median of every selected feature over its complete rows."""
    values = complete.select("site", F.explode(F.array_distinct("selected_features")).alias("feature"), "values")
    return (values.groupBy("site", "feature")
            .agg(F.median(feature_value(F.col("values"), F.col("feature"))).alias("usual")))


def explain_forecasts(history: DataFrame, configs: DataFrame, trees: DataFrame, sites: DataFrame) -> DataFrame:
    """The inputs of each registered site's next forecast, in the model's order.

    Returns ``site``, ``position`` (from 0), ``feature``, ``feature_date``, ``value``,
    ``usual`` and ``effect``, the predicted catch less the one with the usual value.
    Sites that can't be forecast have no rows. A name that is listed twice has the
    same values at both places.
    """
    complete = scoring_frame(history, configs, trees).where("complete")
    newest = (complete.groupBy("site", "model_id")
              .agg(F.max_by(F.struct("date", "values", "selected_features"), F.col("date")).alias("_r"))
              .join(sites.select("site").distinct(), "site", "left_semi")
              .select("site", "model_id", "_r.*"))
    inputs = newest.select("site", "model_id", "date", "values",
                           F.posexplode("selected_features").alias("position", "feature"))
    packed = model_trees_packed(trees).where(F.size("trees") > 0)
    rows = (inputs.join(usual_values(complete), ["site", "feature"])
            .withColumn("value", feature_value(F.col("values"), F.col("feature"))).join(packed, "model_id"))
    others = F.map_filter("values", lambda name, _value: name != F.col("feature"))
    changed = F.map_concat(others, F.create_map("feature", "usual"))
    predicted = lambda values: predicted_catch(walk_trees(F.col("trees"), values))
    return rows.select("site", "position", "feature", F.col("date").alias("feature_date"), "value", "usual",
                       (predicted(F.col("values")) - predicted(changed)).alias("effect"))
