"""Learn the weights of the stress components from labelled stress periods.

The composite score should put stressed months above calm ones, so the weights are chosen
by just that: the share of (stressed, calm) pairs that the weighted sum puts in order, which
is the area under its ROC curve. The search starts from the current weights and moves weight
from one component to another, by ever smaller steps, as long as the area grows. So weights
stay at 0 or more, add up to 1, and are never worse than the current ones where they are fitted.

All moves of a round are judged in one pass. Each task counts months by move and score, so
only these counts are shuffled. A fifth of the holders is kept out of the fit, to compare the
fitted with the current weights on months that played no part in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stresslens import config as C
from stresslens.session import checkpoint

STEPS = (20, 10, 5, 2, 1)  # percent of the whole weight moved at a time
HELD_OUT = 5  # one holder in so many is kept out of the fit
SCORE_UNITS = 1_000_000


def labelled_months(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Components and label (``stressed``) of every scored month with an outcome; ``held_out`` by holder."""
    held_out = F.pmod(F.xxhash64("user_id"), F.lit(HELD_OUT)) == 0
    return scores.join(outcomes, ["user_id", "txn_month"]).select(*C.COMPONENTS, "stressed", held_out.alias("held_out"))


def areas(months: DataFrame, weights: list[tuple[int, ...]]) -> list[float | None]:
    """The area under the ROC curve for each list of weights (in percent); equal scores count half. None without both labels."""
    sums = []
    for row in weights:
        total = F.lit(0.0)
        for name, weight in zip(C.COMPONENTS, row):
            total = total + F.col(name) * (weight / 100)
        sums.append(F.round(total * SCORE_UNITS).cast("long"))
    counts = months.select("stressed", F.posexplode(F.array(*sums)).alias("at", "score")).groupBy("at", "score").agg(
        F.count(F.when(F.col("stressed"), 1)).alias("stressed"), F.count(F.when(~F.col("stressed"), 1)).alias("calm")
    )
    below = F.coalesce(F.sum("calm").over(Window.partitionBy("at").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    in_order = F.sum((F.col("stressed") * (2 * F.col("below") + F.col("calm"))).cast("decimal(38,0)"))
    pairs = 2 * F.sum("stressed").cast("decimal(19,0)") * F.sum("calm")
    found = counts.withColumn("below", below).groupBy("at").agg(F.try_divide(in_order.cast("double"), pairs.cast("double")).alias("area")).collect()
    by_place = {r["at"]: r["area"] for r in found}
    return [by_place.get(i) for i in range(len(weights))]


def fit_weights(months: DataFrame, start: tuple[int, ...]) -> tuple[int, ...]:
    """Weights in percent that put the most pairs in order; ``start`` if there is nothing to learn from."""
    best, area = start, areas(months, [start])[0]
    for step in STEPS if area is not None else ():
        while True:
            moves = [
                tuple(w - step * (i == source) + step * (i == target) for i, w in enumerate(best))
                for source in range(len(best)) for target in range(len(best)) if source != target and best[source] >= step
            ]
            found, move = max(zip(areas(months, moves), moves))
            if found <= area:
                break
            best, area = move, found
    return best


def stress_weight_fit(scores: DataFrame, outcomes: DataFrame, cfg: C.StressConfig = C.DEFAULT) -> tuple[DataFrame, DataFrame]:
    """(component, current_weight, fitted_weight), and (weights, area) of both on the holders kept out of the fit."""
    months = checkpoint(labelled_months(scores, outcomes))
    current = tuple(round(100 * weight) for _, weight in cfg.component_weights)
    fitted = fit_weights(months.where("NOT held_out"), current)
    rows = [(name, weight, percent / 100) for (name, weight), percent in zip(cfg.component_weights, fitted)]
    compared = zip(("current", "fitted"), areas(months.where("held_out"), [current, fitted]))
    spark = scores.sparkSession
    return spark.createDataFrame(rows, "component string, current_weight double, fitted_weight double"), spark.createDataFrame(list(compared), "weights string, area double")
