"""K-means segmentation of users on standardised features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.session import run_dir
from cartwheel.sources import write_table


# Rows this close to a center lie on it; the rest is rounding.
SAME_POINT = 1e-9


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column by ``(x - mean) / population stddev`` (0 when that is 0).

    The means and deviations come from one aggregation; only those numbers
    reach the driver.
    """
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    out = df
    for i, c in enumerate(columns):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        if mean is None:
            continue
        z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd) if sd else F.lit(0.0)
        out = out.withColumn(c, z)
    return out


def kmeans_segments(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """``(key, cluster, distance)``: a converged k-means assignment.

    Lloyd iterations run until no row changes cluster, so every center is the
    mean of its members and every row sits with its nearest center.  A cluster
    without members moves to the row farthest from its center, so none stays
    empty while there are ``k`` distinct points.
    ``distance`` is the Euclidean distance to that center.  The key and the
    standardised features are written once and read by every iteration.
    """
    spark = df.sparkSession
    z = standardize(df.select(key, *features), features)
    z = write_table(z, f"{run_dir(spark, 'kmeans')}/features")
    if z.isEmpty():
        return z.select(key, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    vec = VectorAssembler(inputCols=list(features), outputCol="_features").transform(z)
    model = KMeans(k=k, seed=seed, featuresCol="_features").fit(vec)
    centers = {i: list(map(float, c)) for i, c in enumerate(model.clusterCenters())}

    def nearest(to: dict[int, list[float]]) -> Column:
        """(distance, cluster) of the nearest center, the first one on a tie."""
        each = []
        for i, center in to.items():
            squares = [F.pow(F.col(c) - F.lit(x), 2) for c, x in zip(features, center)]
            distance = F.sqrt(sum(squares[1:], squares[0]))
            each.append(F.struct(distance.alias("distance"), F.lit(i).alias("cluster")))
        return F.array_min(F.array(*each))

    while True:
        cluster = nearest(centers)["cluster"]
        means = z.groupBy(cluster.alias("cluster")).agg(*[F.avg(c).alias(c) for c in features])
        moved = {row["cluster"]: [row[c] for c in features] for row in means.collect()}
        empty = [i for i in range(k) if i not in moved]
        if empty:
            far = z.agg(F.max(F.struct(nearest(moved)["distance"], *features)).alias("far")).first()["far"]
            if far["distance"] > SAME_POINT:
                moved[empty[0]] = [far[c] for c in features]
        changed = z.where(nearest(moved)["cluster"] != cluster).count()
        centers = moved
        if not changed:
            break
    return z.select(key, nearest(centers).alias("_n")).select(key, "_n.cluster", "_n.distance")
