"""Personas: one row per participant, two standardized axes, and k-means clusters.

Per-person values come from one aggregate keyed by ``iid``; column statistics
are single aggregates attached as scalars; the clustering uses MLlib's
distributed k-means on the two axes.  Only the ``k`` centroids ever reach the
driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duet.functions.expressions import clip, decode_labels, first_non_null, reverse_scale
from duet.functions.stats import fill_median, zscore, zscore_clip
from duet.session import materialize

# Persona names by cluster number (clusters are numbered by centroid extraversion, then rationality).
PERSONA_NAMES = {0: "Social Extroverts", 1: "Rational Thinkers", 2: "Appearance-oriented",
                 3: "Warm & Sincere", 4: "Quiet Observers"}

# Person-level columns: output name and the card column it is taken from.
PERSON_COLUMNS = (("wave", "wave"), ("gender", "gender"), ("age", "age"),
                  ("attr_self", "attr3_1"), ("sinc_self", "sinc3_1"), ("intel_self", "intel3_1"),
                  ("fun_self", "fun3_1"), ("amb_self", "amb3_1"), ("go_out", "go_out"),
                  ("date_freq", "date"))
FILLED = ("age", "attr_self", "sinc_self", "intel_self", "fun_self", "amb_self", "go_out", "date_freq")

# Places on the axes that one task of a fit goes through.
PLACES_PER_TASK = 50_000

# Axis definitions: (column, sign) terms summed after standardising each column.
EXTRAVERSION = (("fun_self", 1), ("go_out_reversed", 1), ("date_freq", 1))
RATIONALITY = (("intel_self", 1), ("amb_self", 1), ("sinc_self", -1))


def persona_table(cards: DataFrame, order: str = "card_id", approx_median: bool = False) -> DataFrame:
    """One row per participant with gaps filled by the median person.

    Each column independently takes the person's first non-null value by card
    order; medians are over persons, so each person counts once however many
    cards they have.  ``go_out_reversed = 8 - go_out`` turns the frequency code
    so that larger means more often.
    """
    people = materialize(cards.where(F.col("wave").isNotNull()).groupBy("iid").agg(
        *[first_non_null(src, order).alias(dst) for dst, src in PERSON_COLUMNS]))
    filled = fill_median(people, FILLED, approx=approx_median)
    return filled.withColumn("go_out_reversed", reverse_scale("go_out", 8))


def persona_axes(table: DataFrame, extraversion=EXTRAVERSION, rationality=RATIONALITY) -> DataFrame:
    """Extraversion and rationality: sums of z-scores, standardised again and clipped to [-3, 3]."""
    terms = sorted({c for c, _ in (*extraversion, *rationality)})
    z = zscore(table, terms, suffix="__z")

    def axis(spec):
        return sum((F.col(f"{c}__z") * F.lit(float(s)) for c, s in spec), F.lit(0.0))

    raw = materialize(z.select("iid", axis(extraversion).alias("extraversion_raw"),
                               axis(rationality).alias("rationality_raw")))
    axes = zscore_clip(raw, ["extraversion_raw", "rationality_raw"], suffix="__c")
    return axes.select("iid", "extraversion_raw", "rationality_raw",
                       F.col("extraversion_raw__c").alias("extraversion"),
                       F.col("rationality_raw__c").alias("rationality"))


def nearest_centroid(centroids: Sequence[tuple[int, float, float]], x: str = "extraversion",
                     y: str = "rationality"):
    """Cluster of the nearest centroid (ties to the lower cluster); null when a coordinate is null."""
    cands = [F.struct(((F.col(x) - F.lit(cx)) ** 2 + (F.col(y) - F.lit(cy)) ** 2).alias("d"),
                      F.lit(int(c)).alias("c"))
             for c, cx, cy in sorted(centroids)]
    best = F.array_min(F.array(*cands))["c"]
    return F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), best).cast("int")


def _member_means(points: DataFrame, centroids) -> list[tuple[int, float, float]]:
    assigned = points.withColumn("cluster", nearest_centroid(centroids))
    people = F.col("people") if "people" in points.columns else F.lit(1)
    means = assigned.groupBy("cluster").agg((F.sum(F.col("extraversion") * people) / F.sum(people)).alias("cx"),
                                            (F.sum(F.col("rationality") * people) / F.sum(people)).alias("cy")).collect()
    moved = {r.cluster: (r.cx, r.cy) for r in means}
    return [(c, *moved.get(c, (cx, cy))) for c, cx, cy in centroids]


def _fit_once(vectors: DataFrame, k: int, seed: int, max_iter: int) -> tuple[float, list[tuple[float, float]]]:
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features", weightCol="people").fit(vectors)
    return model.summary.trainingCost, [tuple(map(float, c)) for c in model.clusterCenters()]


def settle(points: DataFrame, centroids: list[tuple[int, float, float]],
           max_rounds: int = 1_000) -> list[tuple[int, float, float]]:
    """Move each centroid to its members' mean until none moves; raises RuntimeError if that never happens.

    ``points`` are ``(extraversion, rationality)``; a column ``people`` says how many each one stands for.
    """
    for _ in range(max_rounds):
        moved = _member_means(points, centroids)
        shift = max(abs(a[1] - b[1]) + abs(a[2] - b[2]) for a, b in zip(moved, centroids))
        centroids = moved
        if shift <= 1e-12:
            return centroids
    raise RuntimeError(f"centroids still move after {max_rounds} rounds")


def places(axes: DataFrame) -> DataFrame:
    """Each different place on the axes once, with the number of ``people`` there; few places make few partitions."""
    on = ["extraversion", "rationality"]
    found = materialize(axes.where(F.col("extraversion").isNotNull() & F.col("rationality").isNotNull())
                        .groupBy(*on).agg(F.count(F.lit(1)).alias("people")))
    return found.repartition(found.count() // PLACES_PER_TASK + 1, *on).sortWithinPartitions(*on)


def fit_personas(axes: DataFrame, k: int = 5, seed: int = 42, restarts: int = 10,
                 max_iter: int = 40, max_rounds: int = 1_000) -> list[tuple[int, float, float]]:
    """K-means centroids of the persona axes: best of ``restarts`` MLlib fits, numbered by position.

    Rows with a null axis are left out.  The restarts (seeds ``seed``,
    ``seed + 1``, ...) are submitted concurrently as independent Spark jobs
    over one cached input: each different place on the axes once, with the number
    of people there, laid out by place so that the result does not depend on how
    the rows arrive.  The fit takes hundreds of passes, so the input has only as
    many partitions as its size calls for.  The winning centroids are polished with Lloyd
    steps (assign, then move each centroid to its members' mean) until they
    settle, so each centroid is the mean of its members; if they have not after
    ``max_rounds`` steps, the fit fails.  Clusters are numbered
    by centroid extraversion, then rationality.  Returns
    ``[(cluster, cx, cy), ...]``: ``k`` rows on the driver.
    """
    points = places(axes).persist()
    vectors = VectorAssembler(inputCols=["extraversion", "rationality"], outputCol="features").transform(points).select("features", "people")
    try:
        if vectors.isEmpty():
            return []
        with ThreadPoolExecutor(max_workers=restarts) as pool:
            fits = list(pool.map(lambda i: _fit_once(vectors, k, seed + i, max_iter), range(restarts)))
        best = min(fits, key=lambda f: f[0])
        centroids = settle(points, [(i, cx, cy) for i, (cx, cy) in enumerate(best[1])], max_rounds)
    finally:
        points.unpersist()
    ordered = sorted(centroids, key=lambda c: (c[1], c[2]))
    return [(i, cx, cy) for i, (_, cx, cy) in enumerate(ordered)]


def persona_name(cluster, names: Mapping[int, str] = PERSONA_NAMES):
    return decode_labels(cluster, names)


def persona_clusters(axes: DataFrame, centroids: Sequence[tuple[int, float, float]],
                     names: Mapping[int, str] = PERSONA_NAMES) -> DataFrame:
    """Members of each fitted cluster with its name and centroid (rows with a null axis left out)."""
    assigned = assign_personas(axes, centroids, names).where(F.col("cluster").isNotNull())
    cx = decode_labels(F.col("cluster"), {c: x for c, x, _ in centroids})
    cy = decode_labels(F.col("cluster"), {c: y for c, _, y in centroids})
    return assigned.select("iid", "cluster", "name", cx.cast("double").alias("cx"), cy.cast("double").alias("cy"))


def centroid_table(spark, centroids: Sequence[tuple[int, float, float]],
                   names: Mapping[int, str] = PERSONA_NAMES) -> DataFrame:
    """The centroids as a table ``(cluster, name, cx, cy)``."""
    return spark.createDataFrame([(int(c), names.get(int(c)), float(x), float(y)) for c, x, y in centroids],
                                 "cluster int, name string, cx double, cy double")


def assign_personas(axes: DataFrame, centroids: Sequence[tuple[int, float, float]],
                    names: Mapping[int, str] = PERSONA_NAMES) -> DataFrame:
    """Label every participant with the nearest given centroid; a null axis gives a null cluster."""
    cluster = nearest_centroid(centroids) if centroids else F.lit(None).cast("int")
    out = axes.select("iid", "extraversion", "rationality", cluster.alias("cluster"))
    return out.withColumn("name", persona_name(F.col("cluster"), names))


def cluster_shares(assigned: DataFrame, names: Mapping[int, str] = PERSONA_NAMES) -> DataFrame:
    """Size and percentage of each named cluster among labelled persons; every cluster present."""
    ids = sorted(names)
    wide = assigned.agg(F.count("cluster").alias("total"),
                        *[F.count_if(F.col("cluster") == c).alias(f"n{c}") for c in ids])
    parts = ", ".join(f"{c}, n{c}" for c in ids)
    long = wide.selectExpr("total", f"stack({len(ids)}, {parts}) AS (cluster, n)")
    pct = F.when(F.col("total") > 0, F.lit(100.0) * F.col("n") / F.col("total")).otherwise(F.lit(0.0))
    return long.select(F.col("cluster").cast("int"), persona_name(F.col("cluster"), names).alias("name"),
                       F.col("n").cast("bigint"), pct.alias("pct"))


def persona_points(assigned: DataFrame, table: DataFrame, names: Mapping[int, str] = PERSONA_NAMES) -> DataFrame:
    """Scatter point per participant: axes, persona label, gender code and marker size.

    Size is the attractiveness self-rating clipped to [4, 10], 6 when unknown;
    a cluster without a name is labelled ``C<number>``.
    """
    joined = assigned.join(table.select("iid", "gender", "attr_self"), "iid", "left")
    label = F.coalesce(persona_name(F.col("cluster"), names),
                       F.concat(F.lit("C"), F.col("cluster").cast("string")))
    gender = decode_labels(F.col("gender"), {0: "F", 1: "M"})
    size = F.coalesce(clip(F.col("attr_self"), 4.0, 10.0), F.lit(6.0))
    return joined.select("iid", "extraversion", "rationality", "cluster", label.alias("label"),
                         gender.alias("gender_label"), size.cast("double").alias("size"))


def persona_pair_match_rates(clean: DataFrame, assigned: DataFrame) -> DataFrame:
    """Yes and match rates between persona types, over encounters whose two people both have one."""
    labelled = assigned.where(F.col("cluster").isNotNull()).select("iid", "cluster")
    rater = labelled.withColumnRenamed("cluster", "rater_cluster")
    partner = labelled.select(F.col("iid").alias("pid"), F.col("cluster").alias("partner_cluster"))
    rows = clean.select("iid", "pid", "dec", "match").join(rater, "iid").join(partner, "pid")
    return rows.groupBy("rater_cluster", "partner_cluster").agg(
        F.count(F.lit(1)).alias("rows"), (F.lit(100.0) * F.avg("dec")).alias("yes_rate"),
        (F.lit(100.0) * F.avg("match")).alias("match_rate"))


def persona_separation(assigned: DataFrame, names: Mapping[int, str] = PERSONA_NAMES) -> DataFrame:
    """How much closer people are to their own persona than to the next: mean silhouette value per cluster, -1 to 1.

    A person's mean squared distance to the members of a cluster is that to its
    centre plus the members' mean squared distance from it.  So five centres
    stand for everyone, and no two people are compared.  A person alone in a
    cluster counts 0, as does everyone if no other cluster has members.
    """
    people = assigned.where(F.col("cluster").isNotNull()).select("cluster", "extraversion", "rationality")
    held = people.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.avg("extraversion").alias("x"), F.avg("rationality").alias("y"),
                                         (F.var_pop("extraversion") + F.var_pop("rationality")).alias("spread")).collect()

    def distance(c) -> Column:
        return (F.col("extraversion") - c.x) ** 2 + (F.col("rationality") - c.y) ** 2 + c.spread

    value = F.lit(0.0)
    for c in held:
        others = [distance(other) for other in held if other.cluster != c.cluster]
        if c.n > 1 and others:
            own, following = distance(c) * (c.n / (c.n - 1)), F.array_min(F.array(*others))
            value = F.when(F.col("cluster") == c.cluster, F.coalesce(F.try_divide(following - own, F.greatest(own, following)), F.lit(0.0))).otherwise(value)
    means = people.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("separation"))
    grid = assigned.sparkSession.createDataFrame([(int(c), name) for c, name in names.items()], "cluster int, name string")
    return F.broadcast(grid).join(means, "cluster", "left").select("cluster", "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "separation")
