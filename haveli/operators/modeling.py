"""Unit-price prediction from listing attributes and location.

Training uses Spark ML, so both the target encodings (grouped aggregates)
and the gradient-boosted trees are fitted by distributed jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haveli.functions import area_from_size, first_digits
from haveli.sources.scratch import materialize

CATEGORICAL = ["property_type", "property_status", "is_furnished"]
NUMERIC = ["bhk", "area", "latitude", "longitude", "distance_from_airport", "distance_from_railway"]
# Stand-in for a missing numeric feature; the trees split it off like any value.
MISSING = -999.0
# Group keys whose mean log unit price on the training rows becomes a feature.
ENCODED_GROUPS = [["locality_id"], ["locality_id", "property_type"], ["city_name", "property_type"], ["builder_id"]]


def prediction_rows(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Joined listing rows, one per (property_id, listed_at), with derived numeric features."""
    joined = listings.join(localities, "locality_id").dropDuplicates(["property_id", "listed_at"])
    return joined.withColumn("bhk", first_digits("number_of_bhk", "double")).withColumn(
        "area", area_from_size("size").cast("double")
    )


def _target_encodings(train: DataFrame, smoothing: float = 5.0):
    """Smoothed mean of log unit price per group, shrunk toward the global mean.

    Each encoding is written out once: it is joined to both the training
    and the test rows, and its real size lets Spark broadcast it.
    """
    logp = F.log1p(F.col("price_per_unit_area").cast("double"))
    overall = train.agg(F.avg(logp)).scalar()
    out = []
    for keys in ENCODED_GROUPS:
        name = "te_" + "_".join(keys)
        enc = train.groupBy(*keys).agg(F.sum(logp).alias("_s"), F.count(F.lit(1)).alias("_n"))
        enc = enc.select(*keys, ((F.col("_s") + overall * smoothing) / (F.col("_n") + smoothing)).alias(name))
        out.append((keys, name, materialize(enc, "target-encoding")))
    return overall, out


def _encode(df: DataFrame, overall, encodings) -> DataFrame:
    for keys, name, enc in encodings:
        renamed = enc.select(*[F.col(k).alias(f"_k_{k}") for k in keys], name)
        on = [df[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys]
        df = df.join(renamed, on, "left").drop(*[f"_k_{k}" for k in keys])
        df = df.withColumn(name, F.coalesce(F.col(name), overall))
    return df


def fit_predict_unit_price(
    train: DataFrame, test: DataFrame, seed: int = 11, max_iter: int = 60, max_depth: int = 6
) -> DataFrame:
    """Fit on ``train`` rows (non-NULL unit price) and predict ``test`` rows.

    Features: smoothed target encodings of locality, locality and type,
    city and type, and builder; one-hot type, status and furnishing;
    bedrooms, area, coordinates and transport distances (missing ones as
    ``MISSING``). Price is never a feature. The model predicts log(1 + unit price), so that
    rows priced at zero count too; ``predicted_unit_price`` is at least 1.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    overall, encodings = _target_encodings(train)
    enc_names = [name for _, name, _ in encodings]
    train_x = _encode(train, overall, encodings).withColumn(
        "label", F.log1p(F.col("price_per_unit_area").cast("double"))
    )
    test_x = _encode(test, overall, encodings)
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(MISSING)) for c in NUMERIC}
    train_x, test_x = train_x.withColumns(filled), test_x.withColumns(filled)
    # Every preparation step and tree reads the training rows again; written out, they are joined once.
    train_x = materialize(train_x.select("label", *enc_names, *NUMERIC, *CATEGORICAL), "training-rows")
    stages = []
    for c in CATEGORICAL:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc"))
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(
        VectorAssembler(
            inputCols=enc_names + NUMERIC + [f"{c}_oh" for c in CATEGORICAL],
            outputCol="features",
            handleInvalid="keep",
        )
    )
    stages.append(GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth, seed=seed, stepSize=0.1))
    model = Pipeline(stages=stages).fit(train_x)
    return model.transform(test_x).withColumn("predicted_unit_price", F.greatest(F.expm1("prediction"), F.lit(1.0)))


def unit_price_regression(listings: DataFrame, localities: DataFrame, test_modulus: int = 5) -> DataFrame:
    """Held-out unit-price predictions: properties with id mod ``test_modulus`` = 0 are the test set."""
    rows = prediction_rows(listings, localities)
    is_test = F.pmod(F.col("property_id"), F.lit(test_modulus)) == 0
    train = rows.where(~is_test & F.col("price_per_unit_area").isNotNull())
    test = rows.where(is_test & F.col("price_per_unit_area").isNotNull())
    scored = fit_predict_unit_price(train, test)
    return scored.select(
        "property_id",
        "listed_at",
        F.col("price_per_unit_area").alias("actual_unit_price"),
        F.col("predicted_unit_price").cast("double"),
    )
