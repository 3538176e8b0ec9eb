"""A token classifier over contracts' declared function selectors.

Features are the set of lower-cased 4-byte selectors a contract declares,
one-hot encoded by Spark ML's ``HashingTF``; the model is a
distributed logistic regression.  The exporter's ``is_erc20`` flag is the
label; it is itself a heuristic, so agreement is measured, not assumed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out_flag(address: str = "address"):
    """Addresses ending in 'e' or 'f' are kept out of training, for evaluation."""
    return F.substring(F.col(address), -1, 1).isin("e", "f")


def token_scores(contracts: DataFrame, reg: float = 0.01, spread: int = 16, max_iter: int = 100) -> DataFrame:
    """(address, held_out, p_token, is_token_pred) for every distinct contract.

    Every selector counts: its hash picks one of the weights, so no
    vocabulary is gathered.  There are at least ``spread`` weights for each distinct selector, so few share one.  ``reg`` is an L2 penalty on
    unscaled features, which holds back selectors that few contracts
    declare.  Without any labelled contract all scores
    are one half.
    """
    c = (contracts.where(F.col("address").isNotNull()).dropDuplicates(["address"])
         .select("address", "is_erc20",
                 F.array_distinct(F.transform(F.coalesce("function_sighashes", F.array().cast("array<string>")),
                                              F.lower)).alias("selectors"))
         .withColumn("held_out", held_out_flag()))
    train = c.where(~F.col("held_out") & F.col("is_erc20").isNotNull()).withColumn(
        "label", F.col("is_erc20").cast("double"))
    if train.isEmpty():
        return c.select("address", "held_out", F.lit(0.5).alias("p_token"), F.lit(True).alias("is_token_pred"))
    distinct = train.select(F.explode("selectors").alias("selector")).distinct().count()
    features = 1 << (spread * max(distinct, 1) - 1).bit_length()
    hashed = HashingTF(inputCol="selectors", outputCol="features", binary=True, numFeatures=features)
    model = Pipeline(stages=[hashed, LogisticRegression(regParam=reg, maxIter=max_iter, standardization=False)]).fit(train)
    scored = model.transform(c)
    p = vector_to_array("probability")[1]
    return scored.select("address", "held_out", p.alias("p_token"), (p >= 0.5).alias("is_token_pred"))
