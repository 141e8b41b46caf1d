"""Permutation importance: how much worse a model predicts once one feature is scrambled.

Scrambling a feature leaves most predictions alone: a posting that is dealt the value it
already had keeps its prediction. Only changed postings are scored again. For skills, that
is about two rows for each listed skill of a posting, however many different skills there are.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions import skill_feature
from hirescope.ml.features import CATEGORICAL, NUMERIC, TARGET
from hirescope.session import new_work_dir

COLUMNS = (*CATEGORICAL, *NUMERIC)
# Values are dealt out within random blocks of about this many rows, each sorted by one task.
BLOCK_ROWS = 10_000


def in_random_blocks(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with a random ``block``, a random place ``at`` in it from 0, and the block's ``size``."""
    blocks = max(1, -(-rows.count() // block_rows))
    blocked = rows.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "seq"), F.lit(blocks)))
    block = Window.partitionBy("block")
    place = F.row_number().over(block.orderBy(F.xxhash64(F.lit("place"), "seq"), "seq")) - 1
    return blocked.withColumns({"at": place, "size": F.count(F.lit(1)).over(block)})


def _shift(feature: Column) -> Column:
    """How many places away a row's new value of ``feature`` comes from."""
    return F.when(F.col("size") > 1, 1 + F.pmod(F.xxhash64(feature, "block"), F.greatest(F.col("size") - 1, F.lit(1)))).otherwise(0)


def shuffled_rows(blocked: DataFrame) -> DataFrame:
    """For each ``feature``, the rows that scrambling it changes, with their new value in place."""
    donors = blocked.select("block", F.col("at").alias("from"), F.struct(*COLUMNS).alias("new"))
    dealt = blocked.withColumn("feature", F.explode(F.array(*map(F.lit, COLUMNS))))
    dealt = dealt.withColumn("from", F.pmod(F.col("at") + _shift(F.col("feature")), "size")).join(donors, ["block", "from"])
    values = {c: F.when(F.col("feature") == c, F.col(f"new.{c}")).otherwise(F.col(c)) for c in COLUMNS}
    changed = F.struct(*COLUMNS) != F.struct(*values.values())
    columns = dealt.filter(changed).withColumns(values).select("feature", *blocked.columns)

    flag = F.explode(F.array_distinct(F.transform("skills", skill_feature))).alias("feature")
    flags = blocked.select("block", "at", "size", flag)
    given = flags.select("block", F.pmod(F.col("at") - _shift(F.col("feature")), "size").alias("at"), "feature", F.lit(1).alias("turn"))
    turns = given.union(flags.select("block", "at", "feature", F.lit(-1))).groupBy("block", "at", "feature").agg(F.sum("turn").alias("turn"))
    without = F.filter("skills", lambda s: skill_feature(s) != F.col("feature"))
    having = F.concat(F.coalesce("skills", F.array().cast("array<string>")), F.array(F.expr("substring(feature, 7)")))
    skills = F.when(F.col("turn") > 0, having).otherwise(without)
    turned = blocked.join(turns.filter("turn <> 0"), ["block", "at"]).withColumn("skills", skills)
    return columns.union(turned.select("feature", *blocked.columns))


def permutation_importances(models: dict[str, PipelineModel], test: DataFrame, skill_features: list[str]) -> DataFrame:
    """Loss of accuracy on the ``test`` rows when one feature's values are dealt out anew among them.

    Columns: ``model``, ``feature`` (a column or one of ``skill_features``), ``rmse``,
    ``shuffled_rmse`` and ``importance``, their difference. It is 0 for a feature that the model
    doesn't use or that has one value only. The same rows give the same result.
    """
    spark = test.sparkSession
    folder = new_work_dir(spark, "permutation")
    rows = test.select("seq", TARGET, *COLUMNS, "skills")
    for name, model in models.items():
        rows = model.transform(rows).select(*rows.columns, F.col("prediction").alias(f"{name}_before"))
    in_random_blocks(rows).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    shuffled_rows(rows).write.parquet(f"{folder}/shuffled")
    shuffled = spark.read.parquet(f"{folder}/shuffled")

    features = spark.createDataFrame([(f,) for f in (*COLUMNS, *skill_features)], "feature string")
    out = None
    for name, model in models.items():
        before = F.pow(F.col(f"{name}_before") - F.col(TARGET), 2)
        after = F.pow(F.col("prediction") - F.col(TARGET), 2)
        more = model.transform(shuffled).groupBy("feature").agg(F.sum(after - before).alias("more"))
        whole = rows.agg(F.avg(before).alias("mse"), F.count(F.lit(1)).alias("n"))
        errors = features.join(more, "feature", "left").join(F.broadcast(whole))
        part = errors.select(
            F.lit(name).alias("model"),
            "feature",
            F.sqrt("mse").alias("rmse"),
            F.sqrt(F.greatest(F.col("mse") + F.coalesce("more", F.lit(0.0)) / F.col("n"), F.lit(0.0))).alias("shuffled_rmse"),
        )
        out = part if out is None else out.union(part)
    return out.withColumn("importance", F.col("shuffled_rmse") - F.col("rmse"))
