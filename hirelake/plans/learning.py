"""Learned jobs: seniority classifier, salary regression and description topics.

All three use Spark ML on features built with built-in column functions:
hashed term frequencies of title and description tokens, plus hashed
"name=value" tokens for categorical fields. Training and scoring are
distributed; nothing is collected except the fitted model and the few scalar
quality figures. Folds and hold-outs come from a hash of the listing id, so the
same seed always selects the same rows, whatever the partitioning.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import keys, text
from hirelake.operators import enrich, history, text_mining
from hirelake.plans.enriched_reports import STAGED_DESCRIPTION, enriched_postings
from hirelake.sources.tables import load_table
from hirelake.sources.workspace import new_work_dir, shared_root

log = logging.getLogger(__name__)

LEVEL_LABEL = "reviewed_level"
SALARY_TARGET = "target"


def current_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's current row (latest scrape wins) with the derived fields."""
    current = history.current_postings(load_table(spark, root, "raw_postings"), load_table(spark, root, "landing_files"))
    return enrich.derive_fields(current.withColumn(STAGED_DESCRIPTION, F.col("job_description")))


def _fold(id_col: str, seed: int, n: int) -> Column:
    """A fold number in [0, n) from a seeded hash of the id."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(n)).cast("int")


def _category_tokens(fields: dict[str, Column]) -> Column:
    """``name=value`` tokens for categorical fields; nulls become ``name=none``."""
    return F.array(*[F.concat(F.lit(f"{name}="), F.coalesce(c.cast("string"), F.lit("none"))) for name, c in fields.items()])


def level_features(df: DataFrame) -> DataFrame:
    """Token arrays the seniority classifier learns from.

    The rule's own inputs (keyword label, capped years, final label) and the
    title's level word are categorical tokens, so the model can reproduce the
    rule where reviewers agree with it and use the title where they do not.
    Description words are not used: with labels for a few percent of
    listings they add far more noise than signal.
    """
    years = F.least(F.col("min_years_experience"), F.lit(12))
    return df.select(
        "listing_id",
        _category_tokens(
            {
                "rule": F.col("job_level"),
                "keyword": text.level_keyword(STAGED_DESCRIPTION),
                "title": text.level_keyword("job_title"),
                "years": years,
            }
        ).alias("cat_tokens"),
        text.tokens("job_title").alias("title_tokens"),
    )


def _level_pipeline(seed: int, reg: float) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol=LEVEL_LABEL, outputCol="label", stringOrderType="alphabetAsc"),
            HashingTF(inputCol="cat_tokens", outputCol="cat_tf", numFeatures=1 << 8, binary=True),
            HashingTF(inputCol="title_tokens", outputCol="title_tf", numFeatures=1 << 10, binary=True),
            VectorAssembler(inputCols=["cat_tf", "title_tf"], outputCol="features"),
            LogisticRegression(
                family="multinomial",
                regParam=reg,
                elasticNetParam=0.0,
                standardization=False,
                maxIter=40,
            ),
        ]
    )


def _predicted_levels(model: PipelineModel, features: DataFrame) -> DataFrame:
    indexer = model.stages[0]
    scored = model.transform(features)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_level", labels=indexer.labels)
    return to_label.transform(scored).select(
        "listing_id",
        "predicted_level",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


@dataclass(frozen=True)
class LevelModel:
    """A fitted seniority classifier and where it was saved."""

    model: PipelineModel
    path: str


def train_level_classifier(labelled: DataFrame, seed: int = 7, reg: float = 0.01, path: str | None = None) -> LevelModel:
    """Fit on ``level_features`` rows joined with a ``reviewed_level`` column and save the model."""
    model = _level_pipeline(seed, reg).fit(labelled)
    target = path or new_work_dir(labelled.sparkSession, "level-model")
    model.write().overwrite().save(target)
    return LevelModel(model, target)


def level_cross_validation(spark: SparkSession, root: str, folds: int = 5, seed: int = 7, reg: float = 0.01) -> DataFrame:
    """Accuracy of the classifier and of the keyword rule on each held-out fold."""
    labelled, _ = _level_inputs(spark, root)
    labelled = labelled.withColumn("__fold", _fold("listing_id", seed, folds)).cache()
    rows = []
    for k in range(folds):
        train = labelled.where(F.col("__fold") != k)
        test = labelled.where(F.col("__fold") == k)
        model = _level_pipeline(seed, reg).fit(train)
        scored = _predicted_levels(model, test).join(test.select("listing_id", LEVEL_LABEL, "rule_level"), "listing_id")
        stats = scored.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum((F.col("predicted_level") == F.col(LEVEL_LABEL)).cast("int")).alias("model_hits"),
            F.sum((F.col("rule_level") == F.col(LEVEL_LABEL)).cast("int")).alias("rule_hits"),
        ).first()
        rows.append((k, int(stats["n"]), int(stats["model_hits"] or 0), int(stats["rule_hits"] or 0)))
    labelled.unpersist()
    return spark.createDataFrame(rows, "fold int, n_listings int, model_correct int, rule_correct int")


def _level_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    current = current_enriched(spark, root)
    features = level_features(current).join(current.select("listing_id", F.col("job_level").alias("rule_level")), "listing_id")
    reviewed = load_table(spark, root, "reviewed_levels").where(F.col(LEVEL_LABEL).isNotNull())
    labelled = features.join(reviewed.select("listing_id", LEVEL_LABEL), "listing_id")
    return labelled, features


def level_classifier(spark: SparkSession, root: str, seed: int = 7, reg: float = 0.01, model_path: str | None = None) -> DataFrame:
    """Predicted seniority and its probability for every current listing.

    Trains on reviewers' labels, saves the fitted pipeline (under the shared
    work folder unless ``model_path`` is given) and scores every listing.
    """
    labelled, features = _level_inputs(spark, root)
    fitted = train_level_classifier(labelled, seed, reg, model_path)
    log.info("level model saved to %s", fitted.path)
    return _predicted_levels(fitted.model, features)


def salary_features(df: DataFrame, *others: Column) -> DataFrame:
    """Token arrays for the salary model: company fields, place, level and text; and ``others`` as they are."""
    return df.select(
        *others,
        "listing_id",
        "job_level",
        _category_tokens(
            {
                "level": F.col("job_level"),
                "company": keys.company("company_name"),
                "state": keys.state_of("location"),
                "location": F.col("location"),
                "size": F.col("size"),
                "ownership": F.col("type_of_ownership"),
                "industry": F.col("industry"),
                "sector": F.col("sector"),
                "revenue": F.col("revenue"),
                "years": F.least(F.col("min_years_experience"), F.lit(15)),
            }
        ).alias("cat_tokens"),
        text.tokens("job_title").alias("title_tokens"),
        text.tokens(STAGED_DESCRIPTION).alias("desc_tokens"),
    )


def _salary_pipeline(reg: float) -> Pipeline:
    return Pipeline(
        stages=[
            IDF(inputCol="desc_raw", outputCol="desc_tf", minDocFreq=2),
            VectorAssembler(inputCols=["cat_tf", "title_tf", "desc_tf"], outputCol="features"),
            LinearRegression(labelCol="log_target", regParam=reg, elasticNetParam=0.0, standardization=False, maxIter=60),
        ]
    )


def _salary_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Hashed features and target of every listing, written once for all fits and scores."""
    hourly = F.lower(F.col("salary_estimate")).contains("per hour")
    target = F.when((F.col("avg_salary") > 0) & ~F.coalesce(hourly, F.lit(False)), F.col("avg_salary"))
    tokens = salary_features(current_enriched(spark, root), target.alias(SALARY_TARGET))
    hashed = PipelineModel(
        [
            HashingTF(inputCol="cat_tokens", outputCol="cat_tf", numFeatures=1 << 12, binary=True),
            HashingTF(inputCol="title_tokens", outputCol="title_tf", numFeatures=1 << 11, binary=True),
            HashingTF(inputCol="desc_tokens", outputCol="desc_raw", numFeatures=1 << 13),
        ]
    ).transform(tokens)
    path = new_work_dir(spark, "salary-features")
    hashed.drop("cat_tokens", "title_tokens", "desc_tokens").write.parquet(path)
    return spark.read.parquet(path)


def salary_model_report(spark: SparkSession, root: str, seed: int = 11, holdout: float = 0.2, reg: float = 0.01) -> DataFrame:
    """Held-out mean absolute error of the model and of the per-level mean."""
    return _salary_report(_salary_inputs(spark, root), seed, holdout, reg)


def _salary_report(inputs: DataFrame, seed: int, holdout: float, reg: float) -> DataFrame:
    df = inputs.where(F.col(SALARY_TARGET).isNotNull())
    df = df.withColumn("__test", _fold("listing_id", seed, 1000) < int(holdout * 1000))
    train = df.where(~F.col("__test")).withColumn("log_target", F.log(SALARY_TARGET))
    test = df.where(F.col("__test"))
    model = _salary_pipeline(reg).fit(train)
    level_mean = train.groupBy("job_level").agg(F.avg(SALARY_TARGET).alias("level_mean"))
    overall = train.agg(F.avg(SALARY_TARGET)).first()[0]
    scored = model.transform(test).join(level_mean, "job_level", "left")
    report = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.exp("prediction") - F.col(SALARY_TARGET))).alias("model_mae"),
        F.avg(F.abs(F.coalesce("level_mean", F.lit(overall)) - F.col(SALARY_TARGET))).alias("level_mean_mae"),
    )
    return report.withColumn("ratio", F.col("model_mae") / F.col("level_mean_mae"))


def salary_regression(spark: SparkSession, root: str, reg: float = 0.01, seed: int = 11) -> DataFrame:
    """Predicted annual salary midpoint for every current listing.

    Fits a ridge regression on the log of the parsed annual midpoint (hourly
    estimates left out), so predictions are always positive. The held-out
    error of this model and of a per-level mean is logged; see
    :func:`salary_model_report`.
    """
    df = _salary_inputs(spark, root)
    train = df.where(F.col(SALARY_TARGET).isNotNull()).withColumn("log_target", F.log(SALARY_TARGET))
    model = _salary_pipeline(reg).fit(train)
    report = _salary_report(df, seed, 0.2, reg).first()
    log.info("salary held-out MAE: model %s, per-level mean %s", report["model_mae"], report["level_mean_mae"])
    return model.transform(df).select("listing_id", F.exp("prediction").alias("predicted_salary"))


def _vocabulary(df: DataFrame, column: str, size: int) -> list[str]:
    """The ``size`` most frequent words among those that at least two rows and at most half of them use.

    Words are counted as rows of a table, so no task holds the words of its texts at once.
    """
    used = F.col("n_rows").between(2, df.count() / 2)
    words = text_mining.token_counts(df, column).where(used)
    return [r["token"] for r in words.orderBy(F.desc("n_occurrences"), "token").limit(size).collect()]


def description_topics(spark: SparkSession, root: str, k: int = 8, vocab: int = 5000, seed: int = 3) -> DataFrame:
    """Topic of every de-duplicated staged posting, by LDA over description words.

    Words used by fewer than 2 postings or by more than half of them are
    dropped; the vocabulary keeps the ``vocab`` most frequent of the rest. Each posting gets its most probable topic, that
    topic's weight and the topic's five heaviest words.
    """
    shared_root(spark)
    keys_and_text = ["listing_id", "source_date", "job_level", STAGED_DESCRIPTION]
    postings = enriched_postings(spark, root).select(*keys_and_text).checkpoint()
    vocabulary = _vocabulary(postings, STAGED_DESCRIPTION, vocab)
    counts = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="tf")
    docs = postings.withColumn("words", text.tokens(STAGED_DESCRIPTION))
    # The fit reads the vectors once per iteration.
    vectors = counts.transform(docs).select("listing_id", "source_date", "job_level", "tf").checkpoint()
    lda = LDA(k=k, maxIter=20, seed=seed, featuresCol="tf", optimizer="online").fit(vectors)
    words = F.array(*[F.lit(w) for w in vocabulary]) if vocabulary else F.array().cast("array<string>")
    topics = lda.describeTopics(5).select(
        F.col("topic").cast("int").alias("topic"),
        F.transform("termIndices", lambda i: F.element_at(words, i + 1)).alias("topic_words"),
    )
    scored = lda.transform(vectors).select(
        "listing_id", "source_date", "job_level", vector_to_array("topicDistribution").alias("dist")
    )
    best = scored.select(
        "listing_id",
        "source_date",
        "job_level",
        F.array_max("dist").alias("topic_weight"),
        (F.array_position("dist", F.array_max("dist")) - 1).cast("int").alias("topic"),
    )
    return best.join(F.broadcast(topics), "topic").select(
        "listing_id", "source_date", "job_level", "topic", "topic_weight", "topic_words"
    )
