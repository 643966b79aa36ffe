"""Learned jobs: scanner-address classification and vulnerability severity from text.

Both use Spark ML pipelines (hashed sparse features, logistic regression or naive Bayes),
so training and scoring are distributed and no feature dictionary is built
on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.plans.noise import noise_with_folders
from feedlake.plans.vulns import current_vulnerabilities
from feedlake.session import read_table, work_dir

NOISE_LABELS = ("malicious", "benign")


def _tokens(prefix: str, c: Column) -> Column:
    return F.transform(F.coalesce(c, F.array().cast("array<string>")), lambda x: F.concat(F.lit(prefix + "="), x))


def noise_features(rows: DataFrame) -> DataFrame:
    """One token bag per scanner record: the address, tags, CVEs, actor, network and probe traits."""
    scalar = F.array(
        F.concat(F.lit("ip="), F.col("ip_norm")),
        F.concat(F.lit("actor="), F.coalesce("actor", F.lit("none"))),
        F.concat(F.lit("spoofable="), F.col("spoofable").cast("string")),
        F.concat(F.lit("vpn="), F.col("vpn").cast("string")),
        F.concat(F.lit("vpn_service="), F.coalesce("vpn_service", F.lit("none"))),
        F.concat(F.lit("os="), F.coalesce("metadata.os", F.lit("none"))),
        F.concat(F.lit("category="), F.coalesce("metadata.category", F.lit("none"))),
        F.concat(F.lit("country="), F.coalesce("metadata.country_code", F.lit("none"))),
        F.concat(F.lit("org="), F.coalesce("metadata.organization", F.lit("none"))),
        F.concat(F.lit("tor="), F.col("metadata.tor").cast("string")),
        F.concat(F.lit("has_cve="), (F.size(F.coalesce("cve", F.array())) > 0).cast("string")),
    )
    ports = F.transform(F.coalesce("raw_data.scan", F.array().cast("array<struct<port:bigint,protocol:string>>")),
                        lambda s: F.concat(F.lit("port="), s["port"].cast("string")))
    tokens = F.filter(
        F.concat(scalar, _tokens("tag", F.col("tags")), _tokens("cve", F.col("cve")), ports, _tokens("path", F.col("raw_data.web.paths"))),
        lambda t: t.isNotNull(),
    )
    return rows.withColumn("tokens", tokens)


def noise_classifier(spark: SparkSession, tables_dir: str, cutoff: str = "2024-12-01") -> DataFrame:
    """Learn malicious versus benign from labelled records before ``cutoff``; score addresses seen from it on.

    Labels after the cutoff are never used. An address's score is the mean
    predicted probability over its records from the cutoff on.
    """
    rows = noise_features(noise_with_folders(spark, tables_dir).where(F.col("day").isNotNull()))
    train = rows.where((F.col("day") < F.lit(cutoff).cast("date")) & F.col("classification").isin(*NOISE_LABELS)).withColumn(
        "label", (F.col("classification") == "malicious").cast("double")
    )
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18, binary=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
    )
    # A fitted regression holds on to its session, which tasks can't receive once a
    # table was written in it; the stored model doesn't.
    path = work_dir(spark, "noise-classifier")
    pipeline.fit(train).write().save(path)
    scored = PipelineModel.load(path).transform(rows.where(F.col("day") >= F.lit(cutoff).cast("date")).select("ip_norm", "tokens"))
    per_ip = scored.groupBy(F.col("ip_norm").alias("ip")).agg(
        F.avg(vector_to_array("probability")[1]).alias("p_malicious")
    )
    return per_ip.withColumn("predicted", F.when(F.col("p_malicious") >= 0.5, "malicious").otherwise("benign"))


def english_description(descriptions: Column) -> Column:
    """The first English description, else the first description."""
    en = F.get(F.filter(descriptions, lambda d: d["lang"] == "en"), 0)
    return F.coalesce(en["value"], F.get(descriptions, 0)["value"])


def severity_training_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current vulnerabilities with their description text, and whether they carry a primary severity."""
    vulns = read_table(spark, tables_dir, "vulnerabilities")
    cur = current_vulnerabilities(vulns, read_table(spark, tables_dir, "landing_files"))
    text = vulns.select(F.upper(F.trim("id")).alias("cve_id"), english_description(F.col("descriptions")).alias("text")).where(
        F.col("text").isNotNull()
    ).groupBy("cve_id").agg(F.max("text").alias("text"))
    return cur.join(text, "cve_id").select("cve_id", "text", "severity", (F.col("scored") & F.col("severity").isNotNull()).alias("labelled"))


def fit_severity_model(labelled: DataFrame):
    """Fit multinomial naive Bayes on hashed description word counts; returns (model, labels).

    Naive Bayes keeps the class prior, so where the wording says nothing about
    severity it predicts the commonest severity instead of noise.
    """
    indexer = StringIndexer(inputCol="severity", outputCol="label").fit(labelled)
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\W+", minTokenLength=2),
            HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 16),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
        ]
    )
    return pipeline.fit(indexer.transform(labelled)), list(indexer.labels)


def predict_severity(model, labels: list[str], rows: DataFrame) -> DataFrame:
    """Predicted severity and its probability for rows with ``cve_id`` and ``text``."""
    scored = model.transform(rows.select("cve_id", "text"))
    return scored.select(
        "cve_id",
        F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1).alias("predicted_severity"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def vulnerability_severity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the base severity of not-yet-analysed vulnerabilities from their description text.

    Trains on current records that carry a primary severity and scores the
    current records that have none: cve_id, predicted_severity, confidence.
    """
    data = severity_training_data(spark, tables_dir)
    model, labels = fit_severity_model(data.where("labelled"))
    return predict_severity(model, labels, data.where(~F.col("labelled")))
