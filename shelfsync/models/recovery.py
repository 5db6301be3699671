"""Predict whether a lost, missing or withdrawn copy will be recovered within the return window."""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, floor, lit, log2

from shelfsync.functions.times import interval_literal, start_of_day
from shelfsync.operators.history import build_loss_episodes
from shelfsync.policy import DEFAULT_POLICY, Policy
from shelfsync.schedule import DEFAULT_RUN_DATE, month_start_before
from shelfsync.sources.catalog import Catalog, Source, open_catalog
from shelfsync.storage.paths import Location
from shelfsync.storage.scratch import resolve_output_folder, materialize
from shelfsync.storage.tables import VersionStore

RETURN_WINDOW = timedelta(days=30)
FEATURES = [
    "lost_status",
    "status_before",
    "material",
    "branch_id",
    "activity",
    "idle_time",
]

_NUM_HASHED_FEATURES = 2**14
# Precision of the Gaussian prior on each coefficient. Regularization weakens with more examples.
_PRIOR_PRECISION = 8.0


def loss_examples(catalog: Catalog, policy: Policy) -> DataFrame:
    """Build one example per loss, with a ``came_back`` label and point-in-time categorical features."""
    within_return_window = col("ended_at") <= col("lost_at") + interval_literal(
        RETURN_WINDOW
    )
    idle_days = datediff(col("lost_at").cast("date"), col("last_seen_at").cast("date"))
    return (
        build_loss_episodes(catalog["item_history"], policy)
        .join(
            catalog["item_records"].select("item_id", "bib_id", "branch_id"),
            "item_id",
            "left",
        )
        .join(catalog["bibs"].select("bib_id", "material"), "bib_id", "left")
        .withColumn("activity", _log2_bucket(col("earlier_events")))
        .withColumn("idle_time", _log2_bucket(idle_days))
        .select(
            "history_id",
            "item_id",
            "lost_at",
            (col("recovered") & within_return_window).alias("came_back"),
            *(
                coalesce(col(name).cast("string"), lit("")).alias(name)
                for name in FEATURES
            ),
        )
    )


def train_recovery_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression, aggregating identical examples into weights to speed up iterations.

    One featureless pseudo-example per class is added so that the fit stays well defined when the
    training data has a single class or is empty.
    """
    label = col("came_back").cast("double").alias("label")
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS count"
    )
    weighted = examples.groupBy(*FEATURES, label).count()
    weighted = materialize(
        weighted.unionByName(pseudo_examples, allowMissingColumns=True),
        "training-cells",
    )
    (total_weight,) = weighted.select(F.sum("count")).first()
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    classifier = LogisticRegression(
        weightCol="count",
        probabilityCol="probabilities",
        regParam=_PRIOR_PRECISION / total_weight,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, classifier]).fit(weighted)


def score_losses(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the recovery ``probability``, rounded to remove floating-point noise from parallel sums."""
    probability = F.round(vector_to_array(col("probabilities"))[1], 6)
    return model.transform(examples).select(
        *examples.columns, probability.alias("probability")
    )


def recovery_likelihood(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    train_before: date | None = None,
    score_from: date | None = None,
    score_before: date | None = None,
    policy: Policy = DEFAULT_POLICY,
    model_dir: Location | None = None,
) -> DataFrame:
    """Train on earlier losses, save the model, then reload it to score later losses.

    If a copy is likely to be recovered, its delete can be deferred. To avoid label leakage, leave a
    month between the training and scoring periods so that every training label is final before the
    first scored loss. By default, scores the last four full months whose outcomes are final as of
    the run date.
    """
    score_before = score_before or month_start_before(run_date - RETURN_WINDOW, 0)
    score_from = score_from or month_start_before(score_before, 4)
    train_before = train_before or score_from - RETURN_WINDOW
    lost_at = col("lost_at")
    is_training = lost_at < start_of_day(train_before)
    is_scored = (lost_at >= start_of_day(score_from)) & (
        lost_at < start_of_day(score_before)
    )
    examples = loss_examples(open_catalog(spark, source), policy).filter(
        is_training | is_scored
    )
    examples = materialize(examples, "loss-examples")
    with VersionStore(
        resolve_output_folder(spark, model_dir, "recovery-model")
    ).writing() as version:
        train_recovery_model(examples.filter(is_training)).save(str(version))
    predictions = score_losses(
        PipelineModel.load(str(version)), examples.filter(is_scored)
    )
    return predictions.select("history_id", "item_id", "came_back", "probability")


def _log2_bucket(count: Column) -> Column:
    """Bucket a count on a log2 scale: 0 maps to 0, 1-2 to 1, 3-6 to 2, and so on."""
    return floor(log2(count + 1))
