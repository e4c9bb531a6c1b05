"""Ban risk: learn from the ban list which players behave like banned ones.

Features are per-player activity statistics taken from the whole event log in
one aggregation (partial sums on the map side, so a bot holding a third of the
log is no hot spot). Labels are ban-list membership. A logistic regression is
trained with Spark ML on a deterministic hash split of players, evaluated on
the held-out part, and then scores every player who is not banned.

Payloads are read with the lenient ``try_`` functions here: a malformed payload
is a feature of its own, not a reason to stop the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.profiles import player_profiles
from podium.rules import ContestRules
from podium.session import shared_dir

ACCOUNT_FEATURES = ("has_account", "log_usernames", "log_account_days", "log_longest_stretch")
FEATURES = (
    *ACCOUNT_FEATURES,
    "log_events",
    "reward_share",
    "draw_share",
    "other_share",
    "window_share",
    "late_share",
    "bad_payload_share",
    "platforms",
    "active_hours_per_event",
    "log_mean_lag",
    "bonus_item_rate",
    "log_points_per_reward",
)


def player_features(events: DataFrame, rules: ContestRules) -> DataFrame:
    """One row of activity features per non-null player id."""
    doc = F.try_parse_json("payload")
    # An event without a name is of another type, one without a time outside the window.
    is_reward = F.coalesce(F.col("name").isin(list(rules.reward_types)), F.lit(False))
    is_draw = F.coalesce(F.col("name").isin(list(rules.draw_types)), F.lit(False))
    in_window = (F.col("created_at") >= F.lit(rules.start)) & (F.col("created_at") < F.lit(rules.end))
    in_window = F.coalesce(in_window, F.lit(False))
    lag = F.unix_micros("received_at") - F.unix_micros("created_at")
    items = F.coalesce(F.try_variant_get(doc, rules.items_path, "array<variant>"), F.array().cast("array<variant>"))
    def is_bonus(item):
        return F.try_variant_get(item, f"$.{rules.item_field}", "string").try_cast("int") == rules.item_value

    bonus = F.size(F.filter(items, is_bonus))
    points = F.lit(0).cast("double")
    for path in rules.amount_paths:
        points = points + F.coalesce(F.try_variant_get(doc, path, "string").try_cast("double"), F.lit(0.0))
    rows = events.where(F.col("user_id").isNotNull()).select(
        "user_id",
        "platform",
        F.date_trunc("hour", "created_at").alias("hour"),
        is_reward.cast("int").alias("reward"),
        is_draw.cast("int").alias("draw"),
        in_window.cast("int").alias("in_window"),
        F.coalesce(lag > 3_600_000_000, F.lit(False)).cast("int").alias("late"),
        (F.col("payload").isNotNull() & doc.isNull()).cast("int").alias("bad_payload"),
        F.greatest(lag, F.lit(0)).cast("double").alias("lag"),
        F.when(is_draw, F.size(items)).alias("items"),
        F.when(is_draw, bonus).alias("bonus"),
        F.when(is_reward, points).alias("points"),
    )
    agg = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("reward").alias("rewards"),
        F.sum("draw").alias("draws"),
        F.sum("in_window").alias("in_window"),
        F.sum("late").alias("late"),
        F.sum("bad_payload").alias("bad_payload"),
        F.approx_count_distinct("platform").alias("platforms"),
        F.approx_count_distinct("hour").alias("hours"),
        F.avg("lag").alias("mean_lag"),
        F.sum("items").alias("items"),
        F.sum("bonus").alias("bonus"),
        F.sum("points").alias("points"),
    )
    n = F.col("events").cast("double")
    return agg.select(
        "user_id",
        "events",
        F.log1p(n).alias("log_events"),
        (F.col("rewards") / n).alias("reward_share"),
        (F.col("draws") / n).alias("draw_share"),
        ((n - F.col("rewards") - F.col("draws")) / n).alias("other_share"),
        (F.col("in_window") / n).alias("window_share"),
        (F.col("late") / n).alias("late_share"),
        (F.col("bad_payload") / n).alias("bad_payload_share"),
        F.col("platforms").cast("double").alias("platforms"),
        (F.col("hours") / n).alias("active_hours_per_event"),
        F.log1p(F.coalesce(F.col("mean_lag") / 1e6, F.lit(0.0))).alias("log_mean_lag"),
        F.coalesce(F.try_divide(F.col("bonus"), F.col("items")), F.lit(0.0)).alias("bonus_item_rate"),
        F.log1p(F.greatest(F.coalesce(F.try_divide(F.col("points"), F.col("rewards")), F.lit(0.0)), F.lit(0.0))).alias(
            "log_points_per_reward"
        ),
    )


def account_features(events: DataFrame, accounts: DataFrame, banned: DataFrame) -> DataFrame:
    """Per player: whether there is an account, its names, its age at the first event, the longest play."""
    profiles = player_profiles(events, accounts, banned)
    log = lambda c: F.log1p(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("double"))
    return profiles.select(
        "user_id", F.col("has_account").cast("double").alias("has_account"), log(F.col("usernames")).alias("log_usernames"),
        log(F.col("account_age_s") / 86_400).alias("log_account_days"), log(F.col("longest_stretch_s")).alias("log_longest_stretch"),
    )


def labelled_players(features: DataFrame, banned: DataFrame) -> DataFrame:
    """Features with ``label`` 1 for banned ids, and a class weight that balances the two labels."""
    flags = banned.select("user_id", F.lit(1.0).alias("label"))
    data = features.join(flags, "user_id", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))
    share = data.agg(F.avg("label").alias("p")).first()["p"] or 0.0
    pos_weight = (1.0 - share) / share if share > 0 else 1.0
    return data.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(pos_weight)).otherwise(F.lit(1.0)))


def held_out(df: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """A deterministic split of players: one fold of ``folds`` by id hash is held out."""
    fold = F.pmod(F.xxhash64("user_id"), F.lit(folds))
    return df.where(fold != 0), df.where(fold == 0)


def risk_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01, maxIter=100),
    ])


@dataclass
class BanRiskModel:
    model: PipelineModel
    held_out_auc: float

    def score(self, features: DataFrame) -> DataFrame:
        scored = self.model.transform(features)
        return scored.withColumn("risk", vector_to_array("probability")[1])


def train_ban_risk(features: DataFrame, banned: DataFrame) -> BanRiskModel:
    """Measures the AUC of a fit on four folds against the fifth, then fits on every player.

    The held-out fold only measures accuracy; the returned model learns from all
    labelled players.
    """
    data = labelled_players(features, banned)
    train, test = held_out(data)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    has_positive = test.where(F.col("label") == 1.0).limit(1).count() > 0
    auc = evaluator.evaluate(risk_pipeline().fit(train).transform(test)) if has_positive else float("nan")
    return BanRiskModel(risk_pipeline().fit(data), auc)


def ban_risk(events: DataFrame, accounts: DataFrame, banned: DataFrame, rules: ContestRules) -> tuple[DataFrame, float]:
    """Risk of every player who is not banned, and the AUC on held-out labelled players."""
    # Written once to the checkpoint folder: training, evaluation and scoring all reuse it.
    shared_dir(events.sparkSession)
    features = player_features(events, rules).join(account_features(events, accounts, banned), "user_id").checkpoint(eager=True)
    fitted = train_ban_risk(features, banned)
    unbanned = features.join(banned.select("user_id"), "user_id", "left_anti")
    scored = fitted.score(unbanned).select("user_id", "events", F.col("risk").cast("double").alias("risk"))
    return scored, fitted.held_out_auc
