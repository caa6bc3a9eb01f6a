"""No-show propensity of upcoming grooming appointments.

Features per appointment (all computed with DataFrame expressions):

* booking channel group (IN-STORE, DIGITAL, SRC, OTHER), one-hot;
* lead time: hours between booking and scheduled start, clipped at zero,
  as log1p, plus a walk-in flag;
* store: the store's no-show rate before the cut-off, smoothed towards the
  overall rate (a grouped aggregate joined back, not one column per store);
  an appointment's own outcome is left out of its rate;
* pet history: the pet's earlier appointments and earlier no-shows, counted
  with a running window over the pet's appointments ordered by start time
  (appointments without a pet get zeros and are kept out of that window), its
  visits and missed visits in the earlier booking system, and whether the pet's
  profile restricts bookings.

Only outcomes of appointments before the cut-off count, as later ones are not
known when upcoming appointments are scored.

The label is the feeds' no-show rule (a cancellation also counts). A
logistic regression (Spark MLlib, trained with distributed gradient
aggregation) is fitted on appointments starting before the cut-off and
scores those starting at or after it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.functions.codes import channel_group, no_show_flag, walk_in_flag
from feedwright.functions.times import epoch_seconds
from feedwright.session import fresh_dir, instant_lit
from feedwright.sources.tables import Sources

DEFAULT_CUTOFF = "2021-01-01 00:00:00"
# Pseudo-count pulling a store's no-show rate towards the overall rate.
STORE_PRIOR = 20.0

# Outcomes of past visits that count as missed, in upper case.
MISSED = ("NO SHOW", "LATE CANCEL")

FEATURES = [
    "lead_hours_log", "walk_in", "store_rate", "pet_prior_appointments", "pet_prior_no_shows", "pet_prior_rate",
    "pet_past_visits", "pet_past_missed", "pet_past_rate", "pet_restricted",
]


def pet_history(sources: Sources, cutoff) -> DataFrame:
    """Per pet: past visits with a known outcome before the cut-off, how many were missed, and booking restrictions."""
    missed = F.upper(F.trim("outcome")).isin(*MISSED).cast("double")
    past = sources.table("past_visits").where(F.col("outcome").isNotNull() & (F.col("visited_at") < instant_lit(cutoff)))
    past = past.groupBy("pet_id").agg(F.count(F.lit(1)).cast("double").alias("pet_past_visits"), F.sum(missed).alias("pet_past_missed"))
    restricted = F.coalesce("do_not_book", F.lit(False)) | F.col("service_restrictions").isNotNull()
    pets = sources.pets.groupBy("pet_id").agg(F.max(restricted.cast("double")).alias("pet_restricted"))
    return past.join(pets, "pet_id", "full").where(F.col("pet_id").isNotNull())


def appointment_features(sources: Sources, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """One row per appointment with an existing work order and service order, with its features and label."""
    appts = sources.appointments.select(
        "appointment_id", "work_order_id", "status", "channel", "scheduled_start", "created_at"
    )
    wo = sources.work_orders.select("work_order_id", "order_id", "pet_id", "cancellation_reason")
    so = sources.service_orders.select("order_id", "store_nbr")
    rows = appts.join(wo, "work_order_id", "inner").join(so, "order_id", "inner")
    lead = (epoch_seconds("scheduled_start") - epoch_seconds("created_at")) / F.lit(3600.0)
    rows = rows.select(
        "appointment_id",
        "pet_id",
        "store_nbr",
        "scheduled_start",
        channel_group("channel").alias("channel_group"),
        F.log1p(F.greatest(F.coalesce(lead, F.lit(0.0)), F.lit(0.0))).alias("lead_hours_log"),
        walk_in_flag("scheduled_start", "created_at").cast("double").alias("walk_in"),
        no_show_flag("status", "cancellation_reason").cast("double").alias("label"),
    )
    with_pet = rows.where(F.col("pet_id").isNotNull() & F.col("scheduled_start").isNotNull())
    known = F.col("scheduled_start") < instant_lit(cutoff)
    earlier = Window.partitionBy("pet_id").orderBy("scheduled_start", "appointment_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_pet = with_pet.select(
        "appointment_id",
        F.count(F.when(known, 1)).over(earlier).cast("double").alias("pet_prior_appointments"),
        F.coalesce(F.sum(F.when(known, F.col("label"))).over(earlier), F.lit(0.0)).alias("pet_prior_no_shows"),
    )
    out = rows.join(with_pet, "appointment_id", "left").join(pet_history(sources, cutoff), "pet_id", "left")
    counted = ["pet_prior_appointments", "pet_prior_no_shows", "pet_past_visits", "pet_past_missed", "pet_restricted"]
    out = out.fillna(0.0, counted)
    return out.withColumns({
        "pet_prior_rate": F.col("pet_prior_no_shows") / F.greatest("pet_prior_appointments", F.lit(1.0)),
        "pet_past_rate": F.col("pet_past_missed") / F.greatest("pet_past_visits", F.lit(1.0)),
    })


def with_store_rates(rows: DataFrame, train: DataFrame, trained: bool = False) -> DataFrame:
    """Adds store_rate, learned from ``train``; ``trained`` says that ``rows`` are those, and leaves out each one's own label."""
    overall = train.agg(F.avg("label").alias("p")).first()["p"] or 0.0
    stores = train.groupBy(F.col("store_nbr").alias("_store")).agg(F.sum("label").alias("_missed"), F.count(F.lit(1)).alias("_n"))
    own, one = (F.col("label"), 1) if trained else (F.lit(0.0), 0)
    rate = (F.col("_missed") - own + STORE_PRIOR * overall) / (F.col("_n") - one + STORE_PRIOR)
    joined = rows.join(stores, F.col("store_nbr").eqNullSafe(F.col("_store")), "left")
    return joined.withColumn("store_rate", F.coalesce(rate, F.lit(overall))).drop("_store", "_missed", "_n")


def fit_no_show_model(train: DataFrame) -> PipelineModel:
    """A fitted pipeline: channel encoding, feature vector, logistic regression.

    It is saved and read back: a model fresh from its training refers to the session, which
    can't be sent to tasks once a job of that session has observed metrics.
    """
    indexer = StringIndexer(inputCol="channel_group", outputCol="channel_idx", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["channel_idx"], outputCols=["channel_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["channel_vec", *FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    path = fresh_dir(train.sparkSession, "no-show-model")
    Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train).save(path)
    return PipelineModel.load(path)


def score_upcoming(sources: Sources, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Fits the model on appointments before ``cutoff`` and scores those from ``cutoff`` on."""
    feats = appointment_features(sources, cutoff)
    bound = instant_lit(cutoff)
    # Each fitting pass reads the training rows again.
    train = feats.where(F.col("scheduled_start") < bound).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        upcoming = with_store_rates(feats.where(F.col("scheduled_start") >= bound), train)
        rated = with_store_rates(train, train, trained=True).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            scored = fit_no_show_model(rated).transform(upcoming)
        finally:
            rated.unpersist()
    finally:
        train.unpersist()
    return scored.select(
        "appointment_id",
        "store_nbr",
        "channel_group",
        F.round(F.expm1("lead_hours_log"), 2).alias("lead_hours"),
        F.col("pet_prior_appointments").cast("long").alias("pet_prior_appointments"),
        F.col("pet_prior_no_shows").cast("long").alias("pet_prior_no_shows"),
        F.col("pet_past_missed").cast("long").alias("pet_past_missed"),
        vector_to_array("probability")[1].alias("no_show_probability"),
    )


def no_show_propensity(spark: SparkSession, source_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Chance of a no-show for every appointment starting at or after the cut-off."""
    return score_upcoming(Sources(spark, source_dir), cutoff)
