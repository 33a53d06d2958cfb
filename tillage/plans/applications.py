"""Application jobs: current versions, validation, assessment and the approval model.

Each public function takes ``(spark, root)``, where ``root`` is the folder that
holds the input tables, and returns a DataFrame. The assessment is one lazy
plan: after the single shuffle that picks current versions, validation, model
scoring, rules and formatting are projections in the same stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage import schemas, settings
from tillage.functions import formatting as fmt
from tillage.functions import rules
from tillage.operators import applications as apps
from tillage.operators import forest, models
from tillage.operators.drift import largest_distances, value_counts
from tillage.operators.runs import log_runs, logged_model, read_runs, run_record
from tillage.plans import store

FORM_COLUMNS = ("application_id",) + settings.FORM_FIELDS
APPROVAL_EXPERIMENT = "loan_approval"
APPROVAL_JOB = "approval_forest"
APPROVAL_PARAMS = {"numTrees": 50, "maxDepth": 8, "seed": 42}


# ---------------------------------------------------------------- inputs


def current(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every application (latest ``ingested_at``)."""
    path = f"{root.rstrip('/')}/loan_applications.parquet"
    return apps.current_applications(spark.read.schema(schemas.APPLICATIONS).parquet(path))


def validated(spark: SparkSession, root: str) -> DataFrame:
    return apps.validate_applications(current(spark, root))


def valid_current(spark: SparkSession, root: str) -> DataFrame:
    return validated(spark, root).where(F.col("is_valid"))


# ---------------------------------------------------------------- assessment


def assessment(df: DataFrame) -> DataFrame:
    """Decision, tier, band, reasons, actions, display texts and explanation per row.

    ``df`` carries the form fields, ``is_valid`` and the model outputs
    ``prediction``, ``p_reject`` and ``p_approve``. Rules and texts apply to
    the row's own values; invalid rows get status 'Error' and no tier.
    """
    out = apps.key_figures(df).withColumns(
        {
            "status": rules.status("prediction", "is_valid"),
            "confidence": rules.confidence("prediction", "p_reject", "p_approve", "is_valid"),
        }
    )
    out = out.withColumn("tier", rules.tier())
    out = out.withColumn("band", rules.credit_band())
    out = out.withColumn(
        "reasons", F.when(F.col("status") == "Rejected", rules.rejection_reasons())
    )
    out = out.withColumn("actions", F.when(F.col("reasons").isNotNull(), rules.recommendations()))
    out = out.withColumns(
        {
            "actions_text": F.array_join("actions", "\n"),
            "income_text": fmt.money("income_annum"),
            "loan_text": fmt.money("loan_amount"),
            "assets_text": fmt.money("total_assets"),
            "ratio_text": fmt.ratio("ratio"),
            "confidence_text": fmt.percent("confidence"),
        }
    )
    # Given as an expression, the income is only formatted for rows whose text states it.
    return out.withColumn("explanation", rules.explanation(income_text=fmt.money("income_annum")))


def scoring_inputs(df: DataFrame) -> DataFrame:
    """Model inputs ``f_<feature>`` for every row; invalid rows use the form defaults.

    Their result is masked to 'Error' afterwards, which keeps valid and invalid
    rows in one pass instead of splitting and re-unioning the table.
    """
    valid = F.coalesce(F.col("is_valid"), F.lit(False))

    def field(name: str):
        default = F.lit(settings.FORM_DEFAULTS[name]).cast(df.schema[name].dataType)
        return F.when(valid, F.col(name)).otherwise(default)

    inputs = {
        "f_education": apps.app_fn.education_code(field("education")).cast("double"),
        "f_self_employed": apps.app_fn.self_employed_code(field("employment")).cast("double"),
    }
    for name in settings.APPLICATION_FEATURES[2:]:
        inputs[f"f_{name}"] = field(name).cast("double")
    return df.withColumns(inputs)


# ---------------------------------------------------------------- approval model


def approval_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid, labelled current applications with model inputs, stored once."""

    def build() -> DataFrame:
        rows = valid_current(spark, root).where(F.col("approved").isNotNull())
        return apps.model_inputs(rows).select("application_id", "approved", *apps.MODEL_INPUTS)

    return store.stored_table(spark, root, "approval_training_rows", build, store.APPLICATION_TABLES)


def _is_holdout(key: str = "application_id"):
    return F.col(key) % settings.HOLDOUT_MODULUS == 0


def approval_model(spark: SparkSession, root: str) -> tuple[str, int]:
    """Train the approval forest on the present input, unless a logged run has done so.

    Returns the saved model's path and the training row count.
    """
    version = store.input_version(spark, root, store.APPLICATION_TABLES)
    runs = read_runs(spark, runs_path(spark, root))
    known = logged_model(runs, APPROVAL_JOB, version, APPROVAL_PARAMS)
    if known:
        return known["model_path"], int(known["params"]["training_rows"])
    rows = approval_training_rows(spark, root)
    learned = rows.where(~_is_holdout())
    training_rows = learned.count()
    model = models.train_forest(
        models.stable_order(learned, "application_id", alike="f_cibil_score"),
        apps.MODEL_INPUTS, "approved", **APPROVAL_PARAMS, cacheNodeIds=models.node_ids_fit(training_rows),
    )
    path = store.new_path_for(spark, root, "models", APPROVAL_JOB)
    models.save_model(model, path)
    held = models.predict(rows.where(_is_holdout()), model)
    metrics = models.evaluate(held, "approved").first().asDict()
    record = run_record(
        spark, APPROVAL_EXPERIMENT, "random_forest",
        {**APPROVAL_PARAMS, "training_rows": training_rows, "features": 11,
         "job": APPROVAL_JOB, "input": version},
        metrics, path,
    )
    log_runs(spark, record, runs_path(spark, root))
    return path, training_rows


def stored_approval_model(spark: SparkSession, root: str) -> str:
    """Path of the newest saved approval model; one is trained only where there is none yet."""
    known = logged_model(read_runs(spark, runs_path(spark, root)), APPROVAL_JOB)
    return known["model_path"] if known else approval_model(spark, root)[0]


def runs_path(spark: SparkSession, root: str) -> str:
    return store.path_for(spark, root, "runs")


def approval_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Held-out applications (id mod 7 = 0) with label, prediction and p_approve."""
    path, _ = approval_model(spark, root)
    model = models.load_model(path)
    rows = approval_training_rows(spark, root).where(_is_holdout())
    return models.predict(rows, model)


# ---------------------------------------------------------------- jobs


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    return apps.apply_defaults(current(spark, root)).select(*FORM_COLUMNS)


def validate_applications(spark: SparkSession, root: str) -> DataFrame:
    return validated(spark, root).select("application_id", "violations", "is_valid")


def quarantine_invalid_applications(spark: SparkSession, root: str) -> DataFrame:
    """Write invalid current applications, with reasons, to their own table."""

    def build() -> DataFrame:
        return validated(spark, root).where(~F.col("is_valid")).select(
            "application_id", "violations", "district_code", "channel", "ingested_at"
        )

    return store.stored_table(spark, root, "applications_quarantine", build, store.APPLICATION_TABLES)


def violation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Failing applications per channel and field (map-side combined before the shuffle)."""
    return (
        validated(spark, root)
        .select("channel", F.explode("violations").alias("field"))
        .groupBy("channel", "field")
        .agg(F.count("*").alias("applications"))
    )


def encode_categoricals(spark: SparkSession, root: str) -> DataFrame:
    return apps.encode_categoricals(current(spark, root)).select(
        "application_id", F.col("education_code").alias("education"), "self_employed"
    )


def decode_categoricals(spark: SparkSession, root: str) -> DataFrame:
    coded = apps.decode_categoricals(apps.encode_categoricals(current(spark, root)))
    return coded.select("application_id", "education_label", "employment_label", "self_employed_text")


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    coded = apps.encode_categoricals(valid_current(spark, root))
    return apps.assemble_features(coded).select("application_id", "features")


def loan_to_income(spark: SparkSession, root: str) -> DataFrame:
    return apps.key_figures(current(spark, root)).select("application_id", "ratio")


def total_assets(spark: SparkSession, root: str) -> DataFrame:
    return apps.key_figures(current(spark, root)).select("application_id", "total_assets")


def train_approval_model(spark: SparkSession, root: str) -> DataFrame:
    return approval_holdout(spark, root).select(
        "application_id", "approved", "prediction", "p_approve"
    )


def approval_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    _, training_rows = approval_model(spark, root)
    scored = models.evaluate(approval_holdout(spark, root), "approved")
    return scored.select(
        F.lit(training_rows).cast("bigint").alias("training_rows"),
        F.lit(len(settings.APPLICATION_FEATURES)).cast("int").alias("features"),
        "n", "accuracy", "f1", "f1_weighted", "r2",
    )


def predict_applications(spark: SparkSession, root: str) -> DataFrame:
    model = models.load_model(stored_approval_model(spark, root))
    rows = apps.model_inputs(valid_current(spark, root))
    return models.predict(rows, model).select("application_id", "prediction", "p_reject", "p_approve")


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    model = models.load_model(stored_approval_model(spark, root))
    return models.feature_importances(spark, model, settings.APPLICATION_FEATURES)


def save_and_reload_model(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the stored model and of a copy saved and loaded back, side by side."""
    model = models.load_model(stored_approval_model(spark, root))
    copy_path = store.new_path_for(spark, root, "models", "approval_forest_copy")
    models.save_model(model, copy_path)
    loaded = models.load_model(copy_path)
    rows = apps.model_inputs(valid_current(spark, root))
    first = models.predict(rows, model).withColumnsRenamed(
        {"prediction": "prediction_saved", "p_approve": "p_approve_saved"}
    ).drop("p_reject")
    both = models.predict(first, loaded).withColumnsRenamed(
        {"prediction": "prediction_loaded", "p_approve": "p_approve_loaded"}
    )
    return both.select(
        "application_id", "prediction_saved", "p_approve_saved", "prediction_loaded", "p_approve_loaded"
    )


def rejected_with_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Valid applications the trained model rejects, with confidence and reasons."""
    model = models.load_model(stored_approval_model(spark, root))
    scored = models.predict(apps.model_inputs(valid_current(spark, root)), model)
    assessed = assessment(scored)
    return assessed.where(F.col("status") == "Rejected").select(
        "application_id", "status", "confidence", "reasons"
    )


ASSESSMENT_COLUMNS = (
    "application_id", "is_valid", "violations", "status", "confidence", "tier", "explanation",
    "income_annum", "loan_amount", "cibil_score", "total_assets", "ratio",
)


def assess_applications(df: DataFrame, model) -> DataFrame:
    """Assess validated applications with a loaded model; one pass, no extra shuffle."""
    scored = models.predict(scoring_inputs(df), model)
    return assessment(scored)


def assess_applications_batch(spark: SparkSession, root: str) -> DataFrame:
    """Assess every current application and write the assessment table."""
    path = stored_approval_model(spark, root)

    def build() -> DataFrame:
        model = models.load_model(path)
        return assess_applications(validated(spark, root), model).select(*ASSESSMENT_COLUMNS)

    return store.stored_table(spark, root, "assessments", build, store.APPLICATION_TABLES, made_with=path)


def district_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Intake quality per district: applications, invalid ones, valid ones a risk rule flags,
    labelled ones and their approved share.

    One hash aggregate; partial aggregation before the shuffle keeps a hot
    district to one row per map task.
    """
    rows = apps.key_figures(validated(spark, root))
    flagged = (
        (F.col("cibil_score") < settings.MIN_CREDIT_SCORE)
        | (F.col("ratio") > settings.MAX_LOAN_TO_INCOME)
        | (F.col("income_annum") < settings.MIN_INCOME)
    )
    return rows.groupBy("district_code").agg(
        F.count("*").alias("applications"),
        F.count_if(~F.col("is_valid")).alias("invalid"),
        F.count_if(F.col("is_valid") & F.coalesce(flagged, F.lit(False))).alias("rule_flagged"),
        F.count("approved").alias("labelled"),
        F.avg("approved").alias("approved_share"),
    )


def channel_latency_report(spark: SparkSession, root: str, late_hours: float = 24.0) -> DataFrame:
    """Hours from submission to first arrival for each channel, and the share that came late.

    Corrections arrive later by nature, so only an application's first row counts.
    """
    path = f"{root.rstrip('/')}/loan_applications.parquet"
    first = F.min(F.struct("ingested_at", "submitted_at", "channel")).alias("first")
    arrivals = (
        spark.read.schema(schemas.APPLICATIONS).parquet(path)
        .where(F.col("application_id").isNotNull() & F.col("ingested_at").isNotNull())
        .groupBy("application_id")
        .agg(first)
        .select("first.*")
    )
    micros = F.unix_micros("ingested_at") - F.unix_micros("submitted_at")
    timed = arrivals.withColumn("hours", micros / 3.6e9)
    quantiles = F.percentile_approx("hours", [0.5, 0.9, 0.99], 10_000)
    return (
        timed.groupBy("channel")
        .agg(
            F.count("*").alias("applications"),
            F.avg(F.when(F.col("hours") > late_hours, 1.0).otherwise(0.0)).alias("late_share"),
            quantiles.alias("q"),
        )
        .select(
            "channel", "applications", "late_share",
            *[F.col("q")[i].alias(f"p{p}_hours") for i, p in enumerate((50, 90, 99))],
        )
    )


def smaller_loan_offers(spark: SparkSession, root: str, step: int = settings.LOAN_STEP) -> DataFrame:
    """The largest smaller loan that the stored model would approve, for each one it rejects.

    A forest's answer only changes where one of its trees parts rows by the amount. So the
    largest offered amount up to each such threshold stands for all between it and the next,
    and a few amounts are tried instead of every one.
    """
    path = stored_approval_model(spark, root)
    model = models.load_model(path)
    amount = settings.APPLICATION_FEATURES.index("loan_amount")
    limits = {int(limit // step) * step for limit in forest.thresholds(forest.forest_nodes(spark, path), amount)}
    below = F.floor((F.col("loan_amount") - 1) / step).cast("bigint") * step
    tried = F.array_distinct(F.concat(F.array(below), F.array(*map(F.lit, sorted(limits))).cast("array<bigint>")))
    tried = F.filter(tried, lambda offer: (offer >= step) & (offer < F.col("loan_amount")))
    asked = models.predict(apps.model_inputs(valid_current(spark, root)), model)
    offers = asked.select(
        "application_id", "loan_amount", F.col("prediction").alias("asked"), *apps.MODEL_INPUTS,
        F.explode_outer(F.when(F.col("prediction") == 0, tried)).alias("offer"),
    ).withColumn("f_loan_amount", F.coalesce("offer", "loan_amount").cast("double"))
    approved = F.when(F.col("prediction") == 1, F.col("offer"))
    # Numbers alone, as a struct in their place would have all tried amounts sorted first.
    return (
        models.predict(offers, model)
        .groupBy("application_id", "loan_amount", F.col("asked").alias("prediction"))
        .agg(F.max(approved).alias("offer"), F.max_by("p_approve", approved).alias("p_approve_offer"))
    )


def decision_contributions(spark: SparkSession, root: str) -> DataFrame:
    """How much each input of an application counted for or against approval by the stored model."""
    path = stored_approval_model(spark, root)
    found = forest.Contributions(forest.forest_nodes(spark, path), len(apps.MODEL_INPUTS))
    scored = models.predict(apps.model_inputs(valid_current(spark, root)), models.load_model(path))
    return scored.select(
        "application_id", "prediction", "p_approve", F.lit(found.average).alias("average"),
        found.column(F.array(*apps.MODEL_INPUTS)).alias("contributions"),
    )


def feature_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each month's valid applications are from those the approval model is trained on."""

    def build() -> DataFrame:
        rows = apps.model_inputs(valid_current(spark, root))
        utc = F.to_utc_timestamp("submitted_at", F.current_timezone())
        features = [
            F.struct(F.lit(name).alias("feature"), F.col(f"f_{name}").alias("value"))
            for name in settings.APPLICATION_FEATURES
        ]
        values = rows.select(
            F.trunc(utc, "month").alias("month"),
            (F.col("approved").isNotNull() & ~_is_holdout()).alias("is_baseline"),
            F.inline(F.array(*features)),
        )
        return value_counts(values, "month")

    counts = store.stored_table(spark, root, "application_value_counts", build, store.APPLICATION_TABLES)
    return largest_distances(counts, "month").select("month", "feature", F.col("n").alias("applications"), "drift")
