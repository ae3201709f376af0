"""Models for imputing missing report values, scoring risk, clustering and forecasting.

The three predictors train on the years through ``last_training_year`` and score the later fires.
They hash categorical features and treat null as its own category, so no vocabulary has to be
fitted, and fires with missing or unseen values still get a prediction. Fires with identical features
and label are aggregated into one weighted example, so training cost barely grows with the row count.
"""

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinderlake.functions.arithmetic import total
from cinderlake.functions.dates import julian_to_unix_day, minute_of_day
from cinderlake.functions.geo import has_valid_coordinates
from cinderlake.functions.text import folded, integer, number
from cinderlake.operators.semantic import aggregate
from cinderlake.plans.activity import CELL_KEY, assign_grid_cells
from cinderlake.plans.fires import get_current_fires, days_to_contain, valid_acres
from cinderlake.sources.dataset import load
from cinderlake.sources.tables import create_empty_df
from cinderlake.storage.scratch import materialize

LAST_TRAINING_YEAR = 2021
FORECAST_YEAR = 2019
LARGE_FIRE_ACRES = 100
# Codes 1 to 12 are known causes; 13 means undetermined.
DETERMINED_CAUSES = (1, 12)

HASHED_FEATURES = 512
# Regularization strength: shrink each coefficient as if this many extra fires had shown no effect.
SHRINKAGE_FIRES = 10
# Prior weight, in fires, for smoothing a cell's seasonality towards the global seasonality.
SEASON_PRIOR_FIRES = 12
# Number of cells along the longer side of the grid used for zone clustering.
ZONE_GRID_CELLS = 1440


def predict_causes(
    lines: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Predict the cause of each fire after the training period, using naive Bayes on location, time, size and owner."""
    cause = integer("stat_cause_code")
    training_df, scoring_df = _build_train_and_scoring_sets(
        lines,
        F.when(cause.between(*DETERMINED_CAUSES), cause),
        last_training_year,
        state=folded("state"),
        weekday=F.pmod(julian_to_unix_day(number("discovery_date")), F.lit(7)),
        size=_size_bucket(),
    )
    causes = sorted(
        row.label for row in training_df.select("label").distinct().collect()
    )
    if not causes:
        return create_empty_df(
            lines.sparkSession,
            {"fod_id": "string", "actual_cause": "int", "predicted_cause": "int"},
        )
    indexed_df = training_df.withColumn(
        "label", F.array_position(F.lit(causes), F.col("label")) - 1
    )
    predicted_cause = F.get(F.lit(causes), F.col("prediction").cast("int"))
    predictions = (
        NaiveBayes(smoothing=0.1, weightCol="fires")
        .fit(indexed_df)
        .transform(scoring_df)
    )
    return predictions.select(
        "fod_id",
        F.col("label").alias("actual_cause"),
        predicted_cause.alias("predicted_cause"),
    )


def predict_burning_days(
    lines: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Predict days to containment for each fire after the training period, using ridge regression on log1p(days)."""
    training_df, scoring_df = _build_train_and_scoring_sets(
        lines,
        days_to_contain(),
        last_training_year,
        region=_longitude_bucket(),
        cause=integer("stat_cause_code"),
        size=_size_bucket(),
    )
    fire_count = training_df.agg(total("fires")).first()[0]
    if not fire_count:
        return create_empty_df(
            lines.sparkSession,
            {"fod_id": "string", "actual_days": "double", "predicted_days": "double"},
        )
    regression = LinearRegression(
        solver="normal",
        weightCol="fires",
        regParam=1 / fire_count,
        standardization=False,
    )
    predictions = regression.fit(
        training_df.withColumn("label", F.log1p("label"))
    ).transform(scoring_df)
    predicted_days = F.expm1(F.greatest("prediction", F.lit(0.0)))
    return predictions.select(
        "fod_id",
        F.col("label").alias("actual_days"),
        predicted_days.alias("predicted_days"),
    )


def score_large_fire_risk(
    lines: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Score large-fire probability after the training period, using logistic regression on discovery-time features."""
    training_df, scoring_df = _build_train_and_scoring_sets(
        lines,
        (valid_acres() >= LARGE_FIRE_ACRES).cast("int"),
        last_training_year,
        region=_longitude_bucket(),
        cause=integer("stat_cause_code"),
    )
    fire_count, large_fire_count = training_df.agg(
        total("fires"), total(F.col("label") * F.col("fires"))
    ).first()
    if large_fire_count in (0, fire_count):
        return create_empty_df(
            lines.sparkSession,
            {"fod_id": "string", "is_large": "boolean", "risk": "double"},
        )
    regression = LogisticRegression(
        weightCol="fires",
        regParam=SHRINKAGE_FIRES / fire_count,
        standardization=False,
        maxIter=20,
        tol=1e-4,
    )
    predictions = regression.fit(training_df).transform(scoring_df)
    risk = vector_to_array(F.col("probability"))[1]
    return predictions.select(
        "fod_id", F.col("label").cast("boolean").alias("is_large"), risk.alias("risk")
    )


def _build_train_and_scoring_sets(
    lines: DataFrame, label: Column, last_training_year: int, **features: Column
) -> tuple[DataFrame, DataFrame]:
    """Split fires by year into training and scoring sets with ``label`` and ``features`` columns.

    The training set aggregates labelled fires, with their count in ``fires``. The scoring set has one
    row per later fire. Month, time of day and land owner are always added to the given features.
    """
    features = {
        "month": F.floor(integer("discovery_doy") / 30.6),
        "time_of_day": F.floor(minute_of_day("discovery_time") / 180),
        "land_owner": folded("owner_descr"),
        **features,
    }
    fires = materialize(
        get_current_fires(
            lines, fire_year=integer("fire_year"), label=label, **features
        )
    )
    is_training_year = F.col("fire_year") <= last_training_year
    training_df = aggregate(
        fires.filter(is_training_year & F.isnotnull("label")),
        ["label", *features],
        {"fires": F.count("*")},
    )
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
    categorical_columns = {
        name: F.expr(f"coalesce(CAST({name} AS STRING), '')") for name in features
    }
    return (
        hasher.transform(materialize(training_df).withColumns(categorical_columns)),
        hasher.transform(
            fires.filter(~is_training_year).withColumns(categorical_columns)
        ),
    )


def _size_bucket() -> Column:
    """Bucket fire size on a natural log scale, capped at 3,000 acres."""
    acres = valid_acres()
    return F.floor(F.log(F.when(acres > 3000, 3000).otherwise(acres) + 0.01))


def _longitude_bucket() -> Column:
    return F.floor(number("longitude") / 10)


def assign_planning_zones(silver: DataFrame, max_zones: int = 20) -> DataFrame:
    """Assign each distinct valid location to the nearest of at most ``max_zones`` cluster centres."""
    locations = materialize(
        silver.filter(has_valid_coordinates())
        .select("latitude", "longitude")
        .distinct()
    )
    zone_schema = {
        "zone_id": "int",
        "centre_latitude": "double",
        "centre_longitude": "double",
    }
    candidates = [
        F.expr(
            f"""struct(pow(latitude - {latitude}D, 2) + pow(longitude - {longitude}D, 2) AS distance,
                       {zone_id} AS zone_id, {latitude}D AS centre_latitude, {longitude}D AS centre_longitude)"""
        )
        for zone_id, (latitude, longitude) in enumerate(
            _fit_cluster_centres(locations, max_zones)
        )
    ]
    if not candidates:
        return create_empty_df(
            silver.sparkSession, {**dict(locations.dtypes), **zone_schema}
        )
    assignments = locations.withColumn("nearest", F.array_min(F.array(*candidates)))
    return assignments.select(
        *locations.columns, *(f"nearest.{name}" for name in zone_schema)
    )


def _fit_cluster_centres(locations: DataFrame, max_zones: int) -> list[list[float]]:
    """Bin the locations into a fixed-size grid and fit k-means on the weighted cell centroids."""
    extent = locations.selectExpr(
        "greatest(max(latitude) - min(latitude), max(longitude) - min(longitude))"
    ).first()[0]
    cells = aggregate(
        assign_grid_cells(locations, max(extent or 0, 0.01) / ZONE_GRID_CELLS),
        CELL_KEY,
        {
            "centroid": F.array(F.avg("latitude"), F.avg("longitude")),
            "places": F.count("*"),
        },
    )
    cells = materialize(cells.sortWithinPartitions(*CELL_KEY))
    if len(first_cells := cells.take(max_zones + 1)) <= max_zones:
        return sorted(cell.centroid for cell in first_cells)
    k_means = KMeans(
        k=max_zones, weightCol="places", tol=extent / ZONE_GRID_CELLS, seed=0
    )
    model = k_means.fit(
        cells.withColumn("features", array_to_vector(F.col("centroid")))
    )
    return sorted(centre.tolist() for centre in model.clusterCenters())


def forecast_months(
    silver: DataFrame, year: int = FORECAST_YEAR, cell_size_degrees: float = 8
) -> DataFrame:
    """Return actual and forecast counts of new fires for each grid cell and month of ``year``.

    The forecast is the cell's mean annual count in earlier years, distributed across months by its
    seasonality. Cells with few fires are smoothed heavily towards the global seasonality.
    """
    fires = assign_grid_cells(
        silver.filter(F.year("discovery_date") <= year), cell_size_degrees
    )
    month = F.trunc("discovery_date", "month").alias("month")
    counts = aggregate(fires, [*CELL_KEY, month], {"fires": F.count_distinct("fod_id")})
    is_historical = F.year("month") < year
    is_same_month = F.month("month") == F.col("month_no")
    monthly_stats = aggregate(
        counts.withColumn("month_no", F.expr("explode(sequence(1, 12))")),
        [*CELL_KEY, "month_no"],
        {
            "actual_fires": total(
                F.when(~is_historical & is_same_month, F.col("fires"))
            ),
            "past_in_month": total(
                F.when(is_historical & is_same_month, F.col("fires"))
            ),
            "past": total(F.when(is_historical, F.col("fires"))),
            "first_year": F.year(F.min("month")),
        },
    ).filter("past > 0")
    month_window = Window.partitionBy("month_no")
    global_share = F.sum("past_in_month").over(month_window) / F.sum("past").over(
        month_window
    )
    smoothed_share = (F.col("past_in_month") + SEASON_PRIOR_FIRES * global_share) / (
        F.col("past") + SEASON_PRIOR_FIRES
    )
    annual_mean = F.col("past") / (year - F.min("first_year").over(month_window))
    return monthly_stats.select(
        *CELL_KEY,
        F.make_date(F.lit(year), F.col("month_no"), F.lit(1)).alias("forecast_month"),
        "actual_fires",
        (annual_mean * smoothed_share).alias("predicted_fires"),
    )


def cause_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a cause for each recently reported fire, including those with an undetermined cause."""
    return predict_causes(load(spark, data_dir, "fire_reports"))


def containment_days_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days to containment for each recently reported fire, for use in imputing missing values."""
    return predict_burning_days(load(spark, data_dir, "fire_reports"))


def large_fire_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability, at discovery, that each recently reported fire reaches 100 acres."""
    return score_large_fire_risk(load(spark, data_dir, "fire_reports"))


def ignition_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archived fire locations into twenty planning zones."""
    return assign_planning_zones(load(spark, data_dir, "fire_archive"))


def monthly_fire_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional monthly forecast for the last archived year alongside the actual counts."""
    return forecast_months(load(spark, data_dir, "fire_archive"))
