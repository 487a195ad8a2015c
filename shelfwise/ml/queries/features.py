"""Feature engineering queries on the labelled points."""

from __future__ import annotations

from pyspark.ml import PipelineModel, feature
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    lit,
    min_by,
    nullifzero,
    sort_array,
    struct,
    transform,
    unwrap_udt,
)

from shelfwise.functions import not_null
from shelfwise.functions.arrays import is_finite_vector, total
from shelfwise.functions.numeric import finite_or_null
from shelfwise.ml import decomposition, preprocessing
from shelfwise.ml.linalg import project
from shelfwise.ml.neighbours import nearest_neighbours
from shelfwise.ml.statistics import score_features
from shelfwise.ml.training import as_vectors
from shelfwise.sources.tables import (
    EMBEDDING_SIZE,
    N_FEATURES,
    read_complete_points,
    read_table,
)
from shelfwise.workspace import publishing, store


def hashed_features(
    spark: SparkSession, data_dir: str, width: int = 2**18
) -> DataFrame:
    """Encode each point's categorical columns and weight as a fixed-width sparse vector using feature hashing."""
    categorical_cols = ["segment", "hour_of_day", "observed"]
    hasher = feature.FeatureHasher(
        numFeatures=width,
        inputCols=[*categorical_cols, "weight"],
        categoricalCols=categorical_cols,
        outputCol="hashed",
    )
    points = read_table(spark, data_dir, "labeled_points").withColumn(
        "weight", nullifzero(finite_or_null("weight"))
    )
    sparse = unwrap_udt("hashed")
    return hasher.transform(points).select(
        "point_id",
        sparse["indices"].alias("slots"),
        sparse["values"].alias("amounts"),
        total(sparse["values"]).alias("total"),
    )


def feature_scaling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply four scalers to the feature vectors and save the fitted statistics for use on new data."""
    points = read_complete_points(spark, data_dir).select("point_id", "features")
    with publishing(spark, output, "scalers") as folder:
        scaler_stats = store(preprocessing.fit_scalers(points), folder, "statistics")
    return preprocessing.scale_features(points, scaler_stats).drop("features")


def feature_binning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bin the fourth feature by threshold, fixed buckets and terciles, and save the tercile cut points."""
    points = read_table(spark, data_dir, "labeled_points").withColumn(
        "x", finite_or_null(get("features", 3))
    )
    with publishing(spark, output, "bins") as folder:
        terciles = store(
            preprocessing.fit_quantile_cuts(points, "x", 3), folder, "cut_points"
        )
    x = col("x")
    return points.withColumn("terciles", terciles.scalar()).select(
        "point_id",
        (x > 0.5).cast("int").alias("above"),
        preprocessing.bin_number(x, lit([-0.5, 0.0, 0.5])).alias("bucket"),
        preprocessing.bin_number(x, col("terciles")).alias("tercile"),
    )


def feature_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing targets, durations and weights with their mean, median and mode, respectively."""
    strategies = {"target": "mean", "duration": "median", "weight": "mode"}
    points = read_table(spark, data_dir, "labeled_points").select(
        "point_id", *strategies
    )
    with publishing(spark, output, "imputation") as folder:
        fill_values = store(
            preprocessing.fit_fill_values(points, strategies), folder, "fill_values"
        )
    return preprocessing.fill_missing(points, fill_values)


def category_design_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    formula: str = "label ~ segment + hour_of_day + features",
) -> DataFrame:
    """Build the design matrix for `formula` from the complete points, one-hot encoding categorical columns."""
    parsed = preprocessing.Formula.parse(formula)
    complete_points = read_complete_points(spark, data_dir).filter(
        not_null(*parsed.terms)
    )
    points = complete_points.select("point_id", parsed.label, *parsed.terms)
    with publishing(spark, output, "categories") as folder:
        category_indexes = {
            name: store(preprocessing.fit_categories(points, name), folder, name)
            for name in parsed.categories(points)
        }
    encoded_cols = [
        column for name in category_indexes for column in (f"{name}_index", name)
    ]
    design_df = preprocessing.design_matrix(points, parsed, category_indexes)
    return design_df.select("point_id", *encoded_cols, parsed.label, "design")


def vector_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply L1 normalisation, elementwise scaling, DCT, cubic expansion and feature crosses to each vector."""
    stages = [
        feature.Normalizer(p=1.0, inputCol="features", outputCol="unit_l1"),
        feature.ElementwiseProduct(
            scalingVec=Vectors.dense(range(N_FEATURES)),
            inputCol="features",
            outputCol="weighted",
        ),
        feature.DCT(inputCol="features", outputCol="cosine"),
        feature.VectorSlicer(
            indices=[0, 1], inputCol="features", outputCol="first_two"
        ),
        feature.PolynomialExpansion(
            degree=3, inputCol="first_two", outputCol="polynomial"
        ),
    ]
    feature_crosses = [
        col("features")[i] * col("features")[j] for i in (0, 1, 2) for j in (3, 4, 5)
    ]
    points = read_complete_points(spark, data_dir).withColumn(
        "crossed", array(*feature_crosses)
    )
    array_cols = [
        vector_to_array(col(name)).alias(name)
        for name in ("unit_l1", "weighted", "cosine", "polynomial")
    ]
    transformed = (
        PipelineModel(stages)
        .transform(as_vectors(points))
        .select("point_id", *array_cols, "crossed")
    )
    return transformed.withColumn(
        "cosine", transform("cosine", lambda x: F.round(x, 9))
    )


def feature_selection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_variance: float = 8,
    max_categories: int = 10,
) -> DataFrame:
    """Score each feature and save vectors reduced to the features with high variance or the highest F-value."""
    points = read_complete_points(spark, data_dir).filter(not_null("class_label"))
    with publishing(spark, output, "feature-selection") as folder:
        scores = store(score_features(points, "class_label"), folder, "scores")
        top_feature = scores.filter(not_null("f_value")).agg(
            min_by("feature", struct(-col("f_value"), "feature"))
        )
        flagged = scores.select(
            "feature",
            "variance",
            "distinct_values",
            (col("distinct_values") <= max_categories).alias("categorical"),
            "f_value",
            (col("variance") > min_variance).eqNullSafe(True).alias("high_variance"),
            col("feature").eqNullSafe(top_feature.scalar()).alias("best"),
        )
        selected = (
            flagged.filter("high_variance OR best")
            .agg(sort_array(collect_list("feature")))
            .scalar()
        )
        reduced = transform(
            "chosen", lambda position: col("features")[position - 1]
        ).alias("features")
        store(
            points.withColumn("chosen", selected).select("point_id", reduced),
            folder,
            "reduced_vectors",
        )
    return flagged


def principal_components(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 3
) -> DataFrame:
    """Project each vector onto the top `k` principal components and include their explained variance ratios."""
    points = read_complete_points(spark, data_dir)
    components = decomposition.fit_principal_components(
        points, "features", N_FEATURES, k
    )
    with publishing(spark, output, "principal-components") as folder:
        store(
            components.to_table(spark, "explained", "direction"), folder, "components"
        )
    return points.filter(lit(len(components.strengths) > 0)).select(
        "point_id",
        project("features", components.directions).alias("projection"),
        lit(components.strengths).alias("explained"),
    )


def singular_value_decomposition(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 5
) -> DataFrame:
    """Return the embeddings' top `k` singular values and right singular vectors, and also save the left vectors."""
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding", EMBEDDING_SIZE)
    )
    svd = decomposition.fit_singular_vectors(embeddings, "embedding", EMBEDDING_SIZE, k)
    with publishing(spark, output, "singular-vectors") as folder:
        left_vector = decomposition.left_singular_vector("embedding", svd).alias(
            "left_vector"
        )
        store(embeddings.select("vec_id", left_vector), folder, "left_vectors")
        return store(
            svd.to_table(spark, "singular_value", "right_vector"),
            folder,
            "right_vectors",
        )


def nearest_points(
    spark: SparkSession, data_dir: str, k: int = 2, radius: float = 1.5
) -> DataFrame:
    """Find up to `k` approximate nearest neighbours within `radius` of each feature vector."""
    points = read_complete_points(spark, data_dir).select(
        col("point_id").alias("id"), "features"
    )
    return nearest_neighbours(points, k, radius).withColumnRenamed("id", "point_id")
