"""K-means clustering of patients by lab values and of questions by topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, log1p, when

from carestrata.domain import LAB_TESTS
from carestrata.functions.labs import has_standard_unit
from carestrata.functions.patients import tokenize_id
from carestrata.functions.vectors import is_valid_vector
from carestrata.operators.kmeans import run_kmeans
from carestrata.retrieval.search import SERVICE_DIMENSIONS
from carestrata.sources.scratch import materialize


def cluster_lab_profiles(latest_labs: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster patients with a complete standard panel by their log-transformed lab values."""
    log_value = log1p("result_value")
    vector = array(
        *(F.max(when(col("test_name") == t.name, log_value)) for t in LAB_TESTS)
    )
    profiles = materialize(
        latest_labs.filter(has_standard_unit(col("test_name"), col("unit")))
        .groupBy("patient_id_raw")
        .agg(vector.alias("vector"))
        .filter(is_valid_vector(col("vector"), len(LAB_TESTS)))
        .select(tokenize_id(col("patient_id_raw")).alias("patient_token"), "vector")
    )
    return run_kmeans(profiles, "patient_token", num_clusters).select(
        "patient_token", col("cell").alias("cluster_id"), "distance"
    )


def cluster_questions(
    questions: DataFrame, num_topics: int = 20, dimensions: int = SERVICE_DIMENSIONS
) -> DataFrame:
    """Cluster questions into topics, skipping those without a valid embedding."""
    valid_questions = questions.filter(is_valid_vector(col("embedding"), dimensions))
    points = valid_questions.select("question_id", col("embedding").alias("vector"))
    return run_kmeans(points, "question_id", num_topics).select(
        "question_id", col("cell").alias("topic_id"), "distance"
    )
