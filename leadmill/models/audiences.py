"""Segment contacts into marketing audiences by the types of content they engage with."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.fields import DATASHEET, INQUIRY, QUOTATION, WHITEPAPER
from leadmill.sources.master import distinct_leads
from leadmill.sources.tables import read_table
from leadmill.storage.scratch import stage, stage_with_metrics

COUNTED_TYPES = {
    "datasheets": DATASHEET,
    "whitepapers": WHITEPAPER,
    "quotations": QUOTATION,
    "inquiries": INQUIRY,
}
SEED = 7
# Training converges once no centroid moves further than this. On the log scale, that is about 1% of a count.
TOLERANCE = 0.01


def engagement_clusters(
    spark: SparkSession, input_dir: str, *, audiences: int = 6
) -> DataFrame:
    """Cluster contacts by their log-transformed lead counts per source type; audience 0 is the least engaged.

    Most contacts share a few count vectors, so k-means runs on the distinct points, weighted by number of contacts.
    """
    leads = distinct_leads(read_table(spark, input_dir, "master_leads"), "source_type")
    counts = [
        F.count_if(F.col("source_type") == source_type).alias(name)
        for name, source_type in COUNTED_TYPES.items()
    ]
    contacts = stage(leads.groupBy("email").agg(*counts))
    points = stage_with_metrics(
        contacts.groupBy(*COUNTED_TYPES).count().sortWithinPartitions(*COUNTED_TYPES)
    )
    if points.count < 2:
        return contacts.withColumn("audience", F.lit(0))
    vectors = points.rows.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, COUNTED_TYPES)))
    )
    model = KMeans(k=audiences, weightCol="count", seed=SEED, tol=TOLERANCE).fit(
        vectors
    )
    return contacts.withColumn(
        "audience", _nearest_centroid(sorted(model.clusterCenters(), key=sum))
    )


def _nearest_centroid(centroids: list) -> Column:
    def squared_distance(centroid) -> Column:
        return F.expr(
            " + ".join(
                f"pow(log1p({name}) - {coord:.17e}, 2)"
                for name, coord in zip(COUNTED_TYPES, centroid)
            )
        )

    distances = F.array(*map(squared_distance, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
