"""SparkSession setup for the CLI. Library functions use the session passed by the caller."""

from pyspark.sql import SparkSession

_DEFAULT_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def start_session(app_name: str) -> SparkSession:
    """Start a session with the Spark UI disabled, applying defaults for keys that the cluster does not set."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    cluster_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_CONF.items():
        if not cluster_conf.contains(key):
            spark.conf.set(key, value)
    return spark
