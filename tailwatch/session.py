"""Spark session setup for the CLI. Library functions work with any session."""

from pyspark.sql import SparkSession

# Applied only to keys that the cluster configuration does not set.
_DEFAULT_CONF = {
    # Flight files are tiny. Spark's default 4 MB open cost would limit each task to 32 files.
    "spark.sql.files.openCostInBytes": "256k",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("tailwatch").config(map=conf or {})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
