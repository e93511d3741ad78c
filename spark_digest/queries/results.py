"""Output locations for queries that write artifacts, such as models or exports."""

import logging

from pyspark.sql import SparkSession

from spark_digest.plans.lineage import new_work_folder

RESULTS_SETTING = "spark.digest.resultsFolder"

logger = logging.getLogger(__name__)


def results_folder(spark: SparkSession, query_name: str) -> str:
    """Return the ``query_name`` subfolder of the session's ``spark.digest.resultsFolder``.

    If the setting is missing, fall back to a scratch folder. The output is then temporary,
    like the run's checkpoints.
    """
    if base_folder := spark.conf.get(RESULTS_SETTING, None):
        return f"{base_folder.rstrip('/')}/{query_name}"
    scratch = new_work_folder(spark, query_name)
    logger.warning(
        "Set %s to keep what %s saves; it goes to %s",
        RESULTS_SETTING,
        query_name,
        scratch,
    )
    return scratch
