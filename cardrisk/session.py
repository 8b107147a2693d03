"""SparkSession setup and recommended configuration for this library's jobs."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing a call site per column slows down query plan construction in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_conf_lock = threading.RLock()


def get_spark_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Jobs also work with any other session, in any time zone."""
    settings = RECOMMENDED_CONF | dict(overrides or {})
    return SparkSession.builder.appName("cardrisk").config(map=settings).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. Streaming queries started in the block retain them."""
    with _conf_lock:
        previous_conf = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
