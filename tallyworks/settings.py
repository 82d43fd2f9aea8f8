"""Session settings for performance tuning and the report location. They never affect results."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.tallyworks.broadcastBytes"
REPORT_DIR = "spark.tallyworks.reportDir"
SMALL_INPUT_BYTES = "spark.tallyworks.smallInputBytes"
TASK_ROWS = "spark.tallyworks.taskRows"

# Number of active ``unless_set`` blocks using each temporary default, by session and config key.
_CONF_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_CONF_LOCK = threading.Lock()


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def get_report_dir(spark: SparkSession) -> str | None:
    """Return the directory for model evaluation reports, if set."""
    return spark.conf.get(REPORT_DIR, None)


def get_small_input_bytes(spark: SparkSession) -> int:
    """Return the on-disk size up to which an input is not worth sampling, measuring or materializing."""
    return int(spark.conf.get(SMALL_INPUT_BYTES, str(8 * 1024 * 1024)))


def get_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may process before the key is split."""
    return int(spark.conf.get(TASK_ROWS, "200000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply ``defaults`` to the Spark config keys that the caller has not set, for the duration of the block."""
    with _CONF_LOCK:
        managed_keys = [
            key
            for key in defaults
            if _CONF_REF_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, defaults[key])
            _CONF_REF_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _CONF_LOCK:
            for key in managed_keys:
                _CONF_REF_COUNTS[spark, key] -= 1
                if not _CONF_REF_COUNTS[spark, key]:
                    del _CONF_REF_COUNTS[spark, key]
                    spark.conf.unset(key)
