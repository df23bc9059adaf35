"""Names for what a stream writes, unique to its checkpoint."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def batch_name(spark: SparkSession, checkpoint: str, prefix: str, batch_id: int) -> str:
    """`prefix`, the id that Spark keeps in the checkpoint, and the batch's number.

    A restarted stream keeps its id, so a repeated batch replaces its own rows; another
    stream, or one whose checkpoint was lost, has another id and replaces nothing.
    """
    own = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]
    return f"{prefix}-{own}-{batch_id:08d}"
