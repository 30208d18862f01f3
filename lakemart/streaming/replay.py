"""Replay historical rows through a streaming job in arrival order."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.functions.times import timestamp_ntz_literal
from lakemart.plans.replay import QUARTER_CLOSES
from lakemart.runtime import run_concurrently, new_scratch_path
from lakemart.sources.files import Folder


def replay(
    df: DataFrame, arrival_column: str, job: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Feed `df` to `job` as a file stream, split into batches at the quarter closes.

    The job processes the first batch and stops. It is then restarted and processes the backlog
    in two more batches.
    """
    spark = df.sparkSession
    inbox = Folder(spark, new_scratch_path(spark, "inbox"))
    by_first_close, by_second_close = (
        F.col(arrival_column) <= timestamp_ntz_literal(close)
        for close in QUARTER_CLOSES[:2]
    )
    filters_by_phase = {
        "before-stop": [by_first_close],
        "after-stop": [by_second_close & ~by_first_close, ~by_second_close],
    }

    def stage_files(phase: str) -> None:
        for batch_filter in filters_by_phase[phase]:
            df.where(batch_filter).write.mode("append").parquet(
                f"{inbox.path}/_{phase}"
            )

    run_concurrently(spark, [partial(stage_files, phase) for phase in filters_by_phase])
    for phase, batch_filters in filters_by_phase.items():
        inbox.publish(f"_{phase}", phase)
        file_count = len(Folder(spark, f"{inbox.path}/{phase}").names())
        reader = spark.readStream.schema(df.schema).options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=math.ceil(file_count / len(batch_filters)),
        )
        job(reader.parquet(inbox.path)).awaitTermination()
