"""Repartitioning to increase parallelism for small inputs."""

import math

from pyspark.sql import DataFrame

from wagemill.storage import files

# Typical size of a Parquet row group, the smallest unit of a file that can be assigned to a task.
ROW_GROUP_BYTES = 128 << 20


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before file decoding, which costs far more than the shuffle.

    Shuffles only if the input files have enough row groups for at most half the cores.
    Larger inputs are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    row_groups = sum(
        math.ceil(size / ROW_GROUP_BYTES)
        for size in files.input_file_sizes(df, at_most=cores // 2)
    )
    return df.repartition(cores) if 0 < row_groups <= cores // 2 else df
