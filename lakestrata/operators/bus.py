"""The bus matrix: which business process uses which shared dimension, and how well."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Process:
    """The rows of a business process, and per dimension the value that names its member."""

    rows: DataFrame
    uses: Mapping[str, Column]


def bus_matrix(processes: Mapping[str, Process], dimensions: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """(process, dimension, rows, known_rows, members_used) for each dimension a process uses.

    `dimensions` gives each dimension's table and key column; members without a key do not
    count. Keys are compared as text, exactly; NULL matches nothing. A process without rows
    has zeros.

    Each process is read once, and its rows are counted per value before the join, so a value
    that many rows share is one row there.
    """
    missing = {d for p in processes.values() for d in p.uses} - set(dimensions)
    if missing:
        raise ValueError(f"dimensions not described: {sorted(missing)}")
    spark = next(iter(processes.values())).rows.sparkSession
    used = [(name, d, None, 0) for name, p in processes.items() for d in p.uses]
    counted = [spark.createDataFrame(used, "process string, dimension string, value string, n bigint")]
    for name, process in processes.items():
        values = F.array(*[F.struct(F.lit(d).alias("dimension"), c.cast("string").alias("value")) for d, c in process.uses.items()])
        found = process.rows.select(F.explode(values).alias("x")).groupBy("x.dimension", "x.value").agg(F.count(F.lit(1)).alias("n"))
        counted.append(found.select(F.lit(name).alias("process"), "dimension", "value", "n"))
    members = [t.select(F.lit(d).alias("dimension"), F.col(key).cast("string").alias("value")) for d, (t, key) in dimensions.items()]
    known = reduce(DataFrame.unionByName, members).dropna().distinct().withColumn("known", F.lit(True))
    joined = reduce(DataFrame.unionByName, counted).join(known, ["dimension", "value"], "left")
    return joined.groupBy("process", "dimension").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("known_rows"),
        F.count_if("known").alias("members_used"),
    )
