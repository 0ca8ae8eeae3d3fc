"""Checkpointing of intermediate results for jobs that run many queries."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from boardfoot.operators.joins import star_join
from boardfoot.session import pin

log = logging.getLogger(__name__)


def checkpoint_to_storage(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, then release native memory left by query planning."""
    checkpointed = pin(df, label)
    trim_native_memory(df.sparkSession)
    return checkpointed


def join_group_aggregates(
    df: DataFrame, join_key: str, aggregates: DataFrame
) -> DataFrame:
    """Left-join a DataFrame with its per-group aggregates on a potentially skewed key.

    Spark can't split a hot key when an aggregation feeds directly into the join. The aggregates are checkpointed
    first, then broadcast if small, and otherwise joined with the hot keys salted.
    """
    return star_join(
        df, {join_key: checkpoint_to_storage(aggregates, f"per-{join_key}")}
    )


def trim_native_memory(spark: SparkSession) -> bool:
    """Ask the driver JVM to release freed native memory to the OS. Return False if the command is unsupported.

    Over a few hundred queries, the C allocator retains about 300 MB that the JIT compiler has already freed. This
    memory is off-heap, so it counts against the container's memory overhead.
    """
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    try:
        arguments = new_array(jvm.Object, 4)
        arguments[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments[1] = "systemTrimNativeHeap"
        # The MBean server's implementation class is private, so look up the method on its public interface.
        methods = jvm.Class.forName(
            "javax.management.MBeanServerConnection"
        ).getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
    except Py4JError as error:
        log.debug("native memory can't be trimmed: %s", error)
        return False
    return True
