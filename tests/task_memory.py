"""How much memory tasks hold for sorting and grouping, from Spark's event log."""

import json


def peak_task_memory(spark, scratch, work):
    """The most bytes that one task held for sorts and groups while ``work`` ran."""
    context, jvm = spark.sparkContext._jsc.sc(), spark.sparkContext._jvm
    conf = context.conf().clone().set("spark.eventLog.compress", "false").set("spark.eventLog.rolling.enabled", "false")
    log = jvm.org.apache.spark.scheduler.EventLoggingListener("tasks", jvm.scala.Option.empty(), jvm.java.net.URI(f"file:{scratch}"), conf, context.hadoopConfiguration())
    log.start()
    context.addSparkListener(log)
    try:
        work()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(log)
        log.stop()
    with open(f"{scratch}/tasks") as lines:
        ended = [e for e in map(json.loads, lines) if e["Event"] == "SparkListenerTaskEnd"]
    assert ended
    return max(e["Task Metrics"]["Peak Execution Memory"] for e in ended)
