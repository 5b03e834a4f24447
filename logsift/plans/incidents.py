"""Where things go wrong: gateway incidents, and instances that log unlike their peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.gateway import HTTP
from logsift.functions.text import epoch_seconds
from logsift.plans.catalog import label_log_records
from logsift.plans.common import cut_lineage, labelled_gateway_rows


def gateway_incidents(spark: SparkSession, base: str, width: int = 600, min_errors: int = 2, min_share: float = 0.5) -> DataFrame:
    """Times in which calls to a service mostly failed, with the call that failed most.

    A window of ``width`` seconds fails when it has ``min_errors`` errors (status 400 or
    above) that are at least ``min_share`` of its calls.  Failing windows of a service that
    follow each other without a gap are one incident.  Rows are first counted per window
    and call, so what is ordered in time are windows, not rows.
    """
    rows = labelled_gateway_rows(spark, base).withColumn("seconds", epoch_seconds("timestamp"))
    rows = rows.where((F.col("kind") == HTTP) & F.col("status").isNotNull() & F.col("service").isNotNull() & F.col("seconds").isNotNull())
    start = (F.col("seconds") - F.pmod("seconds", F.lit(width))).alias("start")
    calls = cut_lineage(
        rows.groupBy("env", "service", start, "pattern").agg(F.count("*").alias("calls"), F.count_if(F.col("status").cast("int") >= 400).alias("errors"))
    )
    service = ["env", "service"]
    windows = calls.groupBy(*service, "start").agg(F.sum("calls").alias("responses"), F.sum("errors").alias("errors"))
    failing = windows.where((F.col("errors") >= min_errors) & (F.col("errors") >= min_share * F.col("responses")))
    # In a row of adjacent windows, start and rank grow alike, so their difference names the row.
    rank = F.row_number().over(Window.partitionBy(*service).orderBy("start"))
    failing = cut_lineage(failing.withColumn("incident", F.col("start") - width * rank))
    incidents = failing.groupBy(*service, "incident").agg(
        F.min("start").alias("first"), F.max("start").alias("last"), F.sum("responses").alias("responses"), F.sum("errors").alias("errors"),
        F.max(F.col("errors") / F.col("responses")).alias("peak_share"),
    )
    failed = calls.join(failing.select(*service, "start", "incident"), [*service, "start"])
    failed = failed.groupBy(*service, "incident", "pattern").agg(F.sum("errors").alias("errors"))
    worst = failed.groupBy(*service, "incident").agg(F.min(F.struct(-F.col("errors"), "pattern"))["pattern"].alias("top_pattern"))
    return incidents.join(worst, [*service, "incident"]).select(
        *service, F.timestamp_seconds("first").alias("start_ts"), F.timestamp_seconds(F.col("last") + width).alias("end_ts"),
        "responses", "errors", "peak_share", "top_pattern",
    )


def instance_mix_outliers(spark: SparkSession, base: str) -> DataFrame:
    """How far each instance's mix of templates is from that of the service's other instances.

    ``distance`` is half the sum of the differences of all shares: 0 for the same mix, 1 for
    nothing in common, null without peers.  Peers are the service's total without the
    instance itself, so instances are never paired.  Templates that only peers have are
    what remains of that total.
    """
    service = F.regexp_replace("cmdb_id", r"-[0-9]+\z", "").alias("service")
    instance = ["env", "service", "cmdb_id"]
    counts = label_log_records(spark, base).groupBy("env", service, "cmdb_id", "log_type", "template_id").agg(F.count("*").alias("own"))
    counts = cut_lineage(counts.withColumn("template_id", F.coalesce(F.col("template_id").cast("string"), F.lit("none"))))
    category = ["env", "service", "log_type", "template_id"]
    together = counts.groupBy(*category).agg(F.sum("own").alias("together"))
    records = counts.groupBy(*instance).agg(F.sum("own").alias("records"))
    all_records = counts.groupBy("env", "service").agg(F.sum("own").alias("all_records"))
    rows = counts.join(together, category).join(records, instance).join(all_records, ["env", "service"])

    # Whole numbers up to the last division: shares are compared over their common denominator.
    own, both, mine, peers = (c.cast("decimal(19,0)") for c in (F.col("own"), F.col("together"), F.col("records"), F.col("all_records") - F.col("records")))
    apart = F.sum(F.abs(own * peers - (both - own) * mine).cast("decimal(38,0)"))
    out = rows.groupBy(*instance, "records", (F.col("all_records") - F.col("records")).alias("peer_records"), "all_records").agg(
        apart.alias("apart"), F.sum("together").alias("shared")
    )
    unshared = (F.col("all_records") - F.col("shared")).cast("decimal(19,0)") * F.col("records").cast("decimal(19,0)")
    whole = 2.0 * F.col("records") * F.col("peer_records")
    distance = F.when(F.col("peer_records") > 0, (F.col("apart") + unshared).cast("double") / whole)
    return out.select("env", "cmdb_id", "service", "records", "peer_records", distance.alias("distance"))


def anomalous_log_windows(spark: SparkSession, base: str, width: int = 600) -> DataFrame:
    """How unlike its usual mix of templates an instance logs in each window, and what stands out.

    ``score`` is the likelihood ratio statistic of the window's counts against the
    instance's shares over all time: 0 for the usual mix, and larger the less likely.
    """
    rows = label_log_records(spark, base).filter(F.col("ts").isNotNull()).withColumn("seconds", F.unix_seconds("ts"))
    start = (F.col("seconds") - F.pmod("seconds", F.lit(width))).alias("start")
    category = F.struct("log_type", "template_id").alias("category")
    seen = cut_lineage(rows.groupBy("env", "cmdb_id", start, category).agg(F.count("*").alias("seen")))
    usual = seen.groupBy("env", "cmdb_id", "category").agg(F.sum("seen").alias("usual"))
    in_all = seen.groupBy("env", "cmdb_id").agg(F.sum("seen").alias("in_all"))
    windows = seen.groupBy("env", "cmdb_id", "start").agg(F.sum("seen").alias("records"))
    both = seen.join(usual, ["env", "cmdb_id", "category"]).join(in_all, ["env", "cmdb_id"]).join(windows, ["env", "cmdb_id", "start"])
    surprise = F.col("seen") * F.ln(F.col("seen").cast("double") * F.col("in_all") / (F.col("records").cast("double") * F.col("usual")))
    out = both.withColumn("surprise", surprise).groupBy("env", "cmdb_id", "start", "records").agg(
        F.sum("surprise").alias("total"), F.max_by("category", F.struct("surprise", "category")).alias("top")
    )
    return out.select(
        "env", "cmdb_id", F.timestamp_seconds("start").alias("window"), "records", F.greatest(F.round(2 * F.col("total"), 6), F.lit(0.0)).alias("score"),
        F.col("top.log_type").alias("top_log_type"), F.col("top.template_id").alias("top_template_id"),
    )
