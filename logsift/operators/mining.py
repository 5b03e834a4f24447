"""Template mining as DataFrame operators.

Mining is a greedy, order-dependent fold, and only lines of different token
counts are independent.  The plan therefore is:

    records -> mask -> tokens -> line                          (JVM, per row)
            -> groupBy(log_type, line): weight, first position  (shuffle 1, map-side combine)
            -> shard = pmod(xxhash64(line), shards)
            -> repartition(keys) + sortWithinPartitions          (shuffle 2)
            -> weighted fold per (log_type, n_tokens, shard)     (Arrow batches, streamed)
            -> repartition + sort -> merge groups of shards, then their results  (a shuffle per level)

Rows reach the Python kernels through ``mapInArrow`` over hash-partitioned,
sorted partitions, so a group is streamed batch by batch and the kernel
holds only templates: a hot group never has to fit in memory as rows.  The
result depends on the data and on ``shards`` but not on file splits or on
the cluster size.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.functions.routing import generalize_tokens
from logsift.functions.text import join_tokens, split_template
from logsift.operators.fold import TemplateMerger, TemplateMiner
from logsift.operators.records import distinct_lines, usable_records, with_masked_lines
from logsift.sources.storage import cut_lineage

DEFAULT_DEPTH = 5
DEFAULT_MAX_CHILDREN = 100
DEFAULT_ST = 0.5
DEFAULT_SHARDS = 16
# Shards whose templates are merged together.
FAN_IN = 4


def ship_package() -> None:
    """Let Python workers load this package's kernels without installing it.

    Functions and classes of ``logsift`` are pickled by value into tasks.
    """
    from pyspark import cloudpickle

    import logsift

    cloudpickle.register_pickle_by_value(logsift)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {
        T.StringType: pa.string(),
        T.IntegerType: pa.int32(),
        T.LongType: pa.int64(),
        T.DoubleType: pa.float64(),
        T.BooleanType: pa.bool_(),
        T.ShortType: pa.int16(),
    }
    for k, v in mapping.items():
        if isinstance(dt, k):
            return v
    raise TypeError(f"unsupported key type {dt}")


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [T.StructField(k, df.schema[k].dataType, True) for k in keys]


def _sorted_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Hash-partition by the group keys and sort each partition by keys then order."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


FOLD_OUTPUT = [
    T.StructField("ordinal", T.IntegerType(), False),
    T.StructField("cluster_no", T.IntegerType(), False),
    T.StructField("template", T.StringType(), False),
    T.StructField("count", T.LongType(), False),
    T.StructField("st", T.DoubleType(), False),
]


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    depth: int = DEFAULT_DEPTH,
    max_children: int = DEFAULT_MAX_CHILDREN,
    st: float = DEFAULT_ST,
    auto_st: bool = False,
    weight: str | None = None,
    line: str = "line",
    param_cols: dict[str, str] | None = None,
    members: bool = False,
) -> DataFrame:
    """Run the clustering fold over each group of ``keys`` in ``order``.

    ``keys`` must include ``n_tokens``.  ``line`` holds tokens joined by
    single spaces; ``weight`` (optional) says how many identical copies a
    row stands for.  ``param_cols`` maps mining settings (``depth``,
    ``max_children``, ``st``, ``auto_st``) to key columns, so one job can
    mine under many settings.  Output: the key columns plus ``ordinal``
    (depth-first export position), ``cluster_no`` (creation position),
    ``template``, ``count`` and ``st``.

    With ``members`` the output also holds one row per input line with
    ``member`` = the line and ``cluster_no`` = the cluster that took it (its
    template columns are NULL); template rows have ``member`` NULL.
    """
    ship_package()
    keys = list(keys)
    param_cols = dict(param_cols or {})
    for c in param_cols.values():
        if c not in keys:
            keys.append(c)
    fixed = {"depth": depth, "max_children": max_children, "st": st, "auto_st": auto_st}
    key_fields = _key_fields(df, keys)
    out_fields = FOLD_OUTPUT + ([T.StructField("member", T.StringType(), True)] if members else [])
    schema = T.StructType(key_fields + [T.StructField(f.name, f.dataType, True) for f in out_fields])
    arrow_schema = pa.schema(
        [pa.field(f.name, _arrow_type(f.dataType)) for f in key_fields]
        + [pa.field("ordinal", pa.int32()), pa.field("cluster_no", pa.int32()), pa.field("template", pa.string()),
           pa.field("count", pa.int64()), pa.field("st", pa.float64())]
        + ([pa.field("member", pa.string())] if members else [])
    )
    n_pos = keys.index("n_tokens")
    param_pos = {p: keys.index(c) for p, c in param_cols.items()}
    cols = keys + [line] + ([weight] if weight else [])
    sorted_df = _sorted_groups(df.select(*cols), keys, order)

    def emit(key, miner):
        rows = miner.export()
        data = {name: [key[i]] * len(rows) for i, name in enumerate(keys)}
        data["ordinal"] = [r[0] for r in rows]
        data["cluster_no"] = [r[1] for r in rows]
        data["template"] = [r[2] for r in rows]
        data["count"] = [r[3] for r in rows]
        data["st"] = [r[4] for r in rows]
        if members:
            data["member"] = [None] * len(rows)
        return pa.RecordBatch.from_pydict(data, schema=arrow_schema)

    def emit_members(key, taken):
        data = {name: [key[i]] * len(taken) for i, name in enumerate(keys)}
        n = len(taken)
        data.update(ordinal=[None] * n, cluster_no=[c for _, c in taken], template=[None] * n,
                    count=[None] * n, st=[None] * n, member=[m for m, _ in taken])
        return pa.RecordBatch.from_pydict(data, schema=arrow_schema)

    def kernel(batches):
        current = None
        miner = None
        taken: list[tuple[str, int]] = []
        for batch in batches:
            row_keys = zip(*(batch.column(k).to_pylist() for k in keys))
            lines = batch.column(line).to_pylist()
            weights = batch.column(weight).to_pylist() if weight else None
            for i, key in enumerate(row_keys):
                if key != current:
                    if taken:
                        yield emit_members(current, taken)
                        taken = []
                    if miner is not None and miner.size:
                        yield emit(current, miner)
                    current = key
                    n = key[n_pos]
                    if not n:
                        miner = None
                    else:
                        params = dict(fixed)
                        for p, pos in param_pos.items():
                            params[p] = key[pos]
                        miner = TemplateMiner(n, int(params["depth"]), int(params["max_children"]),
                                              float(params["st"]), bool(params["auto_st"]))
                if miner is None or not lines[i]:
                    continue
                idx = miner.add(lines[i].split(" "), int(weights[i]) if weights else 1)
                if members:
                    taken.append((lines[i], idx))
            if members and taken:
                yield emit_members(current, taken)
                taken = []
        if miner is not None and miner.size:
            yield emit(current, miner)

    return sorted_df.mapInArrow(kernel, schema)


MERGE_OUTPUT = [
    T.StructField("template_id", T.IntegerType(), False),
    T.StructField("template", T.StringType(), False),
    T.StructField("count", T.LongType(), False),
]


def merge_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    template: str = "template",
    count: str = "count",
    st: str | None = "st",
    default_st: float = DEFAULT_ST,
    carry: Sequence[str] = (),
    thresholds: bool = False,
) -> DataFrame:
    """Merge partial templates of each group of ``keys`` (which include ``n_tokens``) in ``order``.

    Output: key columns, ``template_id`` (creation position from 1),
    ``template`` and summed ``count``.  With ``carry`` columns the output also
    holds one row per input partial with those columns and the
    ``template_id`` it joined or created (``template`` and ``count`` NULL);
    template rows have the carried columns NULL.  With ``thresholds`` templates
    also have ``st``, that of the partial which created them.
    """
    ship_package()
    keys = list(keys)
    carry = list(carry)
    key_fields = _key_fields(df, keys)
    carry_fields = _key_fields(df, carry)
    out_fields = MERGE_OUTPUT if not carry else [T.StructField(f.name, f.dataType, True) for f in MERGE_OUTPUT]
    st_fields = [T.StructField("st", T.DoubleType(), True)] if thresholds else []
    schema = T.StructType(key_fields + out_fields + st_fields + carry_fields)
    arrow_schema = pa.schema(
        [pa.field(f.name, _arrow_type(f.dataType)) for f in key_fields]
        + [pa.field("template_id", pa.int32()), pa.field("template", pa.string()), pa.field("count", pa.int64())]
        + [pa.field("st", pa.float64()) for _ in st_fields]
        + [pa.field(f.name, _arrow_type(f.dataType)) for f in carry_fields]
    )
    n_pos = keys.index("n_tokens")
    st_col = st
    src = df.select(*keys, template, count, *carry, *([F.col(st_col).cast("double").alias("_st")] if st_col else []))
    sorted_df = _sorted_groups(src, keys, order)

    def emit(key, merger):
        rows = merger.export()
        data = {name: [key[i]] * len(rows) for i, name in enumerate(keys)}
        data["template_id"] = [r[0] for r in rows]
        data["template"] = [r[1] for r in rows]
        data["count"] = [r[2] for r in rows]
        if thresholds:
            data["st"] = merger.st
        for c in carry:
            data[c] = [None] * len(rows)
        return pa.RecordBatch.from_pydict(data, schema=arrow_schema)

    def emit_members(key, joined):
        n = len(joined)
        data = {name: [key[i]] * n for i, name in enumerate(keys)}
        data.update(template_id=[t for _, t in joined], template=[None] * n, count=[None] * n)
        if thresholds:
            data["st"] = [None] * n
        for j, c in enumerate(carry):
            data[c] = [vals[j] for vals, _ in joined]
        return pa.RecordBatch.from_pydict(data, schema=arrow_schema)

    def kernel(batches):
        current = None
        merger = None
        joined: list[tuple[tuple, int]] = []
        for batch in batches:
            key_lists = [batch.column(k).to_pylist() for k in keys]
            carried = [batch.column(c).to_pylist() for c in carry]
            texts = batch.column(template).to_pylist()
            counts = batch.column(count).to_pylist()
            sts = batch.column("_st").to_pylist() if st_col else None
            for i in range(batch.num_rows):
                key = tuple(k[i] for k in key_lists)
                if key != current:
                    if joined:
                        yield emit_members(current, joined)
                        joined = []
                    if merger is not None and merger.size:
                        yield emit(current, merger)
                    current = key
                    merger = TemplateMerger(key[n_pos], default_st)
                pos = merger.add(texts[i].split(), int(counts[i]), sts[i] if sts else None)
                if carry:
                    joined.append((tuple(c[i] for c in carried), pos + 1))
            if joined:
                yield emit_members(current, joined)
                joined = []
        if merger is not None and merger.size:
            yield emit(current, merger)

    return sorted_df.mapInArrow(kernel, schema)


def with_template_tokens(df: DataFrame, template: str = "template") -> DataFrame:
    """Add ``n_tokens`` of a template split on white-space runs."""
    return df.withColumn("n_tokens", F.size(split_template(template)))


def masked_usable_lines(records: DataFrame, preset=None) -> DataFrame:
    """Usable typed records with their masked canonical line."""
    return with_masked_lines(usable_records(records), preset)


def partial_templates(
    lines: DataFrame,
    by: Sequence[str] = ("log_type",),
    shards: int = DEFAULT_SHARDS,
    depth: int = DEFAULT_DEPTH,
    max_children: int = DEFAULT_MAX_CHILDREN,
    st: float = DEFAULT_ST,
    auto_st: bool = False,
    order: str = "weight",
    param_cols: dict[str, str] | None = None,
) -> DataFrame:
    """Mine each shard of distinct weighted lines on its own.

    ``lines`` has ``by`` columns, ``line``, ``n_tokens`` and ``weight`` (as
    from :func:`logsift.operators.records.distinct_lines`).  A line's shard is
    a hash of its text.  Lines are folded heaviest first (``order="weight"``)
    or by first position (``order="first"``, which needs ``first_file`` and
    ``first_row``).  Output: ``by``, ``n_tokens``, ``shard``, ``ordinal``,
    ``cluster_no``, ``template``, ``count``, ``st``.
    """
    sharded = lines.withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int"))
    if order == "weight":
        sort_cols = [F.col("weight").desc(), F.col("line")]
    elif order == "first":
        sort_cols = [F.col("first_file"), F.col("first_row"), F.col("line")]
    else:
        raise ValueError("order must be 'weight' or 'first'")
    extra = list((param_cols or {}).values())
    return fold_groups(
        sharded, [*by, *extra, "n_tokens", "shard"], sort_cols, depth, max_children, st, auto_st,
        weight="weight", param_cols=param_cols,
    )


def _merge_order() -> list[Column]:
    """Partials by count descending, then template, threshold, shard and ordinal: a total order."""
    return [F.col("count").desc(), F.col("template"), F.col("st"), F.col("shard"), F.col("ordinal")]


def _as_partials(merged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Templates merged from a group of shards, in the form of one shard's partial templates."""
    number = F.col("template_id") - 1
    return merged.select(*keys, F.col("group").alias("shard"), number.alias("ordinal"), number.alias("cluster_no"), "template", "count", "st")


def merge_templates(
    partials: DataFrame,
    by: Sequence[str] = ("log_type",),
    order: Sequence[Column | str] | None = None,
    default_st: float = DEFAULT_ST,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Merge partial templates per ``(by..., n_tokens)``, summing counts.

    Groups of a few shards are merged in parallel, then their results, and so on, so no
    task gets the partials of all ``shards``.  Without ``order``, partials are taken by
    count descending, then template, threshold, shard and ordinal.
    """
    if "n_tokens" not in partials.columns:
        partials = with_template_tokens(partials)
    keys, order = [*by, "n_tokens"], _merge_order() if order is None else order
    while shards > FAN_IN:
        grouped = partials.withColumn("group", F.floor(F.col("shard") / FAN_IN).cast("int"))
        partials = _as_partials(merge_groups(grouped, [*keys, "group"], order, default_st=default_st, thresholds=True), keys)
        shards = -(-shards // FAN_IN)
    return merge_groups(partials, keys, order, default_st=default_st)


def merge_with_members(partials: DataFrame, by: Sequence[str], shards: int) -> tuple[DataFrame, DataFrame]:
    """The merged templates, and for every partial (shard, cluster_no) the ``template_id`` it ended in.

    Merges in the same levels as :func:`merge_templates`.  Each level says which template
    a partial joined; following these links leads to the last level.
    """
    keys, place = [*by, "n_tokens"], ["shard", "cluster_no"]
    links = partials.select(*keys, *(F.col(c).alias(f"own_{c}") for c in place), *place)
    while True:
        group = F.floor(F.col("shard") / FAN_IN) if shards > FAN_IN else F.lit(0)
        grouped = partials.withColumn("group", group.cast("int"))
        merged = cut_lineage(merge_groups(grouped, [*keys, "group"], _merge_order(), carry=place, thresholds=True))
        joined = merged.filter(F.col("template").isNull()).select(*keys, *place, "group", (F.col("template_id") - 1).alias("next"))
        links = links.join(joined, [*keys, *place]).select(
            *keys, *(f"own_{c}" for c in place), F.col("group").alias("shard"), F.col("next").alias("cluster_no")
        )
        templates = merged.filter(F.col("template").isNotNull())
        if shards <= FAN_IN:
            members = links.select(*keys, *(F.col(f"own_{c}").alias(c) for c in place), (F.col("cluster_no") + 1).alias("template_id"))
            return templates.select(*keys, "template_id", "template", "count"), members
        partials, shards = _as_partials(templates, keys), -(-shards // FAN_IN)


def mine_templates(
    records: DataFrame,
    by: Sequence[str] = ("log_type",),
    depth: int = DEFAULT_DEPTH,
    max_children: int = DEFAULT_MAX_CHILDREN,
    st: float = DEFAULT_ST,
    auto_st: bool = False,
    shards: int = DEFAULT_SHARDS,
    preset=None,
) -> DataFrame:
    """Logs in, merged ``(log_type, n_tokens, template_id, template, count)`` out.

    Usable typed records are masked by type, collapsed to distinct lines,
    mined per shard and merged.
    """
    lines = distinct_lines(masked_usable_lines(records, preset), by=by, order=())
    partials = partial_templates(lines, by, shards, depth, max_children, st, auto_st)
    return merge_templates(partials, by, shards=shards)


def mine_templates_with_members(
    lines: DataFrame,
    by: Sequence[str] = ("log_type",),
    shards: int = DEFAULT_SHARDS,
    depth: int = DEFAULT_DEPTH,
    max_children: int = DEFAULT_MAX_CHILDREN,
    st: float = DEFAULT_ST,
    auto_st: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """The distributed miner, also telling which merged template each distinct line ended in.

    ``lines`` are distinct weighted lines (``by``, ``line``, ``n_tokens``,
    ``weight``).  Returns ``(templates, members)``: the merged templates, and
    one row per distinct line with its ``template_id``.  Membership is carried
    as rows (line -> shard cluster, cluster -> merged template) joined on
    their keys, never as arrays; each kernel's output is saved once in the
    checkpoint folder so it is not recomputed for its two uses.
    """
    by = list(by)
    sharded = lines.withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int"))
    folded = cut_lineage(fold_groups(
        sharded, [*by, "n_tokens", "shard"], [F.col("weight").desc(), F.col("line")], depth, max_children, st,
        auto_st, weight="weight", members=True,
    ))
    partials = folded.filter(F.col("member").isNull()).drop("member")
    line_cluster = folded.filter(F.col("member").isNotNull()).select(*by, "n_tokens", "shard", "cluster_no",
                                                                    F.col("member").alias("line"))
    templates, cluster_template = merge_with_members(partials, by, shards)
    members = line_cluster.join(cluster_template, [*by, "n_tokens", "shard", "cluster_no"]).select(
        *by, "line", "n_tokens", "template_id"
    )
    return templates, members


def mine_templates_in_order(
    lines: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = ("log_type",),
    depth: int = DEFAULT_DEPTH,
    max_children: int = DEFAULT_MAX_CHILDREN,
    st: float = DEFAULT_ST,
    auto_st: bool = False,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Merged templates in which early lines lead: the fold follows ``order``, not weight.

    Equal lines are counted first, so no task receives a token count's raw
    rows.  Each shard folds its distinct lines by first position, and the
    shards' templates are merged in the order in which the shards created
    them.  ``template_id`` follows that order.
    """
    distinct = distinct_lines(lines, by, order)
    partials = partial_templates(distinct, by, shards, depth, max_children, st, auto_st, order="first")
    return merge_templates(partials, by, [F.col("cluster_no"), F.col("shard")], shards=shards)


def generalize(lines: DataFrame, by: Sequence[str], tokens: str = "tokens", weight: str | None = None) -> DataFrame:
    """Reduce each group of equal-length lines to one template and a count.

    Per position, the token shared by every line of the group, else ``<*>``.
    Output: ``by``, ``template``, ``lines`` (rows, or summed weights) and
    ``distinct_lines``.
    """
    w = F.col(weight) if weight else F.lit(1)
    exploded = lines.select(*by, F.posexplode(tokens).alias("pos", "tok"))
    per_pos = exploded.groupBy(*by, "pos").agg(
        F.min("tok").alias("lo"), F.max("tok").alias("hi")
    )
    per_pos = per_pos.select(
        *by, "pos", F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(F.lit("<*>")).alias("tok")
    )
    templates = per_pos.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("pos", "tok"))).alias("_toks")
    ).select(*by, join_tokens(F.transform("_toks", lambda s: s["tok"])).alias("template"))
    counts = lines.groupBy(*by).agg(F.sum(w).alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
    return counts.join(templates, list(by), "left")


__all__ = [
    "fold_groups",
    "generalize",
    "generalize_tokens",
    "merge_groups",
    "merge_templates",
    "mine_templates",
    "mine_templates_in_order",
    "partial_templates",
]
