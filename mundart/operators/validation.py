"""Reference and value checks over the corpus tables, with a quarantine of broken rows.

Each rule flags rows of one table. Flags are computed in one pass per table
(with joins against the referenced tables' keys), broken rows are written to
a quarantine table with their table, rule and content, and the counts per
rule come back, zeros included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mundart.session import sized_broadcast

RULES: dict[str, list[str]] = {
    "tokens": ["no_event", "no_speaker", "unknown_speaker"],
    "speech_events": ["null_time", "end_before_start"],
    "annotations": ["no_target", "two_targets", "unknown_token", "unknown_tokenset"],
    "annotation_tags": ["unknown_tag", "bad_layer", "repeated_row"],
    "set_members": ["unknown_token", "repeated_row"],
    "tokensets": ["one_end"],
    "speakers": ["unknown_person", "unknown_group"],
}


def _keys(df: DataFrame, col: str, flag: str, broadcast: bool = False) -> DataFrame:
    keys = df.select(F.col(col).alias(f"_{flag}"))
    if not broadcast:
        # A fixed number of parts: ids compress so well that Spark would merge many millions of them into one task.
        keys = keys.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), f"_{flag}")
    keys = keys.distinct().withColumn(flag, F.lit(True))
    return sized_broadcast(keys) if broadcast else keys


def _known(rows: DataFrame, col: str, keys: DataFrame, flag: str) -> DataFrame:
    """``+ flag``: whether ``col`` is one of ``keys``; a null is not.

    Most rows can lack the column. They are spread by their own id, the first
    column, as one task would get them all if they met at the null.
    """
    key = F.coalesce(rows[col], rows[rows.columns[0]])
    return rows.join(keys, (key == keys[f"_{flag}"]) & rows[col].isNotNull(), "left").drop(f"_{flag}").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False)))


def _flagged(table: str, rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    content = F.to_json(F.struct(*[F.col(c) for c in rows.columns if not c.startswith("_k_")]))
    hits = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]), lambda r: r.isNotNull())
    return rows.select(F.lit(table).alias("table_name"), F.explode(hits).alias("rule"), content.alias("row"))


def _repeats(table: str, df: DataFrame) -> DataFrame:
    """Copies of a row beyond its first, aggregated map-side before the shuffle."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    content = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return counted.select(F.lit(table).alias("table_name"), F.lit("repeated_row").alias("rule"),
                          content.alias("row"), F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy")).drop("_copy")


def broken_rows(t: dict[str, DataFrame]) -> DataFrame:
    """Every (table, rule, row) where the row breaks the rule."""
    events = _keys(t["speech_events"], "event_id", "_k_event")
    speakers = _keys(t["speakers"], "speaker_id", "_k_speaker", broadcast=True)
    tokens = _keys(t["tokens"], "token_id", "_k_token")
    sets = _keys(t["tokensets"], "tokenset_id", "_k_set")
    tags = _keys(t["tags"], "tag_id", "_k_tag", broadcast=True)
    layers = _keys(t["tag_layers"], "layer_id", "_k_layer", broadcast=True)
    persons = _keys(t["persons"], "person_id", "_k_person", broadcast=True)
    groups = _keys(t["speaker_groups"], "group_id", "_k_group", broadcast=True)

    tok = _known(_known(t["tokens"], "event_id", events, "_k_event"), "speaker_id", speakers, "_k_speaker")
    parts = [_flagged("tokens", tok, {
        "no_event": ~F.col("_k_event"), "no_speaker": F.col("speaker_id").isNull(),
        "unknown_speaker": F.col("speaker_id").isNotNull() & ~F.col("_k_speaker")})]
    ev = t["speech_events"]
    parts.append(_flagged("speech_events", ev, {
        "null_time": F.col("start_us").isNull() | F.col("end_us").isNull(),
        "end_before_start": F.col("end_us") < F.col("start_us")}))
    ann = _known(_known(t["annotations"], "token_id", tokens, "_k_token"), "tokenset_id", sets, "_k_set")
    tid, sid = F.col("token_id"), F.col("tokenset_id")
    parts.append(_flagged("annotations", ann, {
        "no_target": tid.isNull() & sid.isNull(), "two_targets": tid.isNotNull() & sid.isNotNull(),
        "unknown_token": tid.isNotNull() & ~F.col("_k_token"),
        "unknown_tokenset": sid.isNotNull() & ~F.col("_k_set")}))
    at = _known(_known(t["annotation_tags"], "tag_id", tags, "_k_tag"), "layer_id", layers, "_k_layer")
    parts.append(_flagged("annotation_tags", at, {"unknown_tag": ~F.col("_k_tag"), "bad_layer": ~F.col("_k_layer")}))
    parts.append(_repeats("annotation_tags", t["annotation_tags"]))
    sm = _known(t["set_members"], "token_id", tokens, "_k_token")
    parts.append(_flagged("set_members", sm, {"unknown_token": ~F.col("_k_token")}))
    parts.append(_repeats("set_members", t["set_members"]))
    ts = t["tokensets"]
    parts.append(_flagged("tokensets", ts, {
        "one_end": F.col("first_token_id").isNull() != F.col("last_token_id").isNull()}))
    sp = _known(_known(t["speakers"], "person_id", persons, "_k_person"), "group_id", groups, "_k_group")
    parts.append(_flagged("speakers", sp, {
        "unknown_person": ~F.col("_k_person"),
        "unknown_group": F.col("group_id").isNotNull() & ~F.col("_k_group")}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_unruled(t: dict[str, DataFrame]) -> None:
    """Read every value of the tables without a rule of their own, so that a damaged one fails the check."""
    for name in sorted(set(t) - set(RULES)):
        t[name].write.format("noop").mode("overwrite").save()


def rule_counts(quarantined: DataFrame) -> DataFrame:
    """Rows per (table, rule) in a quarantine table, with every known rule present."""
    spark = quarantined.sparkSession
    rules = spark.createDataFrame([(tb, r) for tb, rs in RULES.items() for r in rs], "table_name string, rule string")
    counts = quarantined.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n_rows"))
    return rules.join(counts, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
