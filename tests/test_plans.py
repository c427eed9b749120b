"""Physical plans of the utterance jobs: no Python UDFs and no window without partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mundart.plans import jobs


def plan_nodes(df):
    """Every node of the physical plan (before adaptive re-planning), walked through the JVM objects."""
    stack, out = [df._jdf.queryExecution().sparkPlan()], []
    while stack:
        node = stack.pop()
        out.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return out


def unpartitioned_windows(df) -> int:
    return sum(1 for n in plan_nodes(df) if n.nodeName() == "Window" and n.partitionSpec().isEmpty())


def test_the_check_sees_an_unpartitioned_window(spark):
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(df) == 1


@pytest.mark.parametrize("name", ["who_said_what", "segment_utterances", "timeline", "speaker_talk_time",
                                  "feature_declarations", "anchor_times", "first_tokens", "enrich_tokens",
                                  "tag_frequency"])
def test_plan_stays_in_the_jvm_and_partitions_every_window(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    assert not [n.nodeName() for n in plan_nodes(df) if "EvalPython" in n.nodeName()]
    assert unpartitioned_windows(df) == 0
