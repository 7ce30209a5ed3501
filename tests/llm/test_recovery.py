"""Results must not change when lost shuffle files are recomputed, e.g. after executor loss."""

import pytest

from remitweave.llm import jobs
from remitweave.llm.chat import chat_digests
from tests.llm.corpus import to_multiset


def count_shuffle_outputs(spark):
    """Return the number of available map outputs for each registered shuffle."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    statuses = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        tracker.shuffleStatuses()
    )
    return {
        shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
        for shuffle_id in statuses
    }


def drop_alternate_map_outputs(spark, shuffle_id, size):
    spark_env = spark.sparkContext._jsc.sc().env()
    server_id = spark_env.blockManager().shuffleServerId()
    for map_index in range(0, size, 2):
        spark_env.mapOutputTracker().unregisterMapOutput(
            shuffle_id, map_index, server_id
        )


def digested_chats(spark, data_dir):
    return chat_digests(jobs.formatted_chats(spark, data_dir))


@pytest.mark.parametrize(
    "job",
    [
        jobs.repeated_passages,
        jobs.simhash_groups,
        jobs.document_shards,
        jobs.filter_interactions,
        digested_chats,
    ],
)
def test_results_are_unchanged_after_partial_shuffle_loss(
    wide_spark, small_tables, job
):
    result = job(wide_spark, small_tables)
    last_shuffle_id = max(count_shuffle_outputs(wide_spark), default=-1)
    baseline = to_multiset(result)
    output_counts = {
        shuffle_id: n
        for shuffle_id, n in count_shuffle_outputs(wide_spark).items()
        if shuffle_id > last_shuffle_id
    }
    for shuffle_id, size in output_counts.items():
        drop_alternate_map_outputs(wide_spark, shuffle_id, size)

    assert not output_counts.items() <= count_shuffle_outputs(wide_spark).items()
    assert to_multiset(result) == baseline
