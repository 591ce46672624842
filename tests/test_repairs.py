"""Test how the repaired rows of synthetic households are partitioned."""

from pyspark.sql import functions as F

from hearthledger.operators import gathering
from hearthledger.operators.repairs import repair_codes
from hearthledger.schema import SPEND
from tests.builders import SurveyBuilder, key


def get_repair_task_ids(spark, line_counts: list[int]) -> list[set[int]]:
    """Repair lines that each have a malformed duplicate and return partition IDs per household."""
    survey = SurveyBuilder()
    for number, line_count in enumerate(line_counts):
        lines = (
            (code, "5.1", item, None)
            for code in ("F", " f")
            for item in range(line_count)
        )
        survey.spends(key(number), *lines)
    repaired = repair_codes(survey.table(spark, SPEND))
    rows = repaired.withColumn("task", F.spark_partition_id()).collect()
    assert [(row.changed, row.removed) for row in rows] == [(1, 1)] * sum(line_counts)
    return [
        {row.task for row in rows if row.sample_hhld_no == i}
        for i in range(len(line_counts))
    ]


def test_household_lines_stay_in_one_partition(spark, as_if_large):
    assert all(len(task_ids) == 1 for task_ids in get_repair_task_ids(spark, [20] * 30))


def test_partitions_scale_with_row_count_and_split_skewed_household(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", 50)
    skewed, *regular = get_repair_task_ids(spark, [500, 20, 20])
    assert len(skewed) > 8 and all(len(task_ids) == 1 for task_ids in regular)
