"""Looking up landing files takes a bounded number of tasks, however many files there are."""

import os

from stratum.session import use_pipeline_conf


def test_many_files_are_looked_up_by_few_tasks(spark, scratch):
    use_pipeline_conf(spark)
    files = [f"{scratch}/{i}.txt" for i in range(210)]
    for path in files:
        with open(path, "w") as f:
            f.write("line\n")
    context, group = spark.sparkContext, f"look-up-{os.path.basename(scratch)}"
    context.setLocalProperty("spark.jobGroup.id", group)
    try:
        lines = spark.read.text(files)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(s).numTasks <= 200 for s in stages)
    assert lines.count() == len(files)
