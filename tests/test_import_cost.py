"""Test the task count when streaming many small files."""

from adresar.plans.warehouse import Warehouse
from adresar.streaming.dumps import DumpImporter
from tests.support import collect_stage_metrics


def test_file_listing_does_not_launch_one_task_per_file(spark, tmp_path):
    num_files = 200 + 8 * spark.sparkContext.defaultParallelism
    folder = tmp_path / "inbox" / "first"
    folder.mkdir(parents=True)
    for i in range(num_files):
        (folder / f"AS_HOUSES_{i}.XML").write_text("<HOUSES/>")
    files_df = DumpImporter(Warehouse.temporary(spark), str(folder.parent)).arrivals()

    def list_all_files():
        writer = files_df.writeStream.format("noop").trigger(availableNow=True)
        query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
        query.awaitTermination()
        assert (
            sum(progress.numInputRows for progress in query.recentProgress) == num_files
        )

    assert (
        max(stage.numTasks() for stage in collect_stage_metrics(spark, list_all_files))
        < num_files / 2
    )
