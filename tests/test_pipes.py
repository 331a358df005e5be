"""A pipe over many files in few folders."""

from tierline.streaming.pipes import json_pipe


def test_each_file_is_loaded_once_and_folders_are_listed_whole(spark, tmp_path):
    """Made-up documents; more files than Spark lists without a job for the listing."""
    def arrive(day, numbers):
        folder = tmp_path / "stage" / "in" / day
        folder.mkdir(parents=True, exist_ok=True)
        for n in numbers:
            (folder / f"{n}.json").write_text(f'[{{"n": {n}}}]')
        (folder / "notes.txt").write_text("no document")
        (folder / "deeper").mkdir(exist_ok=True)
        (folder / "deeper" / "0.json").write_text("[1]")

    def load():
        """Loads what is new; returns the number of tasks that reading needed before the first batch."""
        tracker, group = spark.sparkContext.statusTracker(), f"start-{tmp_path.name}"
        spark.sparkContext.setJobGroup(group, "start of a pipe")
        pipe = json_pipe(spark, str(tmp_path / "stage"), "in/*/*.json", str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        pipe.awaitTermination()
        return len(tracker.getJobIdsForGroup(group))

    arrive("a", range(40))
    assert load() == 0
    arrive("b", range(40, 45))
    assert load() == 0
    rows = spark.read.parquet(str(tmp_path / "out" / "documents")).selectExpr("file_name", "variant_get(json_data, '$.n', 'int') n").collect()
    assert sorted(map(tuple, rows)) == sorted((f"in/{'a' if n < 40 else 'b'}/{n}.json", n) for n in range(45))
