from quotaflow.session import run_dir, shared_dir


def test_shared_folder_comes_from_the_session(spark):
    folder = shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir()
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(folder.rstrip("/"))
