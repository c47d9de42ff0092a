"""Session settings and scratch locations."""

from playscope.session import build_session, checkpoint_dir, scratch_path


def test_scratch_tables_live_under_the_checkpoint_folder(spark):
    root = checkpoint_dir(spark)
    a, b = scratch_path(spark, "published"), scratch_path(spark, "published")
    assert a.startswith(root.rstrip("/") + "/tables/published-") and a != b


def test_build_session_applies_settings(spark):
    session = build_session("settings-check", conf={"spark.sql.shuffle.partitions": "8"})
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"
